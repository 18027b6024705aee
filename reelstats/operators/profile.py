"""Descriptive statistics of the wide rating table.

Everything here is a grouped or global aggregate with a partial step before the shuffle, so
hot keys (one movie holding a large share of all ratings) are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators.quantiles import column_stats, exact_quantiles
from reelstats.session import materialize

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_null", T.LongType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def _exact_mean(c: Column, data_type: T.DataType) -> Column:
    """Mean of a column; for integers the sum is exact (38-digit decimal) and divided once.

    A sum of doubles depends on the order of its terms, so large integers such as epoch
    seconds would otherwise give a mean that varies in its last digits between runs.
    """
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(c.cast("decimal(38,0)")).cast("double") / F.count(c)
    return F.avg(c.cast("double"))


def summary_table(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: row count, missing count, and for numeric columns min, quartiles, mean, max.

    Quartiles are exact type-7 quantiles found by histogram refinement, or with
    ``approximate=True`` Spark's ``percentile_approx`` (rank error about 1/accuracy).
    String columns get only the two counts.

    The exact form needs several passes, so it first writes the numeric columns and a null
    flag of each other column to the shared folder; the plan behind ``df`` runs once and
    every pass scans the written table.
    """
    numeric = _numeric_columns(df)
    fields = df.schema.fields
    if approximate:
        source = df
        is_null = {f.name: F.col(f.name).isNull() for f in fields}
    else:
        others = [f.name for f in fields if f.name not in numeric]
        flags = {c: f"_null_{i}" for i, c in enumerate(others)}
        source = materialize(
            df.select(*numeric, *[F.col(c).isNull().alias(flag) for c, flag in flags.items()]), "summary-input"
        )
        is_null = {c: F.col(c).isNull() for c in numeric} | {c: F.col(flag) for c, flag in flags.items()}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_null[f.name]).alias(f"null{i}"))
        if f.name in numeric:
            c = F.col(f.name)
            x = c.cast("double")
            aggs += [F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), _exact_mean(c, f.dataType).alias(f"mean{i}")]
            if approximate:
                aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    row = source.agg(*aggs).collect()[0]
    n_rows = row["n_rows"]
    if not approximate:
        stats = {
            f.name: (n_rows - row[f"null{i}"], row[f"min{i}"], row[f"max{i}"])
            for i, f in enumerate(fields)
            if f.name in numeric
        }
        quartiles = exact_quantiles(source, numeric, [0.25, 0.5, 0.75], stats)
    rows = []
    for i, f in enumerate(fields):
        if f.name in numeric:
            if approximate:
                q = row[f"q{i}"] or [None, None, None]
            else:
                q = quartiles[f.name]
            rows.append((f.name, n_rows, row[f"null{i}"], row[f"min{i}"], q[0], q[1],
                         row[f"mean{i}"], q[2], row[f"max{i}"]))
        else:
            rows.append((f.name, n_rows, row[f"null{i}"], None, None, None, None, None, None))
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def value_summary(df: DataFrame, column: str) -> DataFrame:
    """Min, exact quartiles, mean and max of one column's non-null values, and its null count."""
    x = F.col(column).cast("double")
    row = df.agg(
        F.count(x).alias("n"),
        F.count_if(x.isNull()).alias("n_null"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
    ).collect()[0]
    q = exact_quantiles(df, [column], [0.25, 0.5, 0.75], {column: (row["n"], row["min"], row["max"])})[column]
    schema = "min double, q1 double, median double, mean double, q3 double, max double, n_null bigint"
    return df.sparkSession.createDataFrame(
        [(row["min"], q[0], q[1], row["mean"], q[2], row["max"], row["n_null"])], schema
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact numbers of distinct movies and users; a null id counts as a value."""
    return df.agg(
        (F.count_distinct("movie_id") + F.coalesce(F.max(F.col("movie_id").isNull().cast("int")), F.lit(0))).alias("n_movies"),
        (F.count_distinct("user_id") + F.coalesce(F.max(F.col("user_id").isNull().cast("int")), F.lit(0))).alias("n_users"),
    ).select(F.col("n_movies").cast("long"), F.col("n_users").cast("long"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null movies, users and titles."""
    return df.agg(
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"),
        F.approx_count_distinct("title", rsd).cast("double").alias("n_titles"),
    )


def mean_sd(df: DataFrame, column: str = "rating") -> DataFrame:
    """Count, mean and sample standard deviation (null below two values)."""
    x = F.col(column)
    return df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd")).select(
        "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd")
    )


def year_range(df: DataFrame, column: str = "rating_year") -> DataFrame:
    """First and last value of a year column."""
    return df.agg(F.min(column).cast("int").alias("first_year"), F.max(column).cast("int").alias("last_year"))


def value_shares(df: DataFrame, column: str = "rating") -> DataFrame:
    """Count and share of each value, with the overall mean on every row.

    One grouped aggregate; the total and the mean are then derived from the grouped rows
    (one per distinct value), never from a window over the fact rows.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    mean = F.sum(F.col(column) * F.col("n")).over(everything) / total
    return counts.select(column, "n", (F.col("n") / total).alias("share"), mean.alias("mean"))


def keys_seen_once(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """Number of key values occurring in exactly one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") == 1).alias(f"n_{key.split('_')[0]}s"))


def histogram(df: DataFrame, column: str, width: float = 1.0, fill_gaps: bool = True) -> DataFrame:
    """Row counts per bin of ``width``, bins centred on multiples of the width, closed on the right.

    With ``fill_gaps`` every bin between the smallest and largest appears, empty ones with 0: each counted
    bin brings along the empty ones up to the next.
    """
    x = F.col(column)
    binned = df.where(x.isNotNull()).select(F.ceil(x / F.lit(width) - F.lit(0.5)).alias("_bin"))
    counts = binned.groupBy("_bin").agg(F.count(F.lit(1)).alias("n"))
    if fill_gaps:
        counts = counts.withColumn("_next", F.lead("_bin").over(Window.orderBy("_bin")))
        own = F.sequence(F.col("_bin"), F.coalesce(F.col("_next") - 1, F.col("_bin")))
        filled = counts.select(F.col("_bin").alias("_own"), "n", F.explode(own).alias("_bin"))
        counts = filled.select("_bin", F.when(F.col("_bin") == F.col("_own"), F.col("n")).otherwise(0).alias("n"))
    value = F.col("_bin") * F.lit(width)
    out_type = df.schema[column].dataType
    if isinstance(out_type, (T.IntegerType, T.LongType, T.ShortType)) and float(width).is_integer():
        value = value.cast(out_type)
    return counts.select(value.alias(column), F.col("n").cast("long").alias("n"))


def group_stats(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Per key value (null included): count, mean, sample sd and mean +/- one sd.

    sd and the bounds are null for a one-row group.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd")
    )
    sd = F.when(F.col("n") >= 2, F.col("_sd"))
    return stats.select(
        key, "n", "mean", sd.alias("sd"), (F.col("mean") - sd).alias("lower"), (F.col("mean") + sd).alias("upper")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over rows where all are non-null.

    One aggregate of sample covariances and standard deviations; a constant column gives null
    rather than an error. The result is unpivoted to one row per pair.
    """
    complete = df.dropna(subset=columns).select(
        *[F.col(c).cast("double").alias(c) for c in columns]
    )
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i < j:
                aggs.append(F.covar_samp(a, b).alias(f"cov_{i}_{j}"))
    moments = complete.agg(*aggs)
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            sd_i, sd_j = F.col(f"sd_{i}"), F.col(f"sd_{j}")
            defined = (sd_i > 0) & (sd_j > 0)
            if i == j:
                corr = F.when(defined, F.lit(1.0))
            else:
                cov = F.col(f"cov_{min(i, j)}_{max(i, j)}")
                corr = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / (sd_i * sd_j))))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return moments.select(F.inline(F.array(*pairs)))
