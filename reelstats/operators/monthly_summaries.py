"""Small mergeable summaries of the ratings of each month, from which any span of months is answered.

A summary holds the number and sum of the ratings, a sketch of their distribution, and sketches of the
distinct users and movies. The store only grows: every batch of ratings adds summaries of the months
it has ratings in, and reading merges those of a month. So new ratings, late ones included, leave the
stored summaries as they are, and no old rating is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.calendar import utc_month_start
from reelstats.session import path_exists

#: Size of the distribution sketch; its quantiles are off by about 0.3% of the rows.
QUANTILE_SIZE = 1000
#: Log2 of the cells of a distinct-count sketch; its counts are off by about 0.8%.
DISTINCT_CELLS = 14


def add_summaries(ratings: DataFrame, store: str, batch: str) -> None:
    """Add the summaries of ``ratings`` (``user_id, movie_id, ts, rating``, without null ratings) as ``batch``.

    A batch that is in the store already is left alone, so a rerun adds nothing.
    """
    path = f"{store.rstrip('/')}/batch={batch}"
    if path_exists(ratings.sparkSession, f"{path}/_SUCCESS"):
        return
    summaries = ratings.groupBy(utc_month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
        F.kll_sketch_agg_double("rating", QUANTILE_SIZE).alias("ratings"),
        F.hll_sketch_agg("user_id", DISTINCT_CELLS).alias("users"), F.hll_sketch_agg("movie_id", DISTINCT_CELLS).alias("movies"),
    )
    summaries.write.mode("overwrite").parquet(path)


def span_summaries(spark: SparkSession, store: str, months: int = 12) -> DataFrame:
    """For every month with ratings, a summary of all ratings of it and the ``months - 1`` before it.

    Reads the stored summaries alone. Counts and means are exact; quartiles are ratings of the span whose
    rank is close to the wanted one, and the distinct users and movies are estimates.
    """
    stored = spark.read.parquet(store).drop("batch")
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    spans = stored.withColumn("end", ends).join(stored.select(F.col("month").alias("end")).distinct(), "end")
    merged = spans.groupBy("end").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.kll_merge_agg_double("ratings", QUANTILE_SIZE).alias("ratings"),
        F.hll_union_agg("users").alias("users"), F.hll_union_agg("movies").alias("movies"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("ratings", F.lit(p)).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return merged.select(
        F.col("end").alias("month"), "n", (F.col("total") / F.col("n")).alias("mean"), *quartiles,
        F.hll_sketch_estimate("users").cast("double").alias("n_users"), F.hll_sketch_estimate("movies").cast("double").alias("n_movies"),
    )
