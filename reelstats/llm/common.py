"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats import session


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that no other row has, and the name of that column.

    The rows are written with their numbers, so that a task that runs again finds the same ones.
    Numbers rise in the order of the input's partitions.
    """
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    return session.materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


#: Rows that a function of ``per_batch`` gets at a time, so that long texts fit in memory.
ROWS_AT_A_TIME = 1000


def per_batch(df: DataFrame, make: Callable, schema: str) -> DataFrame:
    """Run ``make(pandas frame) -> pandas frame`` over slices of each partition."""
    session.ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_A_TIME):
                yield make(batch.iloc[at : at + ROWS_AT_A_TIME])

    return df.mapInPandas(run, schema)


def bounded_sample(df: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each label at most, chosen by a hash of ``key``.

    Labels with fewer rows are kept whole. The share drawn from each label follows from one
    grouped count, so no label is ever gathered in one task.
    """
    sizes = df.groupBy(label).agg(F.count("*").alias("label_rows"))
    spread = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        df.join(F.broadcast(sizes), label)
        .where(spread < F.lit(float(rows)) / F.col("label_rows"))
        .drop("label_rows")
    )
