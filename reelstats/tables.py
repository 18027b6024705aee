"""Loading the rating tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the stored tables; files are read with them, never inferred.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
MOVIE_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "hourly_lines": RATING_LINES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_lines")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines")


def hourly_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_lines")


def all_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of both feeds; their file names differ."""
    return rating_lines(spark, folder).unionByName(hourly_lines(spark, folder))
