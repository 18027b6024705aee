"""Parsing the movie catalogue file, one ``movie_id::title::genres`` line per row.

Each line splits on ``::`` into at most three fields; the third keeps any further ``::``
and missing fields are ''. The first field, trimmed, must be a positive integer or the line
is skipped (blank lines, headers, comments). Title and genres are kept exactly as written.
For an id on several lines the lowest line number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import positive_id


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "::", 3)
    return lines.select(
        "line_no",
        "line",
        positive_id(F.trim(F.get(parts, 0))).alias("movie_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def parsed_movie_lines(lines: DataFrame) -> DataFrame:
    """Every catalogue line with a valid id: ``line_no, movie_id, title, genres``."""
    return _fields(lines).where(F.col("movie_id").isNotNull()).drop("line")


def skipped_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines without a valid id: ``line_no, line``."""
    return _fields(lines).where(F.col("movie_id").isNull()).select("line_no", "line")


def movies(lines: DataFrame) -> DataFrame:
    """One row per movie id, from its lowest-numbered line: ``movie_id, title, genres``."""
    first = F.min(F.struct("line_no", "title", "genres")).alias("_first")
    return (
        parsed_movie_lines(lines)
        .groupBy("movie_id")
        .agg(first)
        .select("movie_id", F.col("_first.title").alias("title"), F.col("_first.genres").alias("genres"))
    )


def catalogue_conflicts(lines: DataFrame) -> DataFrame:
    """Movie ids on two or more lines: line count, distinct (title, genres) pairs, winning line."""
    return (
        parsed_movie_lines(lines)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.col("title"), F.col("genres")).alias("n_variants"),
            F.min("line_no").alias("kept_line_no"),
        )
        .where(F.col("n_lines") >= 2)
    )
