"""Inputs shared by the analyses: the parsed catalogue, the valid feed and the wide rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators.enrich import distinct_ratings, enrich, with_calendar
from reelstats.sources.catalogue import movies
from reelstats.sources.feed import first_per_key, parse_feed_lines, valid_feed_rows


def parsed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue movie id."""
    return movies(tables.movie_lines(spark, folder))


def unique_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ratings with copies counted once."""
    return distinct_ratings(tables.ratings(spark, folder))


def enriched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table over unique ratings, null ratings included."""
    return enrich(unique_ratings(spark, folder), parsed_movies(spark, folder))


def rated(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table without null ratings: the input of every profile and model."""
    return enriched_ratings(spark, folder).where(F.col("rating").isNotNull())


def rated_times(spark: SparkSession, folder: str) -> DataFrame:
    """The unique non-null ratings with their calendar parts, for analyses that need no catalogue."""
    return with_calendar(unique_ratings(spark, folder).where(F.col("rating").isNotNull()))


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line with its parsed fields and rejection reason."""
    return parse_feed_lines(tables.rating_lines(spark, folder))


def valid_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid feed lines, repeats included."""
    return valid_feed_rows(parsed_feed(spark, folder))


def new_feed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One valid feed row per rating key, the lowest ``(file, line_no)`` winning."""
    return first_per_key(valid_feed(spark, folder)).select("user_id", "movie_id", "rating", "ts")
