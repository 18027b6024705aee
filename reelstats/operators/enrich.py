"""Building the wide rating table: ratings, catalogue attributes and UTC calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.calendar import nearest_sunday, rated_at, utc_month, utc_weekday, utc_year
from reelstats.functions.text import genre_list, movie_year
from reelstats.session import LOOKUP_BYTES, broadcast_if_small

RATING_KEY = ["user_id", "movie_id", "ts"]
ENRICHED_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "genres",
    "movie_year",
    "rating_year",
    "rating_month",
    "rating_day",
]


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with stored copies counted once (rows equal in the key are equal throughout).

    Copies are rare, so the rows are moved as they are, not looked through for copies first. They are moved by
    user: written in that order they take less room, and later sums per user move little.
    """
    return ratings.repartition("user_id").dropDuplicates(RATING_KEY)


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Rating keys stored in two or more rows, with the number of copies."""
    return (
        ratings.groupBy(*RATING_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add UTC ``rating_year``, ``rating_month`` and ``rating_day`` (Sunday 1)."""
    return df.withColumns(
        {
            "rating_year": utc_year(ts),
            "rating_month": utc_month(ts),
            "rating_day": utc_weekday(ts),
        }
    )


def rating_calendar(ratings: DataFrame) -> DataFrame:
    """Each rating's instant, UTC year, month, weekday and nearest-Sunday week."""
    return ratings.select(
        *RATING_KEY,
        rated_at("ts").alias("rated_at"),
        utc_year("ts").alias("rating_year"),
        utc_month("ts").alias("rating_month"),
        utc_weekday("ts").alias("rating_day"),
        nearest_sunday("ts").alias("week"),
    )


def join_movies(ratings: DataFrame, movies: DataFrame, broadcast_movies: bool = True) -> DataFrame:
    """Left join ratings to the catalogue on ``movie_id``; unlisted movies keep null attributes.

    The catalogue is broadcast only after its size is checked, so a hot movie holding a large
    share of the ratings never lands in one shuffle partition.
    """
    side = movies.select("movie_id", "title", "genres", movie_year("title").alias("movie_year"))
    if broadcast_movies:
        side = broadcast_if_small(side, LOOKUP_BYTES)
    return ratings.join(side, "movie_id", "left")


def enrich(ratings: DataFrame, movies: DataFrame, broadcast_movies: bool = True) -> DataFrame:
    """The wide table: key, rating, title, genres, release year and UTC calendar parts."""
    joined = join_movies(ratings, movies, broadcast_movies)
    return with_calendar(joined).select(*ENRICHED_COLUMNS)


def explode_genres(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per rating and single genre; an empty genres string gives '', a null one null."""
    keep = keep if keep is not None else ["user_id", "movie_id", "ts", "rating"]
    return df.select(*keep, F.explode_outer(genre_list("genres")).alias("genre"))
