"""Analyses of the movie catalogue file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.functions.text import movie_year
from reelstats.plans.common import parsed_movies
from reelstats.session import materialize, scratch_path
from reelstats.sources import catalogue


def parse_movie_catalogue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per movie id: its title and genres from the lowest-numbered line.

    Writes three tables under ``out`` (a new folder in the shared folder when not given):
    ``movies`` (returned), ``skipped`` (lines without a valid id) and ``conflicts`` (ids seen
    on several lines, with the line that wins).
    """
    base = (out or scratch_path(spark, "catalogue")).rstrip("/")
    lines = tables.movie_lines(spark, folder)
    materialize(catalogue.skipped_movie_lines(lines), "skipped", path=f"{base}/skipped")
    materialize(catalogue.catalogue_conflicts(lines), "conflicts", path=f"{base}/conflicts")
    return materialize(catalogue.movies(lines), "movies", path=f"{base}/movies")


def catalogue_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids on several lines: how many lines, how many distinct variants, and the kept line."""
    return catalogue.catalogue_conflicts(tables.movie_lines(spark, folder))


def skipped_catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines skipped for want of a valid movie id (blank, header, comment, bad id)."""
    return catalogue.skipped_movie_lines(tables.movie_lines(spark, folder))


def extract_movie_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's release year: the first '(dddd)' in its title, null when there is none."""
    return parsed_movies(spark, folder).select("movie_id", "title", movie_year(F.col("title")).alias("movie_year"))
