"""Analyses of the incoming rating feed: ingestion, quarantine, known-key filters and the merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators import feed_merge
from reelstats.plans.common import new_feed_ratings, parsed_feed, valid_feed
from reelstats.session import materialize, scratch_path
from reelstats.sources.feed import counts_per_file, rejected_feed_lines, valid_feed_rows


def ingest_rating_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed rows of every valid feed line, with its file and line number; repeats kept.

    The feed is parsed once, against the declared schema of the line table, and the parse is
    written; the three results are then written from it under ``out`` (a new folder in the
    shared folder when not given): ``valid`` (returned), ``quarantine`` (every rejected line
    as stored, with the first check it fails) and ``file_counts`` (valid and rejected lines
    per file).
    """
    base = (out or scratch_path(spark, "ingest")).rstrip("/")
    parsed = materialize(parsed_feed(spark, folder), "parsed-feed")
    materialize(rejected_feed_lines(parsed), "quarantine", path=f"{base}/quarantine")
    materialize(counts_per_file(parsed), "file-counts", path=f"{base}/file_counts")
    return materialize(valid_feed_rows(parsed), "valid", path=f"{base}/valid")


def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: every invalid feed line as stored, with the first check it fails."""
    return rejected_feed_lines(parsed_feed(spark, folder))


def feed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: lines, valid, rejected, new ratings, and the range of valid times."""
    return feed_merge.feed_file_report(parsed_feed(spark, folder), tables.ratings(spark, folder))


def semi_join_known(spark: SparkSession, folder: str) -> DataFrame:
    """New feed ratings whose user and whose movie each already occur in the rating table."""
    known = feed_merge.split_known(new_feed_ratings(spark, folder), tables.ratings(spark, folder))
    return known.where(~F.col("unknown_user") & ~F.col("unknown_movie")).select(
        "user_id", "movie_id", "ts", "rating"
    )


def anti_join_removed(spark: SparkSession, folder: str) -> DataFrame:
    """New feed ratings removed by the known-users-and-movies filter, flagged by cause."""
    known = feed_merge.split_known(new_feed_ratings(spark, folder), tables.ratings(spark, folder))
    return known.where(F.col("unknown_user") | F.col("unknown_movie")).select(
        "user_id", "movie_id", "ts", "rating", "unknown_user", "unknown_movie"
    )


def merge_new_ratings(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Upsert the valid feed into the rating table; one row per rating key.

    The merge starts from the last committed version under ``table_root``, or from the stored
    ratings when there is none, so feeds merged in turn add up. The quarantine of invalid lines
    is written first, to a new folder in ``quarantine`` under the root; the merged table is then
    written as a new committed version and read back. Without ``table_root``, the root is a new
    folder in the shared checkpoint folder.
    """
    root = (table_root or scratch_path(spark, "rating-table")).rstrip("/")
    rejected = rejected_feed_lines(parsed_feed(spark, folder))
    materialize(rejected, "quarantine", path=f"{root}/quarantine/{uuid.uuid4().hex[:12]}")
    current = feed_merge.read_current(spark, root)
    stored = tables.ratings(spark, folder) if current is None else current
    return feed_merge.write_merged(stored, valid_feed(spark, folder), root)
