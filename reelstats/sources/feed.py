"""Parsing and validating the incoming feed of raw rating lines.

A feed line is ``user_id::movie_id::rating::ts``. It is valid when, after one trailing
carriage return is removed, it splits on ``::`` into exactly four fields which, trimmed of
spaces, are: two positive 64-bit integers of decimal digits, a rating equal to one of
0.5, 1.0, ..., 5.0 and a time of digits only no later than 2100-01-01 (4102444800).
Invalid lines go to a quarantine with the first check they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import DIGITS, positive_id, strip_one_trailing_cr

# Latest accepted rating time, 2100-01-01 00:00:00 UTC in epoch seconds.
MAX_TS = 4102444800
# A rating is written as a plain decimal number, e.g. "4", "3.5" or "4.0".
RATING_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
KEY = ["user_id", "movie_id", "ts"]

# Reasons, in the order the checks are made.
REASON_BLANK = "blank line"
REASON_FIELDS = "not four fields"
REASON_USER = "bad user_id"
REASON_MOVIE = "bad movie_id"
REASON_RATING = "bad rating"
REASON_TS = "bad ts"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse every feed line; keeps ``file, line_no, line`` and adds the typed fields and ``reason``.

    ``reason`` is null for a valid line; the typed fields are null for an invalid one.
    """
    split = lines.select("file", "line_no", "line", F.split(strip_one_trailing_cr("line"), "::", -1).alias("_fields"))
    texts = F.struct(F.size("_fields").alias("_size"), *[F.trim(F.get("_fields", i)).alias(f"_s{i}") for i in range(4)])
    # Through ``inline`` every line is split once: Spark would otherwise repeat the split in each expression and filter below.
    cut = split.select("file", "line_no", "line", F.inline(F.array(texts)))
    typed = cut.select(
        "file", "line_no", "line", "_size", "_s0", "_s2", "_s3", positive_id("_s0").alias("_u"), positive_id("_s1").alias("_m"),
        F.col("_s2").try_cast("double").alias("_r"), F.col("_s3").try_cast("long").alias("_t"),
    )
    rating, ts = F.col("_r"), F.col("_t")
    rating_ok = F.col("_s2").rlike(RATING_PATTERN) & (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)
    ts_ok = F.col("_s3").rlike(DIGITS) & ts.isNotNull() & (ts <= MAX_TS)
    reason = (
        F.when((F.col("_size") == 1) & (F.col("_s0") == ""), F.lit(REASON_BLANK))
        .when(F.col("_size") != 4, F.lit(REASON_FIELDS))
        .when(F.col("_u").isNull(), F.lit(REASON_USER))
        .when(F.col("_m").isNull(), F.lit(REASON_MOVIE))
        .when(~F.coalesce(rating_ok, F.lit(False)), F.lit(REASON_RATING))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit(REASON_TS))
    )
    parsed = typed.select("file", "line_no", "line", reason.alias("reason"), "_u", "_m", "_r", "_t")
    ok = F.col("reason").isNull()
    return parsed.select(
        "file",
        "line_no",
        "line",
        "reason",
        F.when(ok, F.col("_u")).alias("user_id"),
        F.when(ok, F.col("_m")).alias("movie_id"),
        F.when(ok, F.col("_r")).alias("rating"),
        F.when(ok, F.col("_t")).alias("ts"),
    )


def valid_feed_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: ``file, line_no, user_id, movie_id, rating, ts``."""
    return parsed.where(F.col("reason").isNull()).select(
        "file", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def rejected_feed_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: ``file, line_no, line, reason`` of every invalid line, text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def first_per_key(valid: DataFrame) -> DataFrame:
    """One valid row per rating key, the one with the lowest ``(file, line_no)``.

    A single grouped aggregate with a partial (map-side) step, so re-sent and doubled lines
    collapse before the shuffle.
    """
    first = F.min(F.struct("file", "line_no", "rating")).alias("_first")
    return valid.groupBy(*KEY).agg(first).select(
        *KEY,
        F.col("_first.rating").alias("rating"),
        F.col("_first.file").alias("file"),
        F.col("_first.line_no").alias("line_no"),
    )


def counts_per_file(parsed: DataFrame) -> DataFrame:
    """Valid and rejected line counts per feed file."""
    valid = F.col("reason").isNull()
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_rejected"),
    )
