"""Invalid feed lines, set aside as the files stream in, and a report on them.

The quarantine is a plain file sink: its log commits every batch of files as a whole, so after a stop or
a crash no line is lost and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources import feed
from reelstats.streaming.feed_stream import feed_stream, file_lines

# The field named in the report for each reason; a blank line has no fields.
FIELD_OF_REASON = {
    feed.REASON_BLANK: "fields",
    feed.REASON_FIELDS: "fields",
    feed.REASON_USER: "user_id",
    feed.REASON_MOVIE: "movie_id",
    feed.REASON_RATING: "rating",
    feed.REASON_TS: "ts",
}
SCHEMA = "file string, line_no bigint, line string, reason string"


def start_quarantine(spark: SparkSession, root: str, out: str, files_per_batch: int = 100, pattern: str = "incoming/*/*") -> StreamingQuery:
    """Read the feed files under ``root`` that are new since the last run, and add their invalid lines to ``out``.

    ``out`` gets the folders ``lines`` (``file, line_no, line, reason``) and ``checkpoint``. Ends when all files are read.
    """
    lines = file_lines(feed_stream(spark, root, pattern, files_per_batch), root)
    rejected = feed.rejected_feed_lines(feed.parse_feed_lines(lines))
    writer = rejected.writeStream.format("parquet").option("path", f"{out}/lines").option("checkpointLocation", f"{out}/checkpoint")
    return writer.trigger(availableNow=True).start()


def quarantine_report(spark: SparkSession, out: str) -> DataFrame:
    """Per feed file and first failed check: the quarantined lines, and the number of the first of them."""
    names = F.create_map(*[F.lit(x) for pair in FIELD_OF_REASON.items() for x in pair])
    lines = spark.read.schema(SCHEMA).parquet(f"{out}/lines")
    return lines.groupBy("file", names[F.col("reason")].alias("reason")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
