"""What was known before each moment: number and sum of the earlier rows of a key.

The rows are moved once, to the windows of their key. A key with very many rows would fill one task;
so its rows are dealt to spans of time, with a window each, and what the earlier spans hold is added from a small
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a span, in seconds, and rows from which a key is dealt to spans.
SPAN = 30 * 86_400
MOST_ROWS = 1_000_000


def with_earlier(rows: DataFrame, key: str, value: str, name: str, ts: str = "ts", most_rows: int = MOST_ROWS) -> DataFrame:
    """``rows`` with ``{name}_n`` and ``{name}_mean``, the number and mean of the ``value`` of the key's rows with a lower ``ts``.

    The number is 0 and the mean null where nothing is earlier. ``value`` must not be null. ``rows`` are read
    up to three times, so they should stem from a written table.
    """
    # At most one key per ``most_rows`` rows.
    large = [r[0] for r in rows.groupBy(key).count().where(F.col("count") > most_rows).collect()]
    is_large = F.col(key).isin(large)
    spanned = rows.withColumn("_span", F.when(is_large, F.floor(F.col(ts) / SPAN)) if large else F.lit(None).cast("long"))
    earlier = Window.partitionBy(key, "_span").orderBy(ts).rangeBetween(Window.unboundedPreceding, -1)
    counted = spanned.withColumns({"_n": F.count(F.lit(1)).over(earlier), "_total": F.sum(value).over(earlier)})
    n, total = F.col("_n"), F.col("_total")
    if large:
        before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        sums = spanned.where(is_large).groupBy(key, "_span").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
        spans = sums.select(key, "_span", F.sum("n").over(before).alias("_spans_n"), F.sum("total").over(before).alias("_spans_total"))
        counted = counted.join(F.broadcast(spans), [key, "_span"], "left")
        n = n + F.coalesce("_spans_n", F.lit(0))
        total = F.coalesce("_total", F.lit(0.0)) + F.coalesce("_spans_total", F.lit(0.0))
    return counted.select(*rows.columns, n.alias(f"{name}_n"), F.when(n > 0, total / n).alias(f"{name}_mean"))
