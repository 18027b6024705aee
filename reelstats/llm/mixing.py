"""Mixing sources to target weights: a fair schedule of blocks, earliest deadline first."""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents

#: The corpus is cut into about this many blocks, each from one source.
BLOCKS = 20_000
#: Without given weights, a source weighs as its number of documents to this power.
TEMPERING = 0.7
#: Documents that one task puts in order, about.
ORDERED_ROWS = 100_000


def fair_schedule(blocks: dict, weights: dict) -> list[tuple]:
    """Order the blocks of all sources by release times and deadlines from their weights.

    Block ``i`` of a source with share ``w`` may start at slot ``floor(i / w)`` and is due by
    ``ceil((i + 1) / w)``. Each slot takes the released block with the earliest deadline. At
    every slot, each source is less than one block away from its share. When a source runs
    out, the shares of the others are scaled up and their windows start anew at that slot.
    Returns ``(source, block, slot)``.
    """
    order: list[tuple] = []
    done = {s: 0 for s in blocks}
    active = [s for s in blocks if blocks[s] > 0]
    while active:
        total = sum(Fraction(weights[s]) for s in active)
        share = {s: Fraction(weights[s]) / total for s in active}
        waiting = [(0, i, s, 0) for i, s in enumerate(active)]
        ready: list[tuple] = []
        heapq.heapify(waiting)
        slot, running = 0, True
        while running:
            while waiting and waiting[0][0] <= slot:
                _, i, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (ceil((k + 1) / share[s]), i, s, k))
            _, i, s, k = heapq.heappop(ready)
            order.append((s, done[s], len(order)))
            done[s] += 1
            slot += 1
            heapq.heappush(waiting, (int((k + 1) / share[s]), i, s, k + 1))
            if done[s] == blocks[s]:
                active.remove(s)
                running = False
    return order


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Put all documents in an order that mixes their sources to target weights.

    ``docs`` has ``doc_id`` and ``source``; other columns are carried along. Adds ``block``
    (within the source), ``slot`` (of the block in the mix) and ``position`` (of the document,
    from 0). No document is dropped or repeated: up to the end of the first source, every
    stretch holds the target weights to within a block, and from there on the remaining
    sources keep their relative weights. Within a source, documents come in the order of a
    hash, repeated rows next to each other. A null source is a source of its own; sources
    without a given weight, or with one that is not positive, come last, in equal parts.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("block", "slot", "position")]
    sizes = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    per_block = max(1, -(-sum(sizes.values()) // BLOCKS))
    if weights is None:
        weights = {s: round(n**TEMPERING, 6) for s, n in sizes.items()}
    names = sorted(sizes, key=lambda s: (s is not None, s))
    named = [s for s in names if weights.get(s, 0) > 0]
    counts = {s: -(-sizes[s] // per_block) for s in names}
    order = fair_schedule({s: counts[s] for s in named}, {s: Fraction(str(weights[s])) for s in named})
    late = fair_schedule({s: counts[s] for s in names if s not in named}, {s: 1 for s in names if s not in named})
    order += [(s, block, slot + len(order)) for s, block, slot in late]
    plan, start = [], 0
    for source, block, slot in order:
        plan.append((source, block, slot, start))
        start += min(per_block, sizes[source] - block * per_block)
    schedule = spark.createDataFrame(plan, "source string, block long, slot long, start long")

    # Number the documents of each source without gathering a source: count by hash range, then
    # rank within each range.
    parts = max(1, -(-sum(sizes.values()) // ORDERED_ROWS)) * 4
    # The row travels as one struct, so that its columns can have any names.
    spread = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", F.xxhash64("doc_id", F.lit("mix")).alias("hashed"))
    spread = spread.withColumn("range", F.floor((F.col("hashed") / F.lit(2.0**64) + 0.5) * parts))
    ranges = spread.groupBy("source", "range").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.partitionBy("source").orderBy("range")) - F.col("rows")
    offsets = session.broadcast_if_small(session.materialize(ranges.select(F.col("source").alias("s"), F.col("range").alias("r"), before.alias("before")), "ranges"))
    within = F.row_number().over(W.partitionBy("source", "range").orderBy("hashed", "doc_id")) - 1
    ranked = (
        spread.withColumn("within", within)
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("number", F.col("before") + F.col("within"))
        .select("row", "source", "number", F.floor(F.col("number") / per_block).alias("block"))
    )
    plan_rows = schedule.select(F.col("source").alias("s"), F.col("block").alias("b"), "slot", "start")
    return (
        ranked.join(F.broadcast(plan_rows), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .select(*[F.col("row")[c].alias(c) for c in columns], "block", "slot", (F.col("start") + F.col("number") % per_block).alias("position"))
    )


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All rows with their places, moved so that consecutive files hold consecutive positions.

    The places depend on ``doc_id`` and ``source`` only.
    """
    rows = docs.count()
    parts = max(1, min(-(-rows // 2000), 10_000))
    part = F.floor(F.col("position") * parts / max(rows, 1)).cast("int")
    return mix_sources(docs).repartitionById(parts, part).sortWithinPartitions("position")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in the order of the mix, with the place of every document."""
    return in_mixed_order(documents(spark, folder))
