"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of a group (say, a language) are leaves in order of a key. Every run of ``FANOUT``
consecutive nodes becomes one parent, until one node is left: the group's root. The roots of all
groups, in order of the group, are combined likewise.

Leaves lie in blocks of ``BLOCK`` consecutive ones, whose trees need no other data. Above them the
blocks exchange digests like a butterfly: in each round, ``FANOUT`` blocks that lie one subtree apart
swap the roots of their subtrees, and each of them hashes the common parent itself. So every
block ends with the proof up to the root, and nothing is sent back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats import session

FANOUT = 8
#: Levels of the tree within a block, and the leaves of a block.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row, in hexadecimal: of each column's length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: _parent(F.slice(nodes, run * FANOUT + 1, F.lit(FANOUT))))


def _beside(nodes: Column, first: Column, place: Column) -> Column:
    """The siblings before and after place ``place`` of the run of ``nodes`` that begins at ``first``."""
    return F.struct(
        F.slice(nodes, first + 1, place).alias("left"), F.slice(nodes, first + place + 2, F.lit(FANOUT - 1) - place).alias("right")
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of leaves of ``nodes`` (``tree``, ``key``, ``digest``, ``carried``), with the nodes above them.

    Leaves are sorted by ranges of the key. A leaf's place in its tree follows from its place in
    its range and the sizes of the ranges before it.
    """
    ordered = nodes.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    ordered = session.materialize(ordered.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ordered.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    ranges = session.materialize(
        ranges.select(F.col("tree").alias("t"), F.col("range").alias("r"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")),
        "leaf-ranges",
    )
    placed = ordered.join(session.broadcast_if_small(ranges), F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r")))
    place = F.col("at") + F.col("shift")
    leaf = F.struct(place.alias("place"), "digest", "key", "carried")
    blocks = placed.groupBy("tree", "size", F.floor(place / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(leaf)).alias("leaves"))
    blocks = blocks.withColumn("level0", F.transform("leaves", lambda x: x["digest"]))
    for level in range(BLOCK_LEVELS):
        below = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("size") > FANOUT**level, _parents(below)).otherwise(below))
    return session.materialize(blocks, "leaf-blocks")


def _exchange(state: DataFrame, stride: int) -> DataFrame:
    """One round between blocks whose subtrees have ``stride`` blocks each.

    Block number ``lane`` of a subtree meets the blocks of the same lane in the sibling subtrees. The
    last subtree of a tree may have fewer blocks; they stand in for the missing lanes too.
    """
    subtree = F.floor(F.col("block") / stride)
    lane = F.col("block") - subtree * stride
    members = F.least(F.lit(stride).cast("long"), F.col("blocks") - subtree * stride)
    own = F.struct("block", "proof")
    sent = state.select(
        "tree", "blocks", "digest", subtree.alias("subtree"), lane.alias("own_lane"), own.alias("own"),
        F.explode(F.sequence(lane, F.lit(stride - 1).cast("long"), members)).alias("lane"),
    )
    message = F.struct("subtree", "digest", F.when(F.col("lane") == F.col("own_lane"), F.col("own")).alias("own"))
    met = sent.groupBy("tree", "blocks", F.floor(F.col("subtree") / FANOUT).alias("parent"), "lane").agg(
        F.array_sort(F.collect_list(message)).alias("met")
    )
    met = met.withColumn("digests", F.transform("met", lambda m: m["digest"])).withColumn("digest", _parent(F.col("digests")))
    each = met.select("tree", "blocks", "digest", "digests", F.posexplode("met").alias("place", "m")).where("m.own is not null")
    return each.select(
        "tree", "blocks", F.col("m.own.block").alias("block"), "digest",
        F.concat("m.own.proof", F.array(_beside(F.col("digests"), F.lit(0), F.col("place")))).alias("proof"),
    )


def _block_proofs(blocks: DataFrame) -> DataFrame:
    """For every block the root of its tree (``digest``) and the siblings on the way up to it (``proof``)."""
    no_proof = F.array().cast("array<struct<left:array<string>,right:array<string>>>")
    count = F.ceil(F.col("size") / BLOCK)
    state = blocks.select("tree", count.alias("blocks"), "block", F.get(f"level{BLOCK_LEVELS}", F.lit(0)).alias("digest"), no_proof.alias("proof"))
    most = blocks.agg(F.max(count)).collect()[0][0] or 0
    stride, ended = 1, []
    while stride < most:
        ended.append(state.where(F.col("blocks") <= stride))
        state = session.materialize(_exchange(state.where(F.col("blocks") > stride), stride), "exchange")
        stride *= FANOUT
    for some in ended:
        state = state.unionByName(some)
    return session.materialize(state.drop("blocks"), "block-proofs")


def _leaf_proofs(blocks: DataFrame, upper: DataFrame) -> DataFrame:
    """Every leaf with its whole proof and the further columns of ``upper``, a row per block."""
    further = [c for c in upper.columns if c not in ("tree", "block", "proof")]
    upper = upper.withColumnsRenamed({"tree": "t", "block": "b", "proof": "upper"})
    joined = blocks.join(session.broadcast_if_small(upper), F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")))

    def proved(leaf: Column) -> Column:
        steps = []
        for level in range(BLOCK_LEVELS):
            node = F.floor((leaf["place"] % BLOCK) / FANOUT**level).cast("int")
            step = _beside(F.col(f"level{level}"), node - node % FANOUT, node % FANOUT)
            steps.append(F.when(F.col("size") > FANOUT**level, step))
        within = F.filter(F.array(*steps), lambda s: s.isNotNull())
        return F.struct(leaf["key"].alias("key"), leaf["digest"].alias("leaf"), leaf["carried"].alias("carried"), F.concat(within, "upper").alias("proof"))

    return joined.select("tree", *further, F.explode(F.transform("leaves", proved)).alias("x")).select("tree", *further, "x.*")


def build_manifest(rows: DataFrame, group: str, key: str, digest: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``rows``: a leaf per row, with the roots above it and the proof that leads there.

    ``digest`` names the column with each row's own digest (see ``row_digest``). Returns the columns
    ``group``, ``key`` and ``carried`` with ``leaf``, ``subroot`` (the root of the group), ``root`` (of the
    whole dataset) and ``proof``: per level the digests of the siblings ``left`` and ``right`` of
    the node on the way up. A null group is a group, and comes first; text is ordered by its bytes. Rows
    of equal key are ordered by digest. An empty table has an empty manifest.
    """
    nodes = rows.select(
        F.col(group).alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
        F.struct(F.lit(0).alias("_"), *carried).alias("carried"),
    )
    blocks = _blocks(nodes)
    upper = _block_proofs(blocks)
    subroots = upper.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.lit(0).alias("carried"))
    top = _blocks(subroots)
    top = _leaf_proofs(top, _block_proofs(top)).select(
        F.col("key").alias("g"), F.col("digest").alias("root"), F.col("leaf").alias("subroot"), F.col("proof").alias("last")
    )
    top = session.materialize(top, "group-proofs")
    upper = upper.drop("digest").join(session.broadcast_if_small(top), F.col("tree").eqNullSafe(F.col("g")))
    upper = session.materialize(upper.select("tree", "block", "subroot", "root", F.concat("proof", "last").alias("proof")), "upper-proofs")
    return _leaf_proofs(blocks, upper).select(
        F.col("tree").alias(group), F.col("key").alias(key), *[F.col(f"carried.{c}").alias(c) for c in carried], "leaf", "subroot", "root", "proof"
    )


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf digest and a proof lead to; it equals the manifest's if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: _parent(F.concat(step["left"], F.array(node), step["right"])))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return _parent(F.flatten(F.transform(proof, lambda step: F.concat(step["left"], step["right"]))))
