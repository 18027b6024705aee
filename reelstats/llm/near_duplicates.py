"""Near-duplicate documents: MinHash bands propose, full shingle sets decide, components group."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents, numbered_rows, per_batch
from reelstats.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 40, 5
#: Rows of one side of a comparison task, and their shingles, about.
CELL_ROWS, CELL_SHINGLES = 2048, 4_000_000
#: A pair at the similarity limit agrees in 150 of the 200 minima on average, with a standard
#: deviation of 6; pairs five deviations below that are not compared in full.
LEAST_AGREEMENT = 119

_MIX = np.uint64(0x9E3779B97F4A7C15)
_EIGHT_ONES = np.uint64(0x0101010101010101)
_DRAWN = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
_FACTOR, _SHIFT = _DRAWN[0] | np.uint64(1), _DRAWN[1]


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word shingles.

    A-Z are lower-cased; words are what white space (0x20, 0x09 to 0x0D) separates. A text
    with fewer than five words has one shingle, one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    rolled = each[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + each[k : k + n]
    return np.unique(rolled ^ (rolled >> np.uint64(32)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash ``factor * x + shift`` over the shingles."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024, None] * _FACTOR + _SHIFT
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _signed(batch: pd.DataFrame) -> pd.DataFrame:
    out = []
    for text in batch["text"]:
        shingles = shingle_hashes(text)
        if len(shingles) == 0:
            out.append((0, None, None, None))
            continue
        signature = ((minima(shingles) * _MIX) >> np.uint64(56)).astype(np.uint8)
        bucket = np.arange(BANDS, dtype=np.int64)
        for row in signature.reshape(BANDS, ROWS).T:
            bucket = (bucket << 8) + row
        same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
        out.append((len(shingles), same, bucket, signature.tobytes()))
    made = pd.DataFrame(out, columns=["n_shingles", "same", "buckets", "signature"])
    made.insert(0, "doc_id", batch["doc_id"].to_numpy())
    return made


def _shingled(batch: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_hashes(t).tobytes() for t in batch["text"]]})


def _linked(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two full shingle sets reach the similarity limit."""
    few, many = sorted((len(left), len(right)))
    if 100 * few < SIMILARITY_PERCENT * many:
        return False
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (few + many - both)


def _similar(batch: pd.DataFrame) -> pd.DataFrame:
    """Pairs whose full shingle sets reach the similarity limit."""
    keep, last, right = [], None, None
    for b, text_a, text_b in batch[["b", "text_a", "text_b"]].itertuples(index=False):
        if b != last:
            last, right = b, shingle_hashes(text_b)
        keep.append(_linked(shingle_hashes(text_a), right))
    return batch.loc[keep, ["a", "b"]]


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that are links, decided on whole texts."""
    pairs = session.materialize(pairs, "nearest-pairs")
    wanted = session.broadcast_if_small(
        session.materialize(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), "nearest-ids")
    )
    texts = docs.join(wanted, "doc_id", "left_semi")
    joined = (
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        .join(session.broadcast_if_small(pairs), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return session.materialize(per_batch(joined, _similar, "a long, b long"), "nearest-links")


class _Cell:
    """The documents of one comparison task: two sides of one bucket."""

    def __init__(self, rows: pd.DataFrame):
        self.left, self.right = rows[rows["is_left"]], rows[~rows["is_left"]]
        self.left_of, self.right_of = self.left["component"].to_numpy(copy=True), self.right["component"].to_numpy(copy=True)
        self.band = int(rows["bucket"].iat[0]) >> 8 * ROWS

    def candidates(self):
        """Each left place with the right places that may be similar, best first.

        Only documents of different components count, and only in the first bucket that they
        share, so that a pair is looked at once.
        """
        if self.left.empty or self.right.empty:
            return
        matrix = np.frombuffer(b"".join(self.right["signature"]), np.uint8).reshape(-1, BANDS * ROWS)
        for place, signature in enumerate(self.left["signature"]):
            same = matrix == np.frombuffer(signature, np.uint8)
            # Eight flags are added at a time; no sum exceeds the 200 minima, so it fits a byte.
            equal = ((same.view(np.uint64).sum(axis=1) * _EIGHT_ONES) >> np.uint64(56)).astype(np.int64)
            at = np.flatnonzero((equal >= LEAST_AGREEMENT) & (self.right_of != self.left_of[place]))
            if len(at):
                first = same[at].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
                at = at[first == self.band]
                yield place, at[np.argsort(-equal[at], kind="stable")]

    def merge(self, place: int, other: int) -> None:
        """Let the components of a left and a right document be one from here on."""
        gone, stays = self.right_of[other], self.left_of[place]
        self.right_of[self.right_of == gone] = stays
        self.left_of[self.left_of == gone] = stays


def _worth_comparing(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of a cell that have a candidate in it."""
    cell = _Cell(rows)
    left, right = np.zeros(len(cell.left), bool), np.zeros(len(cell.right), bool)
    for place, at in cell.candidates():
        left[place] |= len(at) > 0
        right[at] = True
    return pd.concat([cell.left[left], cell.right[right]])


def _cell_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the components of a cell, decided on full shingle sets.

    A link joins two components for the rest of the cell, so there are fewer links than components.
    """
    cell, found = _Cell(rows), []
    ids, sets = cell.right["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in cell.right["shingles"]]
    own_ids, own_sets = cell.left["doc_id"].to_numpy(), cell.left["shingles"].to_numpy()
    for place, at in cell.candidates():
        own = np.frombuffer(own_sets[place], np.uint64)
        for other in at:
            if cell.right_of[other] != cell.left_of[place] and _linked(own, sets[other]):
                found.append((own_ids[place], ids[other]))
                cell.merge(place, other)
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def _missed_links(buckets: DataFrame, components: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between documents that share a bucket but lie in different components.

    In each bucket, the documents outside its largest component are compared with all of it, in
    cells of bounded size; a bucket that is one component needs nothing. Full shingle sets travel
    only to the cells where their document has a candidate.
    """
    labelled = buckets.join(
        session.broadcast_if_small(components.withColumnRenamed("node", "doc_id")), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    lead = (
        labelled.groupBy("bucket", "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("size"))
        .groupBy("bucket").agg(
            F.max_by("component", F.struct("rows", "component")).alias("lead"),
            F.greatest(F.sum("rows") / CELL_ROWS, F.sum("size") / CELL_SHINGLES).alias("load"),
            F.count("*").alias("components"),
        ).where("components > 1").select("bucket", "lead", F.ceil("load").alias("parts"))
    )
    mixed = session.materialize(labelled.join(lead, "bucket").join(signed.select("doc_id", "signature"), "doc_id"), "mixed")
    own, every = F.pmod(F.xxhash64("doc_id"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    columns = ["bucket", "doc_id", "component", "signature"]
    right = mixed.select(*columns, own.alias("i"), every.alias("j"), F.lit(False).alias("is_left"))
    left = mixed.where("component <> lead").select(*columns, every.alias("i"), own.alias("j"), F.lit(True).alias("is_left"))
    cells = right.union(left)
    # Comparing takes far longer than reading, so tasks are cut by rows, not by bytes.
    tasks, cell = max(8, -(-mixed.count() // CELL_ROWS)), ["bucket", "i", "j"]
    schema = "bucket long, doc_id long, component long, signature binary, i long, j long, is_left boolean"
    compared = session.materialize(cells.repartition(tasks, *cell).groupBy(*cell).applyInPandas(_worth_comparing, schema), "compared")
    wanted = session.broadcast_if_small(session.materialize(compared.select("doc_id").distinct(), "compared-ids"))
    sets = per_batch(docs.join(wanted, "doc_id", "left_semi"), _shingled, "doc_id long, shingles binary")
    links = compared.join(sets, "doc_id").repartition(tasks, *cell).groupBy(*cell).applyInPandas(_cell_links, "a long, b long")
    return session.materialize(links, "missed-links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose 5-word shingle sets are linked by a Jaccard similarity of 0.75 or more.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest document reachable over links, itself
    included) and ``kept`` (whether that is the document itself). Texts without words are
    linked with nothing. Rows that repeat a ``doc_id`` get the same component.

    Equal sets are one class from the start. Each class then meets the smallest class with
    which it shares a MinHash bucket, which joins large groups of copies without listing
    their pairs. Buckets that still mix components are searched in full, and each comparison
    task returns fewer links than it has components. All
    links are confirmed on full sets. A pair exactly at the limit shares a bucket with
    probability 0.99998.
    """
    docs = docs.select("doc_id", "text")
    signed = session.materialize(
        per_batch(docs, _signed, "doc_id long, n_shingles long, same binary, buckets array<long>, signature binary"), "signed"
    )
    classes = session.materialize(signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id")), "classes")
    firsts = signed.join(session.broadcast_if_small(classes.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = firsts.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    buckets = session.materialize(members.join(shared.select("bucket", "first"), "bucket"), "buckets")
    nearest = buckets.groupBy("doc_id").agg(F.min("first").alias("b")).where("b < doc_id")
    links = _confirmed(nearest.select(F.col("doc_id").alias("a"), "b"), docs)
    links = links.union(_missed_links(buckets.drop("first"), connected_components(links), firsts, docs))
    components = connected_components(links)
    named = classes.join(components, classes["doc_id"] == components["node"], "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "same")
        .join(session.broadcast_if_small(session.materialize(named, "named")), "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Rows are told apart by their place, not by ``doc_id``: of repeated rows one stays, and rows
    with a null or repeated ``doc_id`` are judged by their own text. Rows without words all stay.
    """
    rows, number = numbered_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"))
    kept = session.materialize(groups.where("kept").select(F.col("doc_id").alias(number)), "kept")
    return rows.join(session.broadcast_if_small(kept), number, "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(documents(spark, folder))
