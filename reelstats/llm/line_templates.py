"""Lines that recur across documents, found as templates of a fixed-depth parse tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents, per_batch
from reelstats.llm.near_duplicates import shingle_hashes

#: Leading words that lead to a leaf of the tree, below the number of words.
LEADING_WORDS = 3
#: A template recurs when at least this many documents have it that are not copies of each other.
MIN_DOCUMENTS = 3
#: Share of a line's words that its template must keep; else the line stands for itself.
LEAST_FIXED = 0.7
#: Holders of one template that a task compares with each other, about.
PART_HOLDERS = 2000

#: Where each of 64 equal ranges of 64-bit hashes begins.
_RANGES = np.arange(64, dtype=np.uint64) << np.uint64(58)


def _content() -> Column:
    """What stands for a document's text: exact copies have it in common."""
    return F.xxhash64("text").alias("content")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place, its leaf, and a hash of its document's text.

    Numbers are variable fields from the start: every run of digits becomes ``0``. Blanks
    separate words.
    """
    split = docs.where("text is not null").select("doc_id", _content(), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    rows = split.withColumn("line", F.trim(F.regexp_replace("line", "[0-9]+", "0"))).where("line <> ''")
    n_words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(n_words, F.substring_index("line", " ", LEADING_WORDS))
    return rows.select("doc_id", "line_no", "content", leaf.alias("leaf"), F.xxhash64("line").alias("own"), n_words.alias("n_words"), "line")


def _templates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Template of the lines that are not alone in their leaf: rare words become wildcards.

    A word is fixed if enough different lines of the leaf have it at its position.
    """
    different = lines.select("leaf", "own").distinct().groupBy("leaf").agg(F.count("*").alias("n"))
    busy = session.materialize(different.where(F.col("n") >= MIN_DOCUMENTS).select("leaf"), "leaves")
    texts = _lines(docs).join(session.broadcast_if_small(busy), "leaf", "left_semi").select("leaf", "own", "n_words", "line")
    texts = session.materialize(texts.dropDuplicates(["leaf", "own"]), "busy-lines")
    placed = texts.select("leaf", "own", "n_words", F.posexplode(F.split("line", " ")).alias("at", "word"))
    fixed = placed.groupBy("leaf", "at", "word").agg(F.count("*").alias("lines")).where(F.col("lines") >= MIN_DOCUMENTS)
    return (
        placed.join(fixed, ["leaf", "at", "word"])
        .groupBy("leaf", "own")
        .agg(F.count("*").alias("fixed"), F.first("n_words").alias("n_words"), F.sum(F.xxhash64("at", "word").cast("decimal(38,0)")).alias("kept"))
        .where(F.col("fixed") >= LEAST_FIXED * F.col("n_words"))
        .select("leaf", "own", F.xxhash64("leaf", "kept").alias("general"))
    )


def _outlines(batch: pd.DataFrame) -> pd.DataFrame:
    """A text's outline: in each of 64 ranges of hashes, one byte of its least shingle (0 if none)."""
    out = []
    for text in batch["text"]:
        shingles = shingle_hashes(text)
        least = np.append(shingles, np.uint64(0))[np.searchsorted(shingles, _RANGES)]
        found = (least >> np.uint64(58) == np.arange(64, dtype=np.uint64)) & (np.searchsorted(shingles, _RANGES) < len(shingles))
        out.append(np.where(found, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes())
    return pd.DataFrame({"content": batch["content"], "outline": out})


def _are_copies(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two outlines agree in half of the ranges that either text has."""
    either = (a | b) != 0
    return 2 * np.count_nonzero((a == b) & either) >= np.count_nonzero(either)


def _unlike_holders(holders: DataFrame, keys: list[str], enough: int) -> DataFrame:
    """For each value of ``keys``, up to ``enough`` holders of the template that are no copies of each other.

    A task reads its rows in order and remembers only the holders kept for the current value.
    """
    def keep(batches):
        current, kept = None, []
        for batch in batches:
            rows = []
            for at, (key, outline) in enumerate(zip(zip(*[batch[k] for k in keys]), batch["outline"])):
                if key != current:
                    current, kept = key, []
                if len(kept) < enough:
                    outline = np.frombuffer(outline, np.uint8)
                    if not any(_are_copies(outline, k) for k in kept):
                        kept.append(outline)
                        rows.append(at)
            yield batch.iloc[rows][["template", "content", "outline"]]

    ordered = holders.repartition(*keys).sortWithinPartitions(*keys, "content")
    return ordered.mapInPandas(keep, "template long, content long, outline binary")


def _recurring(holders: DataFrame, docs: DataFrame, min_documents: int) -> DataFrame:
    """The templates that enough documents have which are no copies of each other.

    ``holders`` has ``template`` and ``content``. The holders of a common template are first
    thinned out in parts, then together.
    """
    counts = holders.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    counts = session.broadcast_if_small(session.materialize(counts, "common"))
    part = F.pmod("content", F.ceil(F.col("n") / PART_HOLDERS)).alias("part")
    holders = session.materialize(holders.join(counts, "template").select("template", "content", part), "holders")
    compared = session.broadcast_if_small(session.materialize(holders.select("content").distinct(), "compared"))
    texts = docs.where("text is not null").select(_content(), "text").join(compared, "content", "left_semi")
    outlines = session.materialize(per_batch(texts, _outlines, "content long, outline binary"), "outlines").dropDuplicates(["content"])
    unlike = _unlike_holders(holders.join(outlines, "content"), ["template", "part"], min_documents)
    unlike = _unlike_holders(unlike, ["template"], min_documents)
    return unlike.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("template")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Find the lines whose template recurs across documents.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``content`` (a hash of the text) and
    ``line_no`` (from 0) of each. A template recurs if at least ``min_documents`` documents have
    it that are not copies of each other. Texts that share about half of their 5-word shingles
    count as copies here, because two edits of one text differ more from each other than from it.
    So the lines of a document that was copied many times don't recur for that alone, and
    its copies don't hide a line that other documents share with it.
    """
    lines = session.materialize(_lines(docs).drop("line", "n_words"), "lines")
    general = session.materialize(_templates(docs, lines), "templates")
    named = lines.join(session.broadcast_if_small(general), ["leaf", "own"], "left").withColumn(
        "template", F.coalesce("general", F.xxhash64("leaf", "own"))
    )
    recurring = session.materialize(_recurring(named.select("template", "content").distinct(), docs, min_documents), "recurring")
    return named.join(session.broadcast_if_small(recurring), "template", "left_semi").select("doc_id", "content", "line_no")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove the lines whose template recurs across documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are carried along, and ``n_chars`` is
    brought up to date if there. Adds ``n_lines_dropped``. Every row is kept, with an empty text
    if all its lines recur; null texts stay null. Each row loses the lines of its own text, also
    if its ``doc_id`` is null or repeated.
    """
    dropped = session.materialize(recurring_lines(docs.select("doc_id", "text"), min_documents), "dropped")
    places = dropped.groupBy(F.col("doc_id").alias("id"), F.col("content").alias("held")).agg(F.collect_set("line_no").alias("gone"))
    places = session.broadcast_if_small(session.materialize(places, "places"))
    columns = [c for c in docs.columns if c != "n_lines_dropped"]
    # The row travels as one struct, so that its columns can have any names.
    whole = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("row_id"), _content().alias("row_content"))
    joined = whole.join(places, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_content") == F.col("held")), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    new = {"text": text}
    if "n_chars" in columns:
        changed = F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length(text))
        new["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return joined.select(
        *[new.get(c, F.col("row")[c]).alias(c) for c in columns], F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_dropped")
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without lines that recur across documents."""
    return drop_recurring_lines(documents(spark, folder))
