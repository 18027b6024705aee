"""Token-id files: documents encoded by a tokenizer and stored in Simple-8b blocks."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm import simple8b
from reelstats.llm.common import documents, per_batch

END_ID = 2
#: Documents per block; a block is decoded as a whole.
BLOCK_DOCUMENTS = 256
#: Documents per file, about.
SHARD_DOCUMENTS = 10_000
#: Distinct words whose ids a task remembers before it starts anew.
CACHE_WORDS = 500_000


#: A blank that the tokenizer may join with the white space before it.
_JOINED_BLANK = re.compile(r"\s (?:\s|\Z)")


class WordEncoder:
    """A byte-level tokenizer that encodes each distinct word once.

    The tokenizer starts a new token at every blank, unless the blank lies within a run of white
    space. So a text is the sequence of its words, each with the blank before it; texts with
    such runs are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: Ids take two bytes where the vocabulary allows it, for a smaller shuffle.
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian numbers of ``kind``."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        split = []
        for text in texts:
            if _JOINED_BLANK.search(text):
                split.append([text])
                continue
            first, *rest = text.split(" ")
            split.append([first, *map(" ".__add__, rest)])
        new = [w for w in set(itertools.chain.from_iterable(split)) if w not in self.known]
        self.known.update(zip(new, self._encoded(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(name: str) -> WordEncoder:
    """This task's encoder for a tokenizer file that Spark has handed out."""
    if name not in _ENCODERS:
        from pyspark import SparkFiles

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[name] = WordEncoder(SparkFiles.get(name))
    return _ENCODERS[name]


def _encoded(batch: pd.DataFrame, name: str) -> pd.DataFrame:
    """Each document's ids, the end id included."""
    encoder = _encoder(name)
    end = np.array([END_ID], encoder.kind).tobytes()
    ids: list[bytes] = []
    for at in range(0, len(batch), 500):
        ids += [i + end for i in encoder.encode([t or "" for t in batch["text"].iloc[at : at + 500]])]
    sizes = np.array([len(i) for i in ids], np.int64) // encoder.kind.itemsize
    return pd.DataFrame({"shard": batch["shard"].to_numpy(), "doc_id": batch["doc_id"].to_numpy(), "n_tokens": sizes, "ids": ids})


def _places(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each number, the word that holds it and how many numbers of that word precede it."""
    counts = simple8b.COUNTS[(words >> np.uint64(60)).astype(np.int64)]
    firsts = np.cumsum(counts) - counts
    offsets = np.searchsorted(firsts, starts, "right") - 1
    return offsets, starts - firsts[offsets]


def document_ids(block, at: int) -> np.ndarray:
    """Ids of the document at place ``at`` of a block, from its own words alone."""
    first, skip, n = block["offsets"][at], block["skips"][at], block["n_tokens"][at]
    last = block["offsets"][at + 1] + 1 if at + 1 < len(block["offsets"]) else None
    words = np.frombuffer(block["words"], "<u8")[first:last]
    return simple8b.decode(words, skip + n)[skip:]


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every document and write the ids to ``path`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``tokenizer`` is a tokenizer
    file on the driver's machine, which Spark hands to the executors. Each document ends with
    ``END_ID``; text that looks like a special token is ordinary text.

    The files are Parquet. A row is a block of documents: ``shard`` and ``block`` (both in
    order of ``doc_id``), ``doc_ids``, ``n_tokens`` per document, ``offsets`` (the word in which
    each document starts), ``skips`` (ids of earlier documents in that word), ``start`` (ids of the shard before the block) and ``words``, the Simple-8b words of all of them, little-endian.
    Only packed ids are shuffled, by ranges of ``doc_id`` that hold equally many rows.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    rows = docs.count()
    shards = max(1, -(-rows // SHARD_DOCUMENTS))
    bounds = docs.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    shard = F.array_position(F.transform(F.array(*map(F.lit, [*bounds, float("inf")])), lambda b: F.col("doc_id") <= b), True) - 1
    encoded = per_batch(
        docs.select(shard.cast("int").alias("shard"), "doc_id", "text"), lambda b: _encoded(b, name),
        "shard int, doc_id long, n_tokens long, ids binary",
    )

    def blocks(batches):
        block, start, last = 0, 0, None
        for batch in batches:
            for shard, part in batch.groupby("shard", sort=True):
                if shard != last:
                    block, start, last = 0, 0, shard
                for at in range(0, len(part), BLOCK_DOCUMENTS):
                    some = part.iloc[at : at + BLOCK_DOCUMENTS]
                    sizes = some["n_tokens"].to_numpy()
                    packed = b"".join(some["ids"])
                    words = simple8b.encode(np.frombuffer(packed, f"<u{len(packed) // int(sizes.sum())}"))
                    offsets, skips = _places(words, np.cumsum(sizes) - sizes)
                    yield pd.DataFrame({
                        "shard": [shard], "block": [block], "start": [start], "doc_ids": [some["doc_id"].to_numpy()], "n_tokens": [sizes],
                        "offsets": [offsets], "skips": [skips], "words": [words.astype("<u8").tobytes()],
                    })
                    block += 1
                    start += int(sizes.sum())

    ordered = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id")
    ordered.mapInPandas(
        blocks, "shard int, block int, start long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, skips array<long>, words binary"
    ).write.mode("errorifexists").parquet(path)


def _digests(batch: pd.DataFrame) -> pd.DataFrame:
    out = []
    for start, doc_ids, counts, packed in batch[["start", "doc_ids", "n_tokens", "words"]].itertuples(index=False):
        ids = simple8b.decode(np.frombuffer(packed, "<u8"), int(counts.sum())).astype("<u4")
        ends = np.cumsum(counts)
        out += [(doc, start + end - n, n, zlib.crc32(ids[end - n : end].tobytes())) for doc, n, end in zip(doc_ids, counts, ends)]
    return pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"]).astype("int64")


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its place in the stream of ids, its length and a checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (the end id
    included) and ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    total = F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, x: s + x))
    shards = files.groupBy("shard").agg(total.alias("tokens")).toPandas().sort_values("shard")
    shards["before"] = shards["tokens"].cumsum() - shards["tokens"]
    before = spark.createDataFrame(shards[["shard", "before"]], "shard int, before long")
    placed = files.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before"))
    return per_batch(placed.select("start", "doc_ids", "n_tokens", "words"), _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and return what reading them back gives."""
    path = session.scratch_path(spark, "token-files")
    write_token_files(documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_digests(spark, path)
