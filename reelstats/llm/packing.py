"""Training sequences without padding: documents cut into pieces whose lengths are powers of two.

A document of n tokens becomes n // limit pieces of the longest length and one piece for each binary
digit of the rest. Every piece is a sequence of its own, so no sequence holds two documents
and none needs padding. Pieces of equal length form a bucket, and a batch is drawn from one bucket.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents, per_batch
from reelstats.llm.token_files import WordEncoder

END_ID = 1
#: Longest sequence, in tokens.
MAX_LENGTH = 2048
#: Documents that are encoded at a time.
ENCODED_TEXTS = 500


def piece_lengths(n: int, limit: int = MAX_LENGTH) -> list[int]:
    """``n`` as a sum of powers of two up to ``limit``, the longest first."""
    return [limit] * (n // limit) + [1 << bit for bit in reversed(range(limit.bit_length() - 1)) if n % limit >> bit & 1]


@functools.cache
def _encoder(name: str) -> WordEncoder:
    """This task's encoder for a tokenizer file that Spark has handed out."""
    from pyspark import SparkFiles

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(SparkFiles.get(name))


def _pieces(batch: pd.DataFrame, name: str, limit: int) -> pd.DataFrame:
    encoder, out = _encoder(name), []
    end, width = np.array([END_ID], encoder.kind).tobytes(), encoder.kind.itemsize
    for at in range(0, len(batch), ENCODED_TEXTS):
        some = batch.iloc[at : at + ENCODED_TEXTS]
        for doc_id, ids in zip(some["doc_id"], encoder.encode([t or "" for t in some["text"]])):
            ids, start = ids + end, 0
            tokens = len(ids) // width
            for length in piece_lengths(tokens, limit):
                out.append((doc_id, start, length, tokens, ids[start * width : (start + length) * width]))
                start += length
    return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids"])


def write_sequences(docs: DataFrame, tokenizer: str, path: str, limit: int = MAX_LENGTH) -> None:
    """Encode every document and write its pieces to ``path``, in a folder ``length=...`` per bucket.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``tokenizer`` is a tokenizer file on the
    driver's machine, which Spark hands to the executors; ``limit`` is a power of two. Each document ends
    with ``END_ID``, so an empty one has one token; text that looks like a special token is ordinary text.

    A row is a sequence: ``sequence_id`` (unique, with gaps), ``doc_id``, ``start`` (the document's tokens before
    it), ``doc_tokens`` (all of them) and ``ids``, little-endian numbers of two bytes, or four for a
    large vocabulary. Pieces are shuffled once, by bucket; adaptive execution splits large buckets and
    joins small ones, so files are of a like size.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("the longest length must be a power of two")
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)
    pieces = per_batch(
        docs.select("doc_id", "text"), lambda b: _pieces(b, name, limit), "doc_id long, start long, length int, doc_tokens long, ids binary"
    )
    numbered = pieces.withColumn("sequence_id", F.monotonically_increasing_id())
    numbered.hint("rebalance", "length").write.mode("errorifexists").partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The sequences written to ``path``; a filter on ``length`` reads one bucket."""
    return spark.read.schema("sequence_id long, doc_id long, start long, doc_tokens long, ids binary, length int").parquet(path)


def _checksums(batch: pd.DataFrame) -> pd.DataFrame:
    kinds = [np.dtype(f"<u{len(ids) // length}") for ids, length in zip(batch["ids"], batch["length"])]
    sums = [zlib.crc32(np.frombuffer(ids, kind).astype("<u4").tobytes()) for ids, kind in zip(batch["ids"], kinds)]
    return batch.assign(ids_crc32=sums)[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]]


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as sequences; returns each piece's place, length and checksum.

    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers. A piece begins its
    sequence, so ``offset`` is 0.
    """
    path = session.scratch_path(spark, "sequences")
    write_sequences(documents(spark, folder), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    found = per_batch(
        read_sequences(spark, path), _checksums,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long",
    )
    return found.withColumn("offset", F.lit(0).cast("long"))
