"""The corpus pipeline: raw documents in, mixed and encoded training text out.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written and read
again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm import byte_pairs, line_templates, mixing, near_duplicates, quality
from reelstats.llm.common import documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep; null and nearly empty texts go."""
    return quality.passing_documents(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows, one stays."""
    return near_duplicates.first_of_each_group(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in an order that mixes the sources to their target weights."""
    return mixing.in_mixed_order(docs).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training data: the token ids of every document, with its position in the mix.

    Consecutive files hold consecutive positions. An empty text has no ids.
    """
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_bytes(docs, ranks, keys=("doc_id", "source"))
    ids = session.materialize(encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"), "ids")
    return mixing.in_mixed_order(ids).select("position", "doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("byte pairs", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
