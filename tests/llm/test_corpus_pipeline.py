"""All stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from reelstats.llm import byte_pairs
from test_text_operators import ODD_TEXTS, some_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, start string, gone string, row_number string"


def test_pipeline_returns_token_ids_in_mixed_order(spark, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    footer = "Read more on our shared footer page"
    good = {100 + i: some_text(i, 70 + i % 9) for i in range(60)}
    texts = [(doc, f"{text}\n{footer}") for doc, text in good.items()]
    edited = good[100].replace(" ", " edit ", 1)
    texts += [texts[5], texts[5], (900, texts[7][1]), (901, edited), (None, some_text(999, 70)), *enumerate(ODD_TEXTS)]
    rows = [(d, t, "en", "a" if i % 3 else None, None if t is None else len(t), "x", "y", "z") for i, (d, t) in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    assert sorted(r["position"] for r in found) == list(range(61))
    assert {r["doc_id"]: encoding.decode(r["ids"]) for r in found} == good | {None: some_text(999, 70)}
    assert all(r["n_tokens"] == len(r["ids"]) for r in found)
