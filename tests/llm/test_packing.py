"""Packed sequences against the tokenizer's own ids. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reelstats.llm import packing

TEXTS = [None, "", " ", "one two  three\n\n four", "<|endoftext|> stays text", "wörd 漢字 " * 900, "x" * 3000, "same", "same"]


def test_piece_lengths():
    assert packing.piece_lengths(1) == [1]
    assert packing.piece_lengths(4097, 2048) == [2048, 2048, 1]
    for n in range(300):
        lengths = packing.piece_lengths(n, 64)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert sum(length < 64 for length in lengths) == len({length for length in lengths if length < 64})


def test_sequences_hold_every_token_once(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    packing.write_sequences(docs, path, str(tmp_path / "out"), 512)
    rows = packing.read_sequences(spark, str(tmp_path / "out")).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert [r["length"] for r in pieces] == packing.piece_lengths(len(ids), 512)
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u2").tolist() == ids


def test_empty_table_and_wrong_limit(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    packing.write_sequences(docs, path, str(tmp_path / "none"))
    assert packing.read_sequences(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(ValueError):
        packing.write_sequences(docs, path, str(tmp_path / "wrong"), 1000)
