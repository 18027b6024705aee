"""Byte-level BPE: Spark folds ranked merges over the bytes of distinct words."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents, per_batch

#: How the rank files split a text into words that merges don't cross.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids every task knows; the others are encoded where they stand.
KNOWN_WORDS = 300_000

_NEVER = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: the token of each byte, and the merge of each pair of tokens.

    Ids are ranks. A pair ``left * 65536 + right`` lies at ``(pair + shift[pair % n]) % m`` of
    ``merges``, together with the id that it merges into, so a look-up takes one step.
    """
    pairs = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                pairs[left * 65536 + right] = rank
    n, m = len(pairs) // 2 + 1, 2 * len(pairs) + 1
    groups: dict[int, list[int]] = {}
    for pair in pairs:
        groups.setdefault(pair % n, []).append(pair)
    merges, shift = [-1] * m, [0] * n
    for group, members in sorted(groups.items(), key=lambda g: -len(g[1])):
        while True:
            at = [(pair + shift[group]) % m for pair in members]
            if len(set(at)) == len(at) and all(merges[i] < 0 for i in at):
                break
            shift[group] += 1
        for i, pair in zip(at, members):
            merges[i] = pair * 65536 + pairs[pair]

    def literal(values: list[int], kind: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")

    return F.struct(
        literal(merges, "bigint").alias("merges"), literal(shift, "int").alias("shift"),
        literal([ranks[bytes([b])] for b in range(256)], "int").alias("bytes"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def merged_ids(word: Column, ranks: Column) -> Column:
    """Ids of a word: its bytes, with the adjacent pair of lowest rank merged again and again.

    The fold's state holds the tokens and the rank of each with its right neighbour, so one
    merge looks up two pairs. Of equal ranks, the leftmost goes first.
    """
    never, none = F.lit(_NEVER), F.array().cast("array<int>")
    n, m = F.size(ranks["shift"]), F.size(ranks["merges"])

    def rank(left: Column, right: Column) -> Column:
        def found(pair: Column) -> Column:
            at = ((pair + F.get(ranks["shift"], (pair % n).cast("int"))) % m).cast("int")
            return _let(F.get(ranks["merges"], at), lambda e: F.when(F.shiftright(e, 16) == pair, e.bitwiseAND(F.lit(65535)).cast("int")).otherwise(never))

        return _let(left.cast("bigint") * 65536 + right, found)

    def merge(state: Column, _: Column) -> Column:
        tokens, pairs = state["tokens"], state["pairs"]

        def at(i: Column) -> Column:
            low = F.array_min(pairs)
            left = F.when(i > 1, F.concat(F.slice(pairs, F.lit(1), i - 2), F.array(rank(F.get(tokens, i - 2), low)))).otherwise(none)
            right = F.when(i < F.size(pairs), F.concat(F.array(rank(low, F.get(tokens, i + 1))), F.slice(pairs, i + 2, F.size(pairs)))).otherwise(none)
            return F.struct(
                F.concat(F.slice(tokens, F.lit(1), i - 1), F.array(low), F.slice(tokens, i + 2, F.size(tokens))).alias("tokens"),
                F.concat(left, right).alias("pairs"),
            )

        done = F.coalesce(F.array_min(pairs), never) >= never
        return F.when(done, state).otherwise(_let(F.array_position(pairs, F.array_min(pairs)).cast("int"), at))

    chars = F.slice(F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), ""), F.lit(1), F.octet_length(word))
    tokens = F.transform(chars, lambda c: F.get(ranks["bytes"], F.ascii(c)))

    def folded(tokens: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(tokens) - 1), lambda i: rank(F.get(tokens, i - 1), F.get(tokens, i)))
        start = F.struct(tokens.alias("tokens"), pairs.alias("pairs"))
        return F.aggregate(F.sequence(F.lit(2), F.size(tokens)), start, merge, lambda s: s["tokens"])

    return F.when(F.octet_length(word) < 2, tokens).otherwise(_let(tokens, folded))


def common_words(docs: DataFrame) -> DataFrame:
    """The most frequent words, at most ``KNOWN_WORDS``; words as frequent as the first left out stay out."""
    blanks = docs.select(F.explode(F.split("text", " ")).alias("part")).groupBy("part").agg(F.count("*").alias("n"))
    words = blanks.select(F.explode(F.regexp_extract_all(F.concat(F.lit(" "), "part"), F.lit("(?U)" + SPLIT), F.lit(0))).alias("word"), "n")
    counted = session.materialize(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    levels = counted.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    within = levels[levels["words"].cumsum() <= KNOWN_WORDS]
    return counted.where(F.col("n") >= int(within["n"].min() if len(within) else 1 << 62)).select("word")


def encode_bytes(docs: DataFrame, ranks: dict[bytes, int], keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every text by the ranks, and decode the ids again.

    ``docs`` has ``keys`` and ``text`` (null counts as empty). Returns one row per input row:
    the keys, ``ids`` and ``decoded``, the bytes of the ids' tokens joined. Special tokens are
    ordinary text.

    Frequent words are encoded once and known to every task. The rest, which occur a few times
    each, are encoded by the same fold in their document, so no document is shuffled. The split
    texts are written first, so that splitting and joining never hold their tables at once.
    """
    literal = rank_map(ranks)
    words = common_words(docs)
    known = session.materialize(words.select("word", _let(literal, lambda r: merged_ids(F.col("word"), r)).alias("ids")), "known")
    packed = known.select("word", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")).toPandas()
    pieces = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
    context = docs.sparkSession.sparkContext
    number = context.broadcast({w: i for i, w in enumerate(packed["word"])})
    table = context.broadcast(([np.array(i.split(","), "<i4").tobytes() for i in packed["ids"]], pieces))
    del packed
    pattern, keys = regex.compile(SPLIT), list(keys)
    kinds = "".join(f"`{k}` {docs.schema[k].dataType.simpleString()}, " for k in keys)

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        codes, rare = [], []
        get = number.value.get
        for text in batch["text"]:
            new: dict[str, int] = {}
            codes.append(np.array([
                c if (c := get(w)) is not None else -1 - new.setdefault(w, len(new)) for w in pattern.findall(text or "")
            ], np.int32))
            rare.append(list(new))
        return batch[keys].assign(codes=codes, rare=rare)

    def join(batch: pd.DataFrame) -> pd.DataFrame:
        lists, pieces = table.value
        ids, decoded = [], []
        for codes, rare in zip(batch["codes"], batch["rare_ids"]):
            new = [np.asarray(r, "<i4").tobytes() for r in rare]
            ids.append(np.frombuffer(b"".join([lists[c] if c >= 0 else new[-1 - c] for c in codes.tolist()]), "<i4"))
            decoded.append(b"".join(map(pieces.__getitem__, ids[-1].tolist())))
        return batch[keys].assign(ids=ids, decoded=decoded)

    split_docs = session.materialize(per_batch(docs.select(*keys, "text"), split, f"{kinds}codes array<int>, rare array<string>"), "split")
    number.destroy()
    rare_ids = _let(literal, lambda r: F.transform("rare", lambda w: merged_ids(w, r)))
    return per_batch(split_docs.select(*keys, "codes", rare_ids.alias("rare_ids")), join, f"{kinds}ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Length and digests of every document's ids, and of the bytes that they decode to."""
    return encode_bytes(docs, read_ranks(ranks_path)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the encoded ``documents`` table."""
    return encoding_digests(documents(spark, folder), ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
