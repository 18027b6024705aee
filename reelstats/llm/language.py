"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import bounded_sample, documents, held_out, per_batch

#: Learning documents per language, about.
LEARN_ROWS = 2000
#: N-gram lengths in characters; word boundaries count as a character.
LENGTHS = (2, 3, 4)
#: A language holds an n-gram that is at least this common there, relative to the language
#: where it is most common.
LEAST_SHARE = 0.3
#: N-grams that fewer learning documents of a language contain say nothing about it.
LEAST_DOCUMENTS = 3
#: The filter has at most this many cells; each cell holds one bit per language.
MAX_CELLS = 1 << 22
PROBES = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of all n-grams of the lower-cased text, other characters than letters as blanks."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    distinct, at = np.unique(points, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in distinct])
    codes = np.where(letters, distinct, 32)[at].astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    found = []
    for n in LENGTHS:
        if len(codes) >= n:
            h = np.full(len(codes) - n + 1, n, np.uint64)
            for k in range(n):
                h = (h ^ (h >> np.uint64(32))) * _MIX + codes[k : k + len(h)]
            found.append(h ^ (h >> np.uint64(29)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _cells(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The cells that each n-gram occupies."""
    mixed = hashes * _MIX
    return [((hashes + np.uint64(k) * (mixed | np.uint64(1))) >> np.uint64(20)) % np.uint64(size) for k in range(PROBES)]


def _grams(batch: pd.DataFrame) -> pd.DataFrame:
    parts = [
        pd.DataFrame({"lang": lang, "gram": np.unique(ngram_hashes(text)).view(np.int64)})
        for lang, text in zip(batch["lang"], batch["text"])
    ]
    return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "gram": []})


class LanguageFilter:
    """One array of bit masks: bit ``i`` of a cell says that language ``i`` may have its n-grams."""

    def __init__(self, languages: list[str], cells: np.ndarray):
        self.languages, self.cells = languages, cells
        self.bits = [np.uint64(1 << (i % 64)) for i in range(len(languages))]
        filled = np.array([np.count_nonzero(cells[i // 64] & b) for i, b in enumerate(self.bits)], float)
        self.false_rate = np.minimum((filled / cells.shape[1]) ** PROBES, 0.99)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most of the text's n-grams, and the share it has of them."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        hashes = ngram_hashes(text)
        at = _cells(hashes, self.cells.shape[1])
        masks = self.cells[:, at[0]]
        for more in at[1:]:
            masks = masks & self.cells[:, more]
        hits = np.array([np.count_nonzero(masks[i // 64] & b) for i, b in enumerate(self.bits)], float)
        share = (hits / max(len(hashes), 1) - self.false_rate) / (1 - self.false_rate)
        best = int(share.argmax())
        return self.languages[best], float(min(max(share[best], 0.0), 1.0))


def learn_filter(labelled: DataFrame) -> LanguageFilter:
    """Build the filter from ``lang`` and ``text`` of a bounded set of documents.

    N-grams are counted and their cells combined by grouped aggregates; the driver receives
    the finished cells only, at most ``MAX_CELLS`` per 64 languages.
    """
    grams = session.materialize(
        per_batch(labelled.select("lang", "text"), _grams, "lang string, gram long").groupBy("lang", "gram").count(), "grams"
    )
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint64))
    known = grams.sparkSession.createDataFrame([(x, i, sizes[x]) for i, x in enumerate(languages)], "lang string, bit int, docs long")
    shares = grams.join(F.broadcast(known), "lang").withColumn("share", F.col("count") / F.col("docs"))
    top = shares.groupBy("gram").agg(F.max("share").alias("top"))
    held = session.materialize(
        shares.join(top, "gram").where((F.col("share") >= LEAST_SHARE * F.col("top")) & (F.col("count") >= LEAST_DOCUMENTS))
        .groupBy("gram", (F.col("bit") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("mask")),
        "held",
    )
    size = 1 << min(max(held.count() * 12, 1024).bit_length(), MAX_CELLS.bit_length() - 1)

    def place(batch: pd.DataFrame) -> pd.DataFrame:
        at = _cells(batch["gram"].to_numpy(np.int64).view(np.uint64), size)
        return pd.DataFrame({
            "word": np.tile(batch["word"], PROBES), "cell": np.concatenate(at).astype(np.int64), "mask": np.tile(batch["mask"], PROBES),
        })

    placed = per_batch(held, place, "word int, cell long, mask long").groupBy("word", "cell").agg(F.bit_or("mask").alias("mask")).toPandas()
    cells = np.zeros((len(languages) // 64 + 1, size), np.uint64)
    cells[placed["word"].to_numpy(np.int64), placed["cell"].to_numpy(np.int64)] = placed["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, cells)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its text alone.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. The filter learns from about ``LEARN_ROWS``
    documents per language, none of them held out. Returns one row per input row: ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``, the corrected share of the text's n-grams that
    the language has. Texts that are null or without a letter get ``und`` and 0, as do all
    texts when nothing is labelled; equal shares go to the first language in alphabetical order.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    learned = learn_filter(session.materialize(bounded_sample(labelled, "lang", "doc_id", LEARN_ROWS), "labelled"))
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def predict(batch: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame([shared.value.predict(t) for t in batch["text"]], columns=["lang_pred", "score"])
        out.insert(0, "held_out", batch["held_out"].to_numpy())
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        return out

    return per_batch(
        docs.select("doc_id", held_out().alias("held_out"), "text"), predict,
        "doc_id long, held_out boolean, lang_pred string, score double",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of the ``documents`` table."""
    return identify_languages(documents(spark, folder))
