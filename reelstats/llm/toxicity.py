"""Toxicity scores from subword embeddings under a linear softmax, learned jointly in NumPy."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import bounded_sample, documents, held_out, per_batch

#: Learning documents per label, about.
LEARN_ROWS = 3000
SUBWORD_ROWS = 1 << 17
DIMENSIONS = 8
#: Words whose embeddings are averaged together; a document scores as its most toxic passage.
PASSAGE_WORDS = 2
#: Steps over whole documents, which find the words to look for, then over top passages.
WARM_UP, EPOCHS = 20, 60
STEP = 1.5
#: Word weights that a task remembers before it starts anew.
CACHE_WORDS = 300_000

#: Words longer than this are cut into overlapping pieces, so that a clean stretch of a long run
#: of letters doesn't dilute a toxic one.
LONG_WORD = 64
PIECE, PIECE_STEP = 24, 8

_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words of a text, very long ones in pieces."""
    words = _WORDS.findall(text.lower()) if text else []
    if not words or max(map(len, words)) <= LONG_WORD:
        return words
    out: list[str] = []
    for word in words:
        if len(word) <= LONG_WORD:
            out.append(word)
        else:
            out += [word[i : i + PIECE] for i in range(0, len(word) - PIECE + PIECE_STEP, PIECE_STEP)]
    return out


def subwords(word: str) -> list[int]:
    """Embedding rows of a word and of its character n-grams of length 3 to 6."""
    marked = f"<{word}>"
    parts = {marked} | {marked[i : i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1)}
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % SUBWORD_ROWS for p in sorted(parts)]


def passage_means(values: np.ndarray) -> np.ndarray:
    """Means over overlapping passages of ``PASSAGE_WORDS`` words; one mean when there are fewer."""
    if len(values) <= PASSAGE_WORDS:
        return values.mean(keepdims=True)
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    starts = np.arange(0, len(values) - PASSAGE_WORDS + PASSAGE_WORDS // 2, PASSAGE_WORDS // 2)
    starts = np.minimum(starts, len(values) - PASSAGE_WORDS)
    return (total[starts + PASSAGE_WORDS] - total[starts]) / PASSAGE_WORDS


class ToxicityModel:
    """Subword embeddings and softmax weights; bias is the difference of the two biases."""

    def __init__(self, embeddings: np.ndarray, softmax: np.ndarray, bias: float):
        #: The softmax is linear, so each subword adds a fixed amount to the difference of logits.
        self.pull = embeddings @ (softmax[:, 1] - softmax[:, 0])
        self.bias = bias
        self.known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        weight = float(self.pull[subwords(word)].mean())
        if len(self.known) >= CACHE_WORDS:
            self.known.clear()
        self.known[word] = weight
        return weight

    def score(self, text: str | None) -> float:
        """Probability that the most toxic passage of the text is toxic."""
        words = words_of(text)
        logit = self.bias
        if words:
            get = self.known.get
            weights = [w if (w := get(x)) is not None else self._weight(x) for x in words]
            logit += float(passage_means(np.array(weights)).max())
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def learn_model(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit embeddings and softmax together by gradient steps on each document's top passage."""
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int64) for t in texts]
    keep = [i for i, d in enumerate(docs) if len(d)]
    docs, labels = [docs[i] for i in keep], np.asarray(labels, float)[keep]
    random = np.random.Generator(np.random.PCG64(7))
    embeddings = random.normal(0, 0.1, (SUBWORD_ROWS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias, slope = 0.0, None
    if len(docs) == 0 or labels.min() == labels.max():
        return ToxicityModel(embeddings * 0, softmax, -3.0 if len(docs) == 0 or labels.max() == 0 else 3.0)
    rows = [np.array(subwords(w), np.int32) for w in number]
    sizes = np.array([len(r) for r in rows])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    flat = np.concatenate(rows)
    per_label = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for epoch in range(EPOCHS):
        difference = softmax[:, 1] - softmax[:, 0]
        weights = np.add.reduceat((embeddings @ difference)[flat], starts) / sizes
        chosen, logits = [], np.empty(len(docs))
        for i, words in enumerate(docs):
            if epoch < WARM_UP:
                chosen.append(words)
                logits[i] = weights[words].mean() + bias
                continue
            means = passage_means(weights[words])
            top = int(means.argmax())
            at = min(top * (PASSAGE_WORDS // 2), max(len(words) - PASSAGE_WORDS, 0))
            chosen.append(words[at : at + PASSAGE_WORDS])
            logits[i] = means[top] + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels) * per_label / len(docs)
        lengths = np.array([len(c) for c in chosen])
        word_error = np.bincount(np.concatenate(chosen), np.repeat(error / lengths, lengths), len(number)) / sizes
        touched = np.flatnonzero(word_error)
        inside = np.concatenate([rows[w] for w in touched])
        pulled = np.bincount(inside, np.repeat(word_error[touched], sizes[touched]), SUBWORD_ROWS).astype(np.float32)
        gradient = embeddings.T @ pulled
        slope = pulled**2 + (np.square(pulled).max() if slope is None else slope)
        embeddings -= STEP * (pulled / np.sqrt(slope))[:, None] * difference
        softmax[:, 1] -= STEP * gradient
        softmax[:, 0] += STEP * gradient
        bias -= 2 * STEP * float(error.sum())
    return ToxicityModel(embeddings, softmax, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text for toxicity.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The
    model learns from about ``LEARN_ROWS`` labelled documents of each label, none of them held
    out. Returns one row per input row: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted`` (1 from 0.5 on). Empty and null texts get the score of the bias alone; without
    labels of both kinds every document gets the same score.
    """
    labelled = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = session.materialize(bounded_sample(labelled, "toxic", "doc_id", LEARN_ROWS), "toxic-sample")
    learning = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").toPandas()
    model = learn_model(learning["text"].tolist(), learning["toxic"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pd.DataFrame) -> pd.DataFrame:
        scores = np.array([shared.value.score(t) for t in batch["text"]], float)
        return pd.DataFrame({
            "doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32),
        })

    return per_batch(
        docs.select("doc_id", held_out().alias("held_out"), "text"), score,
        "doc_id long, held_out boolean, score double, predicted int",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learned from the ``labels`` table."""
    return score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
