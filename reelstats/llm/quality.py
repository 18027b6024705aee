"""Quality rules: fixed text rules, then robust multivariate outliers per language and source."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import session
from reelstats.llm.common import documents, numbered_rows, per_batch

MIN_WORDS = 50
#: A text fails when more than this share of its words lies in repeated 3-word windows.
MAX_REPEAT_PERCENT = 50
#: Share of each group's documents that the robust estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps; each one lowers the determinant of the core's covariance.
STEPS = 4
#: Groups with fewer passing documents than this use the estimate of their language, or of all.
MIN_GROUP = 200
#: Squared Mahalanobis distance (with consistent scale) beyond which a document is rejected.
#: Set by labelled documents: good ones reached 28, bad ones began at 37.
#: Of normal data with six dimensions, about seven documents in a million lie beyond it.
CUTOFF = 34.0
#: Distances are counted in steps of 1 % when the core's limit is sought.
_LOG_STEP = 100.0

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
FEATURES = ["x0", "x1", "x2", "x3", "x4", "x5"]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated 3-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = _WORDS.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if _WORDS.search(line):
            repeated_lines += line in seen
            seen.add(line)
    repeat_words = 0
    if len(words) >= 4:
        number: dict[str, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
        _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(again)] |= again
        repeat_words = int(covered.sum())
    return len(words), sum(map(len, words)), len(_SYMBOLS.findall(text)), repeated_lines, repeat_words


def _measured(batch: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(
        [text_statistics(t) for t in batch["text"]],
        columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
    ).astype("int64")
    for name in ("source", "lang", "doc_id"):
        out.insert(0, name, batch[name].to_numpy())
    return out


def _features() -> list[Column]:
    """The statistics as roughly symmetric, length-free quantities."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(words).alias("x0"),
        F.log((F.col("word_chars") + 1) / words).alias("x1"),
        F.sqrt(F.col("n_symbols") / words).alias("x2"),
        F.sqrt(F.col("n_dup_lines") / words).alias("x3"),
        F.sqrt(F.col("n_repeat_words") / words).alias("x4"),
        F.sqrt(F.greatest(F.col("word_chars") / words - 12, F.lit(0.0))).alias("x5"),
    ]


#: Least standard deviation of each feature, so that a group without any spread rejects nothing
#: for a harmless difference.
_FLOOR = np.array([0.5, 0.08, 0.1, 0.05, 0.12, 0.3])


def _moments() -> list[Column]:
    """Count, sums and products of the features: all that a mean and a covariance need."""
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    return [F.count("*").alias("n"), F.array(*[F.sum(x) for x in FEATURES], *products).alias("sums")]


def _estimates(groups: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of each group, from its sums."""
    p = len(FEATURES)
    upper = np.triu_indices(p)
    centres, inverses = [], []
    for n, sums in zip(groups["n"], groups["sums"]):
        sums = np.asarray(sums, float)
        mean = sums[:p] / n
        second = np.zeros((p, p))
        second[upper] = sums[p:] / n
        second = np.triu(second) + np.triu(second, 1).T
        covariance = second - np.outer(mean, mean) + np.diag(_FLOOR**2)
        centres.append(mean)
        inverses.append(np.linalg.inv(covariance).ravel())
    return groups.drop(columns=["n", "sums"]).assign(centre=centres, inverse=inverses)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to the joined centre."""
    p = len(FEATURES)
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(FEATURES)]
    return sum(
        (off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)),
        F.lit(0.0),
    )


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of each ``grp``.

    Starts from all rows of a group. Each step then keeps the ``CORE_SHARE`` of its rows that
    lie nearest to the current centre (all rows of the last distance step included) and
    estimates again from them. Every step reads all rows and shuffles only grouped sums.
    """
    schema = "grp string, centre array<double>, inverse array<double>"
    estimate = session.materialize(per_batch(rows.groupBy("grp").agg(*_moments()), _estimates, schema), "estimates")
    for _ in range(STEPS):
        measured = rows.join(session.broadcast_if_small(estimate), "grp").withColumn(
            "step", F.floor(F.log(_distance() + 1e-9) * _LOG_STEP)
        )
        counts = measured.groupBy("grp", "step").agg(F.count("*").alias("rows"))
        by_step = counts.groupBy("grp").agg(F.sort_array(F.collect_list(F.struct("step", "rows"))).alias("steps"), F.sum("rows").alias("n"))
        limit = by_step.select(
            "grp",
            F.aggregate(
                "steps",
                F.struct(F.lit(0).cast("long").alias("rows"), F.lit(None).cast("long").alias("step")),
                lambda s, x: F.when(s["rows"] >= F.col("n") * CORE_SHARE, s).otherwise(
                    F.struct((s["rows"] + x["rows"]).alias("rows"), x["step"].alias("step"))
                ),
            )["step"].alias("limit"),
        )
        core = measured.join(session.broadcast_if_small(session.materialize(limit, "limits")), "grp").where("step <= limit")
        estimate = session.materialize(per_batch(core.groupBy("grp").agg(*_moments()), _estimates, schema), "estimates")
    return estimate


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed rules and by how unusual its statistics are.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Returns one row per input row:
    ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    3-word windows), ``distance`` and ``kept``. The robust estimates come from all documents
    that pass the fixed rules. Null languages and sources are groups of their own.
    """
    counts = per_batch(
        docs.select("doc_id", "lang", "source", "text"), _measured,
        "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = session.materialize(counts.withColumn("base_failed", failed).select("*", *_features()), "statistics")
    own = F.to_json(F.array("lang", "source"))
    language = F.to_json(F.array("lang"))
    passing = rows.where("not base_failed")
    large = passing.groupBy("lang", "source").count().where(F.col("count") >= MIN_GROUP).select(own.alias("large"))
    known = passing.groupBy("lang").count().where(F.col("count") >= MIN_GROUP).select(language.alias("known"))
    grouped = (
        rows.join(session.broadcast_if_small(session.materialize(large, "groups")), own == F.col("large"), "left")
        .join(F.broadcast(session.materialize(known, "languages")), language == F.col("known"), "left")
    )
    assigned = session.materialize(grouped.withColumn("grp", F.coalesce("large", "known", F.lit("[]"))).drop("large", "known"), "grouped")
    estimates = robust_estimates(
        assigned.where("not base_failed").select(F.explode(F.array_distinct(F.array("grp", language, F.lit("[]")))).alias("grp"), *FEATURES)
    )
    return assigned.join(session.broadcast_if_small(estimates), "grp", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        _distance().alias("distance"),
        (~F.col("base_failed") & (F.coalesce(_distance(), F.lit(0.0)) <= CUTOFF)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts over the ``documents`` table."""
    return quality_verdicts(documents(spark, folder))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows that the quality rules keep, with all their columns.

    Each row is judged by its own text, also if its ``doc_id`` is null or repeated.
    """
    rows, number = numbered_rows(docs)
    verdicts = quality_verdicts(rows.select(F.col(number).alias("doc_id"), "text", "lang", "source"))
    kept = session.materialize(verdicts.where("kept").select(F.col("doc_id").alias(number)), "kept")
    return rows.join(session.broadcast_if_small(kept), number, "left_semi").select(*docs.columns)
