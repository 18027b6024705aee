"""Spelling variants: frequent words, the words one edit away from them, and the form each stands for.

Two words are near when one inserted, deleted or replaced letter turns one into the other. Near
words are found by scanning sorted lists: the rows of the edit matrix belong to prefixes, so the
next word reuses those of the prefix it shares with the last one, and a prefix that is already
more than one edit away rules out every word that begins with it.

A pair of near words is equal before and after the edit. So the words are dealt into lists that
agree on everything outside a window of letters: the first or the second half of the word. A list
that is still too long is dealt again by half its window, so no task ever holds a long one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats import session

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shortest word that is compared, in letters, and the least number of times it occurs.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form occurs at least so many times as often as the word that it stands for.
FORM_RATIO = 10
#: Longer lists are dealt again.
LIST_WORDS = 20_000
#: Rows of a scanning task, about.
TASK_ROWS = 100_000


def text_words(docs: DataFrame, letters: int = MIN_LETTERS) -> DataFrame:
    """Every run of at least ``letters`` letters of the whole texts: ``doc_id`` and ``word``.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty texts
    have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, UPPER.lower()), F.lit(f"([A-Za-zÀ-ÿ]{{{letters},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(words: DataFrame, letters: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """Distinct values of ``word`` with their number ``n``, without short and rare ones."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def _halves(rows: DataFrame) -> DataFrame:
    """Deal words into lists by each half of their window ``low`` to ``high``.

    ``base`` is the length of the shorter word of a pair; a word one letter longer has that letter
    somewhere in its window. ``list`` names what the words of a list share, ``part`` is the text
    in the window, and ``stop`` is the place in it from which an edit belongs to a later window.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    window = F.explode(F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high"))
    ))
    dealt = rows.select("word", "n", "base", window.alias("w")).select("word", "n", "base", "w.low", "w.high")
    after = F.col("base") - F.col("high")
    size = F.length("word")
    return dealt.select(
        "word", "n", "base", "low", "high",
        F.concat_ws(
            " ", "base", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.substring("word", size - after + 1, after)
        ).alias("list"),
        F.substring("word", F.col("low") + 1, size - after - F.col("low")).alias("part"),
        F.when(after > 0, F.col("high") - F.col("low")).otherwise(size + 1).alias("stop"),
    )


def _lists(words: DataFrame, limit: int) -> DataFrame:
    """Words in lists of at most ``limit`` words, or of a window of one letter."""
    size = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("base")).where("base > 0")
    rows = _halves(whole.withColumns({"low": F.lit(0), "high": F.col("base")}))
    short = []
    while True:
        long_lists = rows.where("high - low > 1").groupBy("list").count().where(F.col("count") > limit).select("list")
        long_lists = session.materialize(long_lists, "long-lists")
        if long_lists.isEmpty():
            break
        named = session.broadcast_if_small(long_lists)
        short.append(rows.join(named, "list", "left_anti"))
        rows = _halves(rows.join(named, "list", "left_semi"))
    for some in short:
        rows = rows.unionByName(some)
    return rows


def near_pairs(parts: list[str]) -> Iterator[tuple[int, int, int]]:
    """Places of the texts of a sorted list that are one edit apart, with the length of their common prefix.

    A row of the edit matrix holds the edits between a prefix of the compared text and the
    prefixes of the first text that are one letter shorter, as long, and one letter longer.
    """
    size = len(parts)
    shared = [0] * size + [-1]
    for j in range(1, size):
        a, b = parts[j - 1], parts[j]
        d, most = 0, min(len(a), len(b))
        while d < most and a[d] == b[d]:
            d += 1
        shared[j] = d
    # The next place that shares less with its predecessor than this one does.
    leap = [size] * (size + 1)
    for j in range(size - 1, 0, -1):
        k = j + 1
        while shared[k] >= shared[j]:
            k = leap[k]
        leap[j] = k
    for i, text in enumerate(parts):
        length, padded = len(text), text + "\0\0\0"
        rows = [(1, 0, 1)] * (length + 1)
        j, common = i + 1, length
        while j < size:
            other, keep = parts[j], shared[j]
            common = min(common, keep)
            del rows[keep + 1 :]
            less, same, more = rows[keep]
            for d in range(keep, len(other)):
                letter = other[d]
                less = min(same + 1, less + (d == 0 or padded[d - 1] != letter))
                same = min(same + (padded[d] != letter), less + 1, more + 1)
                more = min(more + (padded[d + 1] != letter), same + 1)
                rows.append((less, same, more))
                if (less > 1 and same > 1 and more > 1) or d > length:
                    depth = d + 1
                    j += 1
                    while shared[j] >= depth:
                        j = leap[j]
                    break
            else:
                gap = length - len(other)
                if -1 <= gap <= 1 and rows[len(other)][gap + 1] == 1:
                    yield i, j, common
                j += 1


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and best of each word's near words within each list of a partition sorted by ``list``."""
    rows = (row for b in batches for row in zip(b["list"], b["part"], b["word"], b["n"], b["stop"], b["base"]))
    found: list[tuple] = []
    for _, block in itertools.groupby(rows, itemgetter(0)):
        block = list(block)
        if len(block) == 1:
            continue
        near: dict[int, list] = {}
        for i, j, common in near_pairs([row[1] for row in block]):
            a, b = block[i], block[j]
            if common >= a[4] or min(len(a[2]), len(b[2])) != a[5]:
                continue
            for at, other in ((i, b), (j, a)):
                mine = near.setdefault(at, [0, (0, "")])
                mine[0] += 1
                mine[1] = min(mine[1], (-other[3], other[2]))
        found += [(block[at][2], count, -best[0], best[1]) for at, (count, best) in near.items()]
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["word", "n_near", "form_n", "form"])
            found = []
    yield pd.DataFrame(found, columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, limit: int = LIST_WORDS) -> DataFrame:
    """Each of the distinct ``word`` with ``n``, ``n_near`` and its near word of largest ``n``.

    That one is ``form`` with ``form_n``, ties going to the first in code-point order; both are
    null where no word is near.
    """
    session.ship_package(words.sparkSession)
    lists = _lists(words, limit).select("list", "part", "word", "n", "stop", "base")
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * words.count() // TASK_ROWS)
    found = lists.repartition(tasks, "list").sortWithinPartitions("list", "part").mapInPandas(
        _scanned, "word string, n_near long, form_n long, form string"
    )
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:bigint,form:string>").alias("best"))
    partial = found.select(
        "word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("form_n")).alias("less"), "form").alias("best")
    )
    joined = every.unionByName(partial).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return joined.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` with a ``form`` leads to.

    Every round doubles the steps taken. A form is several times as frequent as its word, so
    chains are short and never closed.
    """
    links = session.materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = session.materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_forms(
    words: DataFrame, letters: int = MIN_LETTERS, count: int = MIN_COUNT, ratio: float = FORM_RATIO, limit: int = LIST_WORDS
) -> DataFrame:
    """Group the spellings of ``words`` (a row per occurrence, column ``word``; others are ignored).

    Returns per distinct word of at least ``letters`` letters and ``count`` occurrences: ``word``;
    ``form``, its most frequent near word if that occurs at least ``ratio`` times as often, else
    null; ``root``, the word reached by following forms; ``n``; ``n_near``, its number of near
    words; ``form_n``, the occurrences of the form. Null words are left out.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    counted = session.materialize(frequent_words(words, letters, count), "words")
    near = near_words(counted, limit)
    is_form: Column = F.col("form_n") >= ratio * F.col("n")
    near = session.materialize(
        near.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))}), "near-words"
    )
    roots = _roots(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
