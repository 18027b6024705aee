"""Spelling forms against a brute-force comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelstats.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_forms(words: list[str], letters: int, count: int, ratio: float) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= letters and n >= count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_near_pairs_of_sorted_lists():
    draw = random.Random(3)
    for _ in range(500):
        words = sorted({"".join(draw.choices("abc", k=draw.randint(0, 5))) for _ in range(draw.randint(0, 40))})
        found = sorted((i, j) for i, j, _ in spelling.near_pairs(words))
        assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


@pytest.mark.parametrize("limit", [20_000, 5])
def test_forms_equal_comparing_all_pairs(spark, limit):
    """A small limit deals the lists again until their windows have one letter."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(300)]
    words += [w for w in words[:60] for _ in range(draw.choice([1, 9, 90, 900]))]
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 2)], "word string, n int")
    found = spelling.spelling_forms(rows, letters=2, count=2, ratio=3, limit=limit)
    assert {tuple(r) for r in found.collect()} == brute_forms(words, 2, 2, 3)


def test_words_of_odd_texts(spark):
    texts = [None, "", "short", "Straße ÉTUDES études étude7letters", "a" * 5000, "x_abcdefg-ABCDEFG"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r["doc_id"], r["word"]) for r in spelling.text_words(docs, 6).collect())
    assert found == sorted([(3, "straße"), (3, "Études"), (3, "études"), (3, "letters"), (4, "a" * 5000), (5, "abcdefg"), (5, "abcdefg")])


def test_no_words_and_ratio(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling.spelling_forms(nothing).isEmpty()
    with pytest.raises(ValueError):
        spelling.spelling_forms(nothing, ratio=1)
