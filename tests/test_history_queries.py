"""Queries that follow the rating table through time, against their plain SQL and on made-up tables."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from collections import Counter

import pytest
from reelstats.operators.history import SPAN, with_earlier
from reelstats.operators.monthly_summaries import add_summaries, span_summaries
from support import  spark_rows


@pytest.mark.parametrize("most_rows", [0, 40, 10_000])
def test_earlier_rows_of_large_and_small_keys(spark, most_rows):
    draw = random.Random(3)
    # Key 1 has most of the rows; many share their second, some lie before 1970.
    rows = [(draw.choice([1, 1, 1, 1, 2, 3]), draw.randint(-3, 6) * SPAN + draw.randint(0, 4), draw.randint(1, 10) / 2) for _ in range(300)]
    found = with_earlier(spark.createDataFrame(rows, "k long, ts long, v double"), "k", "v", "k", most_rows=most_rows)
    wanted = Counter()
    for k, ts, v in rows:
        before = [x for key, at, x in rows if key == k and at < ts]
        wanted[k, ts, v, len(before), round(sum(before) / len(before), 6) if before else None] += 1
    assert spark_rows(found) == wanted


def _month(ts: int) -> int:
    day = dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86400)
    return day.year * 12 + day.month - 1


def _check_spans(found, rows, months):
    """Counts and means exactly; quartiles within one percent of the ranks, distinct counts within five."""
    wanted = sorted({_month(ts) for _, _, ts, _ in rows})
    assert sorted(r["month"].year * 12 + r["month"].month - 1 for r in found) == wanted
    for r in found:
        end = r["month"].year * 12 + r["month"].month - 1
        span = [x for x in rows if end - months < _month(x[2]) <= end]
        values = sorted(x[3] for x in span)
        assert r["month"].day == 1 and r["n"] == len(span)
        assert r["mean"] == pytest.approx(sum(values) / len(values))
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            place, slack = (len(values) - 1) * p + 1, max(1, 0.01 * len(values))
            assert r[name] in values
            assert bisect.bisect_left(values, r[name]) + 1 - slack <= place <= bisect.bisect_right(values, r[name]) + slack
        assert r["n_users"] == pytest.approx(len({x[0] for x in span}), rel=0.05)
        assert r["n_movies"] == pytest.approx(len({x[1] for x in span}), rel=0.05)


def test_new_months_leave_stored_summaries_alone(spark, tmp_path):
    """Made-up ratings in two batches; the second has a new month and late ratings of an old one."""
    month = 31 * 86400
    first = [(u, u % 7, m * month + u, 0.5 + u % 5) for m in (0, 1, 5) for u in range(50)]
    second = [(u, 3, m * month + u, 5.0) for m in (1, 6) for u in range(40, 70)]
    schema = "user_id long, movie_id long, ts long, rating double"
    store = str(tmp_path / "store")
    add_summaries(spark.createDataFrame(first, schema), store, "a")
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*.parquet")}
    for _ in range(2):
        add_summaries(spark.createDataFrame(second, schema), store, "b")
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    for months in (1, 3, 12):
        _check_spans(span_summaries(spark, store, months).collect(), first + second, months)
