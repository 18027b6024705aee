"""Splits, effect models and regressions against brute-force versions on small built tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.operators import effects as fx
from reelstats.session import OPEN_FILES, materialize


def _ratings(n_users=60, n_movies=25, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for u in range(1, n_users + 1):
        for m in rng.choice(np.arange(1, n_movies + 1), size=rng.integers(1, 15), replace=False):
            rows.append((u, int(m), float(rng.integers(1, 11)) / 2, int(rng.integers(10**8, 10**9))))
    # An odd row: a user with one rating of a movie nobody else rated.
    rows.append((999, 999, 5.0, 123))
    return pd.DataFrame(rows, columns=["user_id", "movie_id", "rating", "ts"])


@pytest.fixture(scope="module")
def small(spark):
    pdf = _ratings()
    df = spark.createDataFrame(pdf).selectExpr(
        "cast(user_id as bigint) user_id", "cast(movie_id as bigint) movie_id", "rating", "cast(ts as bigint) ts"
    )
    return pdf, df


def _quantile7(values, p):
    v = np.sort(values)
    h = (len(v) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def _expected_draw(pdf, seed, fraction=0.1):
    cuts = sorted({pdf.rating.min(), *[_quantile7(pdf.rating.values, p) for p in (0.25, 0.5, 0.75)], pdf.rating.max()})
    stratum = 1 + sum((pdf.rating > b).astype(int) for b in cuts[1:-1])
    h = [hashlib.md5(f"{seed}:{u}:{m}:{t}".encode()).hexdigest() for u, m, t in zip(pdf.user_id, pdf.movie_id, pdf.ts)]
    frame = pdf.assign(stratum=stratum, h=h)
    held = set()
    for _, g in frame.groupby("stratum"):
        k = math.ceil(len(g) * fraction)
        held |= set(map(tuple, g.sort_values("h").head(k)[["user_id", "movie_id", "ts"]].values.tolist()))
    return held


def test_sequential_effects_match_pandas(small):
    pdf, df = small
    model = fx.fit_effects(df, ["movie", "user"])
    mu = pdf.rating.mean()
    bm = (pdf.rating - mu).groupby(pdf.movie_id).mean()
    resid = pdf.rating - mu - pdf.movie_id.map(bm)
    bu = resid.groupby(pdf.user_id).mean()
    got_m = {r["_k"]: r["e0"] for r in model.stages[0].table.collect()}
    got_u = {r["_k"]: r["e0"] for r in model.stages[1].table.collect()}
    assert model.mu == pytest.approx(mu)
    assert all(got_m[k] == pytest.approx(v) for k, v in bm.items())
    assert all(got_u[k] == pytest.approx(v) for k, v in bu.items())


def test_shrink_rules(small):
    pdf, df = small
    lam = 2.5
    model = fx.fit_effects(df, ["movie", "user"], [lam], {"movie": "sum", "user": "mean"})
    mu = pdf.rating.mean()
    g = (pdf.rating - mu).groupby(pdf.movie_id)
    bm = g.sum() / (g.count() + lam)
    resid = (pdf.rating - mu - pdf.movie_id.map(bm)).groupby(pdf.user_id)
    bu = resid.mean() / (resid.count() + lam)
    got_m = {r["_k"]: r["e0"] for r in model.stages[0].table.collect()}
    got_u = {r["_k"]: r["e0"] for r in model.stages[1].table.collect()}
    assert all(got_m[k] == pytest.approx(v) for k, v in bm.items())
    assert all(got_u[k] == pytest.approx(v) for k, v in bu.items())


def test_score_models_rmse(small):
    pdf, df = small
    family = {"mean": fx.fit_effects(df, []), "movie": fx.fit_effects(df, ["movie"])}
    scores = fx.score_models(df, family)
    mu = pdf.rating.mean()
    bm = (pdf.rating - mu).groupby(pdf.movie_id).transform("mean")
    assert scores["mean"] == pytest.approx(math.sqrt(((pdf.rating - mu) ** 2).mean()))
    assert scores["movie"] == pytest.approx(math.sqrt(((pdf.rating - mu - bm) ** 2).mean()))


def _loess_at(x, y, x0, span, degree):
    k = math.ceil(span * len(x))
    d = np.abs(x - x0)
    h = np.sort(d)[k - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    basis = np.column_stack([(x - x0) ** p for p in range(degree + 1)])
    coef = np.linalg.solve(basis.T @ (w[:, None] * basis), basis.T @ (w * y))
    return coef[0]


def test_tables_written_by_value(spark, tmp_path):
    """All rows are written, and the session's setting stays as it was."""
    df = spark.range(0, 1000, 1, 1).withColumn("side", F.when(F.col("id") % 10 == 0, "b").otherwise("a"))
    before = spark.conf.get(OPEN_FILES, None)
    materialize(df, "sides", ["side"], str(tmp_path / "t"))
    assert spark.conf.get(OPEN_FILES, None) == before
    assert {r["side"]: r["count"] for r in spark.read.parquet(str(tmp_path / "t")).groupBy("side").count().collect()} == {"a": 900, "b": 100}
