"""Queries without a SQL form, checked against brute-force versions over the same tables.

The local regression of rating on movie id is recomputed point by point with NumPy; the
profile of the development split is checked table by table against SQL over that split.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstats.plans import models, profile
from reelstats.plans import reference_sql as sql
from support import data_folder, duck, duck_rows, spark_rows


def _loess_at(x, y, x0, span, degree):
    k = math.ceil(span * len(x))
    d = np.abs(x - x0)
    h = np.sort(d)[k - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    basis = np.column_stack([(x - x0) ** p for p in range(degree + 1)])
    coef = np.linalg.solve(basis.T @ (w[:, None] * basis), basis.T @ (w * y))
    return coef[0]


def _train_points(folder):
    rows = duck(folder).execute(f"WITH {sql.ENRICHED} SELECT movie_id, rating FROM e").fetchall()
    return np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=float)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_fit_loess_matches_brute_force(spark, scale):
    folder = data_folder(scale)
    x, y = _train_points(folder)
    curve = sorted((r["point"], r["x"], r["fit"]) for r in models.fit_loess(spark, folder).collect())
    lo, hi = x.min(), x.max()
    assert len(curve) == 129
    for point, at, fit in curve:
        x0 = lo + (hi - lo) * point / 128
        assert at == pytest.approx(x0, abs=1e-6)
        assert fit == pytest.approx(_loess_at(x, y, x0, 0.5, 1), abs=2e-6)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_loess_rmse_on_new_ratings(spark, scale):
    folder = data_folder(scale)
    x, _ = _train_points(folder)
    lo, hi = x.min(), x.max()
    grid = lo + (hi - lo) * np.arange(129) / 128
    fits = np.array([f for _, _, f in sorted((r["point"], r["x"], r["fit"]) for r in models.fit_loess(spark, folder).collect())])
    new = duck(folder).execute(
        f"WITH {sql.ENRICHED}, {sql.FEED_FIELDS}, {sql._NEW_ENRICHED} SELECT movie_id, rating FROM known_new"
    ).fetchall()
    got = models.loess_new_ratings_rmse(spark, folder).collect()[0]
    assert got["n"] == len(new)
    if not new:
        assert got["rmse"] is None
        return
    at = np.clip(np.array([r[0] for r in new], dtype=float), lo, hi)
    predicted = np.interp(at, grid, fits)
    rmse = math.sqrt(np.mean((np.array([r[1] for r in new]) - predicted) ** 2))
    assert got["rmse"] == pytest.approx(rmse, abs=1e-5)


DEV_STATS_BY_MOVIE_SQL = f"""WITH {sql.ENRICHED}, {sql._HOLDOUT},
dev_e AS (SELECT e.* FROM e JOIN h1 USING (user_id, movie_id, ts) WHERE h1.split = 'dev')
SELECT movie_id, count(*) AS n, avg(rating) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(rating) END AS sd,
       CASE WHEN count(*) >= 2 THEN avg(rating) - stddev_samp(rating) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg(rating) + stddev_samp(rating) END AS upper
FROM dev_e GROUP BY movie_id"""


def test_profile_of_dev_split_is_written(spark):
    folder = data_folder("odd")
    written = {r["analysis"]: r for r in profile.profile_dev_set(spark, folder).collect()}
    for name in ("summary_table", "correlation_matrix", "stats_by_movie", "stats_by_genre", "top_best_rated"):
        assert name in written
    for name, row in written.items():
        assert spark.read.parquet(row["path"]).count() == row["n_rows"], name
    got = spark_rows(spark.read.parquet(written["stats_by_movie"]["path"]).select("movie_id", "n", "mean", "sd", "lower", "upper"))
    assert got == duck_rows(duck(folder), DEV_STATS_BY_MOVIE_SQL)
