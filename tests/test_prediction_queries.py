"""Recommendations, backtests and feed checks against their plain SQL, and on small made-up tables."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelstats.operators.backfit import PredictorModel, fit_predictors
from reelstats.operators.factors import fit_factors
from reelstats.operators.recommend import item_list, top_unseen
from reelstats.plans import factors, joint_model
from reelstats.plans import reference_sql as feed_sql
from reelstats.session import materialize
from support import data_folder, duck


def _nine_places(score: float) -> Decimal:
    return Decimal(repr(score)).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def test_top_unseen_with_near_ties(spark):
    """Made-up effects: many are equal, and many differ by less than the ninth decimal."""
    draw = random.Random(5)
    items = {i: round(draw.choice([0.5, 0.25, -1.0]) + draw.choice([0, 0, 3, 6, 14]) * 1e-10, 12) for i in range(1, 60)}
    users = {u: 3.0 + draw.random() for u in range(40)} | {99: 3.5}
    rated = {(u, i) for u in users for i in items if draw.random() < u / 40} | {(99, i) for i in items}
    found = top_unseen(
        spark.createDataFrame(list(users.items()), "user_id long, base double"),
        spark.createDataFrame([*rated, *list(rated)[:50], (3, 1000)], "user_id long, movie_id long"),
        item_list(spark.createDataFrame(list(items.items()), "movie_id long, effect double")), 7,
    )
    wanted = set()
    for u, base in users.items():
        unseen = sorted((-_nine_places(base + e), i) for i, e in items.items() if (u, i) not in rated)
        wanted |= {(u, i, rank) for rank, (_, i) in enumerate(unseen[:7], 1)}
    assert {(r["user_id"], r["movie_id"], r["rank"]) for r in found.collect()} == wanted


def test_factors_learn_tastes_and_take_large_ids(spark):
    """Made-up ratings: users of one taste like the even movies, the others the odd ones."""
    draw = random.Random(6)
    rows = []
    for u in range(60):
        for m in range(40):
            rating = 3.0 + (1.5 if (u + m) % 2 else -1.5) + draw.choice([-0.5, 0, 0.5])
            rows.append((2**40 + u * 2**33, 2**62 - m * 2**31, rating, "g", 1990, 2000))
    draw.shuffle(rows)
    schema = "user_id long, movie_id long, rating double, genres string, movie_year int, rating_year int"
    learned, kept = spark.createDataFrame(rows[:1900], schema), spark.createDataFrame(rows[1900:] + [(1, 2, 3.0, "g", 1990, 2000)], schema)
    model = fit_factors(learned, rank=3)
    found = model.predict(kept).select("user_id", "rating", "prediction").collect()
    assert len(found) == 501
    assert all(abs(r["prediction"]) < 10 for r in found)
    known = [r for r in found if r["user_id"] != 1]
    assert sum((r["rating"] - r["prediction"]) ** 2 for r in known) / len(known) < 0.5


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_factor_predictions_of_new_ratings(spark, scale):
    folder = data_folder(scale)
    found = factors.factor_model_new_ratings(spark, folder).collect()
    con = duck(folder)
    known = con.execute(feed_sql.KNOWN_FEED_RATINGS_SQL).fetchall()
    rated = [{r[0] for r in con.execute(f"SELECT DISTINCT {c} FROM ratings WHERE rating IS NOT NULL").fetchall()} for c in ("user_id", "movie_id")]
    wanted = sorted(r for r in known if r[0] in rated[0] and r[1] in rated[1])
    assert sorted((r["user_id"], r["movie_id"], r["ts"], r["rating"]) for r in found) == wanted
    mean = con.execute("SELECT avg(rating) FROM (SELECT DISTINCT * FROM ratings)").fetchone()[0]
    assert all(r["prediction"] == r["prediction"] for r in found)
    if len(found) > 100:
        assert sum((r["rating"] - r["prediction"]) ** 2 for r in found) < sum((r["rating"] - mean) ** 2 for r in found)


def test_all_predictors_beat_the_final_model(spark, tmp_path):
    folder, path = data_folder("odd"), str(tmp_path / "model")
    found = joint_model.all_predictor_model(spark, folder, path).collect()
    feeds = feed_sql.FEED_FIELDS.replace("FROM rating_lines", "FROM (FROM rating_lines UNION ALL FROM hourly_lines)")
    wanted = duck(folder).execute(f"""WITH {feeds} SELECT user_id, movie_id, ts, rating FROM feed_new n WHERE NOT EXISTS
        (SELECT 1 FROM ratings r WHERE r.user_id = n.user_id AND r.movie_id = n.movie_id AND r.ts = n.ts)""").fetchall()
    assert sorted((r["user_id"], r["movie_id"], r["ts"], r["rating"]) for r in found) == sorted(wanted)
    report = spark.read.parquet(f"{path}/report").first()
    mean_square = sum((r["rating"] - r["prediction"]) ** 2 for r in found) / len(found)
    assert report["rmse"] == pytest.approx(mean_square**0.5)
    assert report["rmse"] < report["final_model_rmse"]


def test_predictors_settle_between_overlapping_keys(spark, tmp_path):
    """Made-up ratings that are sums of a user's, a movie's and a year's part, without noise."""
    draw = random.Random(9)
    users, movies, years = ({i: draw.uniform(-1, 1) for i in range(n)} for n in (30, 20, 3))
    cells = [(u, m, draw.choice(list(years))) for u in users for m in movies if draw.random() < 0.5]
    rows = [(u, m, 3.0 + users[u] + movies[m] + years[y], f"g{m % 3}" if m % 4 else None, 1990 + m % 2, y) for u, m, y in cells]
    schema = "user_id long, movie_id long, rating double, genres string, movie_year int, rating_year int"
    fit_predictors(spark.createDataFrame(rows, schema), {k: 1e-6 for k in ("user", "movie", "genres", "movie_year", "rating_year")}, 12).save(str(tmp_path / "m"))
    model = PredictorModel.load(spark, str(tmp_path / "m"))
    found = model.predict(spark.createDataFrame([*rows, (99, 99, 0.0, "new", None, 7)], schema)).collect()
    assert all(abs(r["prediction"] - r["rating"]) < 0.02 for r in found if r["user_id"] != 99)
    assert [r["prediction"] for r in found if r["user_id"] == 99] == [model.mean]
