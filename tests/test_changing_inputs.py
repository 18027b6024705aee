"""Results follow the data: feeds merged in turn, scores without a prediction, t quantiles."""

from __future__ import annotations

import os

import pytest
from reelstats.plans import feed, models, profile, reference_sql, splits
from support import data_folder, diff, duck, duck_rows, spark_rows


def _copy(spark, folder, ratings=None, lines=None):
    source = data_folder("sf0.001")
    for name, table in (("ratings", ratings), ("movie_lines", None), ("rating_lines", lines)):
        df = table if table is not None else spark.read.parquet(f"{source}/{name}.parquet")
        df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_second_feed_keeps_the_rows_of_the_first(spark, tmp_path):
    rows = [("in/a.dat", 1, "900001::1::4::1230800000")], [("in/b.dat", 1, "900002::1::3::1230800001"), ("in/b.dat", 2, "junk")]
    first, second = (_copy(spark, tmp_path / str(i), lines=spark.createDataFrame(r, "file string, line_no long, line string")) for i, r in enumerate(rows))
    root = str(tmp_path / "table")
    feed.merge_new_ratings(spark, first, root)
    merged = feed.merge_new_ratings(spark, second, root)
    assert merged.where("user_id in (900001, 900002)").count() == 2
    assert len(os.listdir(os.path.join(root, "quarantine"))) == 2


def test_wide_table_follows_new_ratings(spark, tmp_path):
    folder = _copy(spark, tmp_path)
    before = splits.written_wide(spark, folder).count()
    new = spark.createDataFrame([(900003, 1, 4.0, 1230800000)], "user_id long, movie_id long, rating double, ts long")
    new.write.mode("append").parquet(f"{folder}/ratings.parquet")
    assert splits.written_wide(spark, folder).count() == before + 1


def test_sweep_without_any_rmse_selects_nothing():
    assert models.best_of_sweep([(1.0, None), (1.25, None)]) == (None, None)
    assert models.best_of_sweep([(1.0, 0.9000002), (1.25, 0.9000001)]) == (1.25, 0.9000001)


def test_half_star_share(spark):
    folder = data_folder("sf0.001")
    got, want = spark_rows(profile.half_star_share_by_year(spark, folder)), duck_rows(duck(folder), reference_sql.HALF_STARS_BY_YEAR_SQL)
    assert got == want, diff(got, want)


def test_held_out_sweep_and_validation_agree(spark):
    folder = data_folder("sf0.001")
    sweep = models.held_out_lambda_sweep(spark, folder).collect()
    assert len(sweep) == 21 and sum(r["best"] for r in sweep) in (0, 1)
    summary = models.validation_prediction_summary(spark, folder).collect()[0]
    assert models.unscored_validation_rows(spark, folder).count() == summary["n_null"]
