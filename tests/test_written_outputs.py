"""Jobs that write their results: the written tables hold what the SQL definitions say.

Runs on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from reelstats.plans import catalogue, feed, models, profile
from reelstats.plans import reference_sql as sql
from support import data_folder, diff, duck, duck_rows, spark_rows

FEED_COUNTS_SQL = """
SELECT file, n_lines, n_valid, n_rejected
FROM (""" + sql.FEED_FILE_REPORT_SQL + """)
"""


def _path(tmp_path, name):
    return "file:" + str(tmp_path / name)


def test_ingest_writes_quarantine_and_counts(spark, tmp_path):
    folder = data_folder("odd")
    out = _path(tmp_path, "ingest")
    valid = spark_rows(feed.ingest_rating_lines(spark, folder, out))
    con = duck(folder)
    assert valid == duck_rows(con, sql.VALID_FEED_ROWS_SQL)
    quarantine = spark_rows(spark.read.parquet(out + "/quarantine"))
    want = duck_rows(con, sql.REJECTED_FEED_LINES_SQL)
    assert quarantine == want, diff(quarantine, want)
    counts = spark_rows(spark.read.parquet(out + "/file_counts").select("file", "n_lines", "n_valid", "n_rejected"))
    assert counts == duck_rows(con, FEED_COUNTS_SQL)


def test_catalogue_writes_movies_skipped_and_conflicts(spark, tmp_path):
    folder = data_folder("odd")
    out = _path(tmp_path, "catalogue")
    movies = spark_rows(catalogue.parse_movie_catalogue(spark, folder, out))
    con = duck(folder)
    assert movies == duck_rows(con, sql.PARSED_MOVIES_SQL)
    assert spark_rows(spark.read.parquet(out + "/movies")) == movies
    conflicts = spark_rows(spark.read.parquet(out + "/conflicts"))
    assert conflicts == duck_rows(con, sql.CATALOGUE_CONFLICTS_SQL)
    skipped = spark.read.parquet(out + "/skipped")
    n_lines = con.execute("SELECT count(*) FROM movie_lines").fetchone()[0]
    parsed_lines = catalogue.catalogue.parsed_movie_lines(spark.read.parquet(folder + "/movie_lines.parquet")).count()
    assert skipped.count() + parsed_lines == n_lines


def test_enriched_table_is_written(spark, tmp_path):
    folder = data_folder("odd")
    out = _path(tmp_path, "enriched")
    got = spark_rows(profile.enrich_ratings(spark, folder, out))
    assert got == duck_rows(duck(folder), sql.ENRICHED_RATINGS_SQL)
    assert spark_rows(spark.read.parquet(out)) == got


def test_validation_row_is_appended_once(spark):
    folder = data_folder("sf0.001")
    board = models.model_leaderboard(spark, folder)
    ids = sorted(r["model_id"] for r in board.collect())
    assert ids == list(range(20))
    first = models.validate_final_model(spark, folder).collect()
    again = models.validate_final_model(spark, folder).collect()
    assert first == again
    written = models.held_out_board(spark, folder)
    after = spark.read.parquet(written.board_path)
    assert sorted(r["model_id"] for r in after.collect()) == list(range(21))
    row20 = after.where("model_id = 20").collect()[0]
    assert row20["rmse"] == first[0]["rmse"]
    unscored = spark.read.parquet(written.base + "/unscored_validation").count()
    assert unscored == first[0]["unscored_rows"]
    summary = spark.read.parquet(written.base + "/validation_summary").collect()[0]
    assert summary["n_null"] == first[0]["unscored_rows"]
    best = written.best.collect()
    deltas = [r["delta_model_target"] for r in board.collect() if r["delta_model_target"] is not None]
    assert len(best) == 1 and best[0]["delta_model_target"] == min(deltas)


def test_prediction_table_feeds_its_readers(spark):
    folder = data_folder("odd")
    predicted = models.predict_new_ratings(spark, folder).collect()
    unscored = models.unscored_new_ratings(spark, folder).collect()
    summary = models.prediction_summary(spark, folder).collect()[0]
    n_null = sum(1 for r in predicted if r["prediction"] is None)
    assert len(unscored) == n_null == summary["n_null"]
    for r in predicted:
        assert r["filled"] is not None
        if r["prediction"] is not None:
            assert r["filled"] == r["prediction"]
