"""What the fits and the parsing move or repeat, which decides how they grow with the ratings."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats import session
from reelstats.operators import joint_effects
from reelstats.operators.effects import FIVE_KEYS, REGULARIZED_RULES
from reelstats.operators.enrich import enrich
from reelstats.sources.feed import parse_feed_lines, valid_feed_rows


def test_only_users_and_key_values_hold_a_column_per_variant(spark, monkeypatch):
    """60 movies share 3 genres, so the sums of the variants must not be kept per movie."""
    year = F.col("movie_id") % 2 + 1990
    ratings = spark.range(600).select(
        (F.col("id") % 7 + 1).alias("user_id"), (F.col("id") % 60 + 1).alias("movie_id"), (F.col("id") % 5 + 1.0).alias("rating"),
    ).withColumns({"genres": (F.col("movie_id") % 3).cast("string"), "movie_year": year.cast("int"), "rating_year": F.lit(2001)})
    written = {}

    def record(df, name, *args, **kwargs):
        table = session.materialize(df, name, *args, **kwargs)
        written.setdefault(name, []).append((len(table.columns), table.count()))
        return table

    monkeypatch.setattr(joint_effects, "materialize", record)
    variants = [joint_effects.Variant(float(lam)) for lam in range(1, 11)]
    joint_effects.fit_jointly(ratings, [FIVE_KEYS], variants, REGULARIZED_RULES)
    wide = [rows for name, tables in written.items() if name != "effects" for width, rows in tables if width > len(variants)]
    assert wide and max(wide) <= 7


def test_a_feed_line_is_split_once(spark):
    lines = spark.createDataFrame([("f", 1, "1::2::3.5::4")], "file string, line_no long, line string")
    plan = valid_feed_rows(parse_feed_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_a_catalogue_of_100_mb_does_not_move_the_ratings(spark, monkeypatch):
    monkeypatch.setattr(session, "estimated_bytes", lambda df, rows: 100 * 2**20)
    ratings = spark.createDataFrame([(1, 2, 3.0, 4)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(2, "A (1990)", "Drama")], "movie_id long, title string, genres string")
    wide = enrich(ratings, movies)
    assert "strategy=broadcast" in wide._jdf.queryExecution().analyzed().toString()
    assert wide.first()["movie_year"] == 1990
