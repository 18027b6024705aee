"""Each analysis against its plain-SQL definition, run by DuckDB over the same parquet files.

Runs on the smallest scale and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from reelstats.plans import catalogue, feed, models, profile, splits
from reelstats.plans import reference_sql as sql
from support import data_folder, diff, duck, duck_rows, spark_rows

CASES = {
    "valid feed rows": (feed.ingest_rating_lines, sql.VALID_FEED_ROWS_SQL),
    "rejected feed lines": (feed.rejected_rating_lines, sql.REJECTED_FEED_LINES_SQL),
    "feed file report": (feed.feed_file_report, sql.FEED_FILE_REPORT_SQL),
    "known feed ratings": (feed.semi_join_known, sql.KNOWN_FEED_RATINGS_SQL),
    "unknown feed ratings": (feed.anti_join_removed, sql.UNKNOWN_FEED_RATINGS_SQL),
    "merged ratings": (feed.merge_new_ratings, sql.MERGED_RATINGS_SQL),
    "parsed movies": (catalogue.parse_movie_catalogue, sql.PARSED_MOVIES_SQL),
    "catalogue conflicts": (catalogue.catalogue_conflicts, sql.CATALOGUE_CONFLICTS_SQL),
    "movie years": (catalogue.extract_movie_year, sql.MOVIE_YEARS_SQL),
    "enriched ratings": (profile.enrich_ratings, sql.ENRICHED_RATINGS_SQL),
    "rating calendar": (profile.rating_calendar, sql.RATING_CALENDAR_SQL),
    "repeated ratings": (profile.repeated_ratings, sql.REPEATED_RATINGS_SQL),
    "orphan ratings": (profile.orphan_ratings, sql.ORPHAN_RATINGS_SQL),
    "table shape": (profile.table_shape, sql.TABLE_SHAPE_SQL),
    "distinct counts": (profile.distinct_counts, sql.DISTINCT_COUNTS_SQL),
    "rating mean and sd": (profile.rating_mean_sd, sql.RATING_MEAN_SD_SQL),
    "rating year range": (profile.rating_year_range, sql.RATING_YEAR_RANGE_SQL),
    "rating shares": (profile.rating_distribution, sql.RATING_SHARES_SQL),
    "movies rated once": (profile.movies_rated_once, sql.MOVIES_RATED_ONCE_SQL),
    "ratings per rating year": (profile.hist_rating_year, sql.RATINGS_PER_RATING_YEAR_SQL),
    "ratings per movie year": (profile.hist_movie_year, sql.RATINGS_PER_MOVIE_YEAR_SQL),
    "ratings per movie": (profile.hist_movie_id, sql.RATINGS_PER_MOVIE_SQL),
    "ratings per user": (profile.hist_user_id, sql.RATINGS_PER_USER_SQL),
    "genre rows": (profile.explode_genres_query, sql.GENRE_ROWS_SQL),
    "genre counts": (profile.genre_counts, sql.GENRE_COUNTS_SQL),
    "genre rating counts": (profile.genre_rating_distribution, sql.GENRE_RATING_COUNTS_SQL),
    "weekly mean rating": (profile.weekly_mean_rating, sql.WEEKLY_MEAN_RATING_SQL),
    "correlations": (profile.correlation_matrix, sql.CORRELATIONS_SQL),
    "stats by movie": (profile.stats_by_movie, sql.STATS_BY_MOVIE_SQL),
    "stats by user": (profile.stats_by_user, sql.STATS_BY_USER_SQL),
    "stats by genre": (profile.stats_by_genre, sql.STATS_BY_GENRE_SQL),
    "stats by movie year": (profile.stats_by_movie_year, sql.STATS_BY_MOVIE_YEAR_SQL),
    "stats by rating year": (profile.stats_by_rating_year, sql.STATS_BY_RATING_YEAR_SQL),
    "stats by rating month": (profile.stats_by_rating_month, sql.STATS_BY_RATING_MONTH_SQL),
    "stats by rating day": (profile.stats_by_rating_day, sql.STATS_BY_RATING_DAY_SQL),
    "first rows": (profile.head_rows, sql.FIRST_ROWS_SQL),
    "titles with support": (profile.filter_min_support, sql.TITLES_WITH_SUPPORT_SQL),
    "most rated titles": (profile.top_most_rated, sql.MOST_RATED_TITLES_SQL),
    "best rated titles": (profile.top_best_rated, sql.BEST_RATED_TITLES_SQL),
    "worst rated titles": (profile.top_worst_rated, sql.WORST_RATED_TITLES_SQL),
    "genres by count": (profile.order_genres_by_count, sql.GENRES_BY_COUNT_SQL),
    "genres by mean": (profile.order_genres_by_mean, sql.GENRES_BY_MEAN_SQL),
    "rating strata": (splits.rating_strata, sql.RATING_STRATA_SQL),
    "stratified split": (splits.stratified_split, sql.STRATIFIED_SPLIT_SQL),
    "holdout split": (splits.holdout_split, sql.HOLDOUT_SPLIT_SQL),
    "train test split": (splits.train_test_split, sql.TRAIN_TEST_SPLIT_SQL),
    "movie effects": (models.fit_movie_effects, sql.MOVIE_EFFECTS_SQL),
    "user effects": (models.fit_user_after_movie_effects, sql.USER_AFTER_MOVIE_EFFECTS_SQL),
    "five key effects": (models.fit_five_key_effects, sql.FIVE_KEY_EFFECTS_SQL),
    "regularized effects": (models.fit_regularized_effects, sql.REGULARIZED_EFFECTS_SQL),
    "summary table": (profile.summary_table, sql.SUMMARY_TABLE_SQL),
    "new rating predictions": (models.predict_new_ratings, sql.PREDICTED_NEW_RATINGS_SQL),
    "unscored new ratings": (models.unscored_new_ratings, sql.UNSCORED_NEW_RATINGS_SQL),
    "prediction summary": (models.prediction_summary, sql.PREDICTION_SUMMARY_SQL),
    "lambda sweep": (models.lambda_sweep, sql.LAMBDA_SWEEP_SQL),
    "best lambda": (models.best_lambda, sql.BEST_LAMBDA_SQL),
    "linear id model": (models.fit_glm_query, sql.FIT_GLM_SQL),
    "linear id model on new ratings": (models.glm_new_ratings_rmse, sql.GLM_NEW_RATINGS_RMSE_SQL),
    "in-sample leaderboard": (models.in_sample_leaderboard, sql.IN_SAMPLE_LEADERBOARD_SQL),
    "leaderboard on new ratings": (models.leaderboard_on_new_ratings, sql.LEADERBOARD_ON_NEW_RATINGS_SQL),
    "best model": (models.best_model, sql.BEST_MODEL_SQL),
    "validated final model": (models.validate_final_model, sql.VALIDATED_FINAL_MODEL_SQL),
    "split counts": (splits.split_counts, sql.SPLIT_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, scale, case):
    plan, query = CASES[case]
    folder = data_folder(scale)
    got = spark_rows(plan(spark, folder))
    want = duck_rows(duck(folder), query)
    assert got == want, diff(got, want)
