"""Exploratory profile of the wide rating table.

Every analysis reads the wide table without null ratings: unique ratings joined to the
catalogue, with release year and UTC calendar parts. Doubles are rounded to six places for
display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.functions.calendar import nearest_sunday
from reelstats.functions.numeric import round_doubles
from reelstats.operators import profile as prof
from reelstats.operators.enrich import ENRICHED_COLUMNS, explode_genres, rating_calendar as calendar_of
from reelstats.operators.enrich import repeated_ratings as repeats_of
from reelstats.operators.ranking import order_categories, top_n_with_ties
from reelstats.operators.smoothing import smooth_series
from reelstats.plans.common import enriched_ratings, parsed_movies, rated, rated_times, unique_ratings
from reelstats.session import materialize

# Columns of the correlation matrix: ids, rating, time and the derived year and calendar parts.
CORRELATION_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "movie_year",
    "rating_year",
    "rating_month",
    "rating_day",
]
# A title needs this many ratings to enter the best and worst lists.
MIN_SUPPORT = 1000


def enrich_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each unique rating with title, genres, release year and UTC year, month and weekday.

    The wide table is written to ``out`` (a new folder in the shared folder when not given)
    and returned as read back.
    """
    return materialize(enriched_ratings(spark, folder), "enriched", path=out)


def rating_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each unique rating's instant, UTC year, month, weekday and nearest-Sunday week."""
    return calendar_of(unique_ratings(spark, folder))


def repeated_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows stored more than once, with their number of copies."""
    return repeats_of(tables.ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id missing from the catalogue: its unique ratings and distinct users."""
    r = unique_ratings(spark, folder)
    orphans = r.join(parsed_movies(spark, folder).select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the wide table."""
    return prof.table_shape(rated(spark, folder))


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, missing values, and min, exact quartiles, mean and max of numeric ones."""
    return round_doubles(prof.summary_table(rated(spark, folder).select(*ENRICHED_COLUMNS)))


def approx_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """As the summary table, with approximate quartiles for columns too wide for exact ones."""
    return round_doubles(prof.summary_table(rated(spark, folder).select(*ENRICHED_COLUMNS), approximate=True))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies and users with ratings."""
    return prof.distinct_counts(rated_times(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct movies, users and titles with ratings."""
    return prof.approx_distinct_counts(rated(spark, folder))


def rating_mean_sd(spark: SparkSession, folder: str) -> DataFrame:
    """Overall mean rating and its sample standard deviation."""
    return round_doubles(prof.mean_sd(rated_times(spark, folder)))


def rating_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last UTC year in which ratings were made."""
    return prof.year_range(rated_times(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rating value, with the overall mean."""
    return round_doubles(prof.value_shares(rated_times(spark, folder), "rating"))


def movies_rated_once(spark: SparkSession, folder: str) -> DataFrame:
    """Number of movies with exactly one rating."""
    return prof.keys_seen_once(rated_times(spark, folder), "movie_id")


def hist_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per UTC year of rating, empty years included."""
    return prof.histogram(rated_times(spark, folder), "rating_year")


def hist_movie_year(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings (not movies) per release year, empty years included."""
    return prof.histogram(rated(spark, folder), "movie_year")


def hist_movie_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per movie id (ids are sparse, so only ids with ratings)."""
    return prof.histogram(rated_times(spark, folder), "movie_id", fill_gaps=False)


def hist_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per user id (ids are sparse, so only ids with ratings)."""
    return prof.histogram(rated_times(spark, folder), "user_id", fill_gaps=False)


def _genres(spark: SparkSession, folder: str) -> DataFrame:
    return explode_genres(rated(spark, folder))


def explode_genres_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rating and single genre of its movie."""
    return _genres(spark, folder).select("user_id", "movie_id", "ts", "rating", "genre")


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per single genre."""
    return _genres(spark, folder).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def genre_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per single genre and rating value."""
    return _genres(spark, folder).groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("n"))


def weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per week, weeks rounded to the nearest Sunday (UTC)."""
    weekly = rated_times(spark, folder).groupBy(nearest_sunday("ts").alias("week"))
    return round_doubles(weekly.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of ids, rating, time, release year and calendar parts (64 pairs)."""
    return round_doubles(prof.correlation_matrix(rated(spark, folder), CORRELATION_COLUMNS))


def _stats(spark: SparkSession, folder: str, key: str) -> DataFrame:
    source = rated if key == "movie_year" else rated_times
    return round_doubles(prof.group_stats(source(spark, folder), key))


def stats_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per movie."""
    return _stats(spark, folder, "movie_id")


def stats_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per user."""
    return _stats(spark, folder, "user_id")


def stats_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per single genre."""
    return round_doubles(prof.group_stats(_genres(spark, folder), "genre"))


def stats_by_movie_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per release year."""
    return _stats(spark, folder, "movie_year")


def stats_by_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per UTC rating year."""
    return _stats(spark, folder, "rating_year")


def stats_by_rating_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per UTC month of the year."""
    return _stats(spark, folder, "rating_month")


def stats_by_rating_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd and mean +/- sd of ratings per UTC weekday (Sunday 1)."""
    return _stats(spark, folder, "rating_day")


def head_rows(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    """The first rows of the wide table by rating key (a top-k, so no global sort)."""
    return rated(spark, folder).orderBy("user_id", "movie_id", "ts").limit(n)


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return rated(spark, folder).groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )


def filter_min_support(spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Titles (exactly as written; shared titles merged) with at least ``min_support`` ratings."""
    return round_doubles(_titles(spark, folder).where(F.col("n") >= min_support))


def top_most_rated(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The most rated titles, ties included."""
    return top_n_with_ties(_titles(spark, folder).select("title", "n"), n, "n")


def top_best_rated(spark: SparkSession, folder: str, n: int = 10, min_support: int = MIN_SUPPORT) -> DataFrame:
    """The best-rated titles among those with enough ratings, ties included."""
    eligible = _titles(spark, folder).where(F.col("n") >= min_support)
    return round_doubles(top_n_with_ties(eligible, n, "mean_rating"))


def top_worst_rated(spark: SparkSession, folder: str, n: int = 10, min_support: int = MIN_SUPPORT) -> DataFrame:
    """The worst-rated titles among those with enough ratings, ties included."""
    eligible = _titles(spark, folder).where(F.col("n") >= min_support)
    return round_doubles(top_n_with_ties(eligible, n, "mean_rating", descending=False))


def order_genres_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Single genres numbered by ascending rating count, for display."""
    return order_categories(genre_counts(spark, folder), "genre", "n")


def order_genres_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Single genres numbered by ascending mean rating, for display."""
    means = _genres(spark, folder).groupBy("genre").agg(F.avg("rating").alias("mean_rating"))
    return round_doubles(order_categories(means, "genre", "mean_rating"))


# Series of the smoothed trends: name and the column giving x (weeks as days since 1970).
TREND_SERIES = ["week", "movie_year", "rating_year", "rating_month", "rating_day"]


def trend_points(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per week, release year, rating year, month and weekday: ``series, x, y``.

    One scan and one shuffle: a grouping-sets aggregate over the five keys. Null keys are
    left out.
    """
    wide = rated(spark, folder).withColumn("week", F.unix_date(nearest_sunday("ts")))
    grouped = wide.groupingSets([[k] for k in TREND_SERIES], *TREND_SERIES).agg(
        F.avg("rating").alias("y"), F.grouping_id().alias("_g")
    )
    n = len(TREND_SERIES)
    series = F.lit(None).cast("string")
    x = F.lit(None).cast("double")
    for i, key in enumerate(TREND_SERIES):
        # grouping_id has a 0 bit for each key in the set; key i is bit n-1-i.
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        series = F.when(F.col("_g") == gid, F.lit(key)).otherwise(series)
        x = F.when(F.col("_g") == gid, F.col(key).cast("double")).otherwise(x)
    return grouped.select(series.alias("series"), x.alias("x"), "y").where(F.col("x").isNotNull())


def smooth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Local quadratic fit (span 0.75) with a 95% band through each of the five mean-rating series."""
    return round_doubles(smooth_series(trend_points(spark, folder)))


def profile_analyses(wide: DataFrame) -> dict[str, DataFrame]:
    """Every analysis of the exploratory profile, over one wide table without null ratings."""
    genres = explode_genres(wide)
    titles = wide.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    eligible = titles.where(F.col("n") >= MIN_SUPPORT)
    genre_n = genres.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    genre_mean = genres.groupBy("genre").agg(F.avg("rating").alias("mean_rating"))
    out = {
        "table_shape": prof.table_shape(wide),
        "summary_table": prof.summary_table(wide.select(*ENRICHED_COLUMNS)),
        "distinct_counts": prof.distinct_counts(wide),
        "rating_mean_sd": prof.mean_sd(wide),
        "rating_year_range": prof.year_range(wide),
        "rating_distribution": prof.value_shares(wide, "rating"),
        "movies_rated_once": prof.keys_seen_once(wide, "movie_id"),
        "hist_rating_year": prof.histogram(wide, "rating_year"),
        "hist_movie_year": prof.histogram(wide, "movie_year"),
        "hist_movie_id": prof.histogram(wide, "movie_id", fill_gaps=False),
        "hist_user_id": prof.histogram(wide, "user_id", fill_gaps=False),
        "genre_counts": genre_n,
        "genre_rating_distribution": genres.groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("n")),
        "weekly_mean_rating": wide.groupBy(nearest_sunday("ts").alias("week")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
        ),
        "correlation_matrix": prof.correlation_matrix(wide, CORRELATION_COLUMNS),
        "stats_by_genre": prof.group_stats(genres, "genre"),
        "top_most_rated": top_n_with_ties(titles.select("title", "n"), 20, "n"),
        "top_best_rated": top_n_with_ties(eligible, 10, "mean_rating"),
        "top_worst_rated": top_n_with_ties(eligible, 10, "mean_rating", descending=False),
        "order_genres_by_count": order_categories(genre_n, "genre", "n"),
        "order_genres_by_mean": order_categories(genre_mean, "genre", "mean_rating"),
    }
    for key in ["movie_id", "user_id", "movie_year", "rating_year", "rating_month", "rating_day"]:
        name = "stats_by_" + {"movie_id": "movie", "user_id": "user"}.get(key, key)
        out[name] = prof.group_stats(wide, key)
    return {k: round_doubles(v) for k, v in out.items()}


def profile_dev_set(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole profile over the development split, writing each result to the shared folder.

    Returns one row per analysis: its name, its row count and where it was written.
    """
    from reelstats.plans.splits import holdout_table

    dev = holdout_table(spark, folder).where(F.col("split") == "dev").drop("split", "drawn")
    written = []
    for name, df in profile_analyses(dev).items():
        table = materialize(df, f"profile-{name}")
        written.append((name, table.count(), table.inputFiles()[0].rsplit("/", 1)[0] if table.inputFiles() else ""))
    return spark.createDataFrame(written, "analysis string, n_rows bigint, path string")


def half_star_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of half-star ratings per rating year; it shows when the rating scale changed."""
    half = F.count_if(F.col("rating") != F.floor("rating"))
    return rated_times(spark, folder).groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n"), half.alias("n_half"), (half / F.count(F.lit(1))).alias("share")
    )
