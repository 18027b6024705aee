"""Predictions by latent user and movie factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.factors import fit_factors
from reelstats.plans.feed import semi_join_known
from reelstats.plans.splits import written_wide


def factor_model_new_ratings(spark: SparkSession, folder: str, rank: int = 8) -> DataFrame:
    """The new feed ratings of known users and movies, predicted by a factor model of the stored ratings.

    The model learns a vector of ``rank`` numbers per user and movie from the non-null stored ratings, on top
    of the mean and the movie and user effects. Ratings whose user or movie has only null ratings
    are left out, as nothing was learned about them.
    """
    train = written_wide(spark, folder)
    model = fit_factors(train, rank)
    new = semi_join_known(spark, folder)
    new = new.join(model.users.select("user_id"), "user_id", "left_semi").join(model.movies.select("movie_id"), "movie_id", "left_semi")
    return model.predict(new).select("user_id", "movie_id", "ts", "rating", "prediction")
