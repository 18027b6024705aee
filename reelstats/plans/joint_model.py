"""Predictions by one model of all predictors together, compared with the final model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators.backfit import PredictorModel, fit_predictors
from reelstats.operators.enrich import enrich
from reelstats.plans.common import parsed_movies
from reelstats.plans.models import FINAL_LAMBDA, fit_regularized
from reelstats.plans.splits import written_wide
from reelstats.session import materialize, scratch_path
from reelstats.sources.feed import KEY, first_per_key, parse_feed_lines, valid_feed_rows


def all_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The valid lines of both feeds whose key is not stored, one per key, enriched like the wide table."""
    lines = first_per_key(valid_feed_rows(parse_feed_lines(tables.all_feed_lines(spark, folder))))
    new = lines.join(tables.ratings(spark, folder).select(*KEY), KEY, "left_anti")
    return enrich(new.select("user_id", "movie_id", "rating", "ts"), parsed_movies(spark, folder))


def all_predictor_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every new rating of both feeds, predicted from user, movie, genres, release year and rating year together.

    The model is fitted on the stored ratings and saved under ``path`` (a new folder in the shared folder by
    default) in ``model``, from where ``PredictorModel.load`` reads it. Beside it go the ``predictions``, which are
    returned, and ``report``: the RMSE over all new ratings of this model and of the final model, whose missing
    predictions are filled with the mean.
    """
    path = (path or scratch_path(spark, "all-predictors")).rstrip("/")
    train = written_wide(spark, folder)
    fit_predictors(train).save(f"{path}/model")
    final = fit_regularized(train, (FINAL_LAMBDA,))
    predicted = PredictorModel.load(spark, f"{path}/model").predict(all_new_ratings(spark, folder))
    both = final.predict(predicted).withColumn("final", F.coalesce("p0", F.lit(final.mu)))
    written = materialize(both.select("user_id", "movie_id", "ts", "rating", "prediction", "final"), "predictions", path=f"{path}/predictions")
    errors = [F.sqrt(F.avg(F.pow(F.col("rating") - F.col(c), 2))).alias(c) for c in ("prediction", "final")]
    report = written.agg(*errors).select(F.col("prediction").alias("rmse"), F.col("final").alias("final_model_rmse"))
    materialize(report, "report", path=f"{path}/report")
    return written.drop("final")
