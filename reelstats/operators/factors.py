"""Latent factors: a short vector per user and per movie whose product predicts a rating.

The movie and user effects are fitted first, and alternating least squares learns what they leave
unexplained. MLlib's solver takes ids of 32 bits, so users and movies are numbered by joins with a
distributed dictionary of their ids; nothing depends on how large the ids are or how they are ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.effects import AdditiveModel
from reelstats.operators.joint_effects import Variant, fit_jointly
from reelstats.operators.ranking import numbered
from reelstats.session import broadcast_if_small, materialize, shared_folder

MAX_CODE = 2**31 - 1


def codes(df: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` with a ``code`` from 1, written once."""
    ids = df.select(column).distinct()
    # Ordered by a hash, codes tell nothing about the size of the ids.
    coded = numbered(ids, F.xxhash64(column), F.col(column), name="code")
    return materialize(coded.select(column, F.col("code").cast("long")), f"codes-{column}")


@dataclass(frozen=True)
class FactorModel:
    """Effects and factors, with the dictionaries of user and movie codes."""

    effects: AdditiveModel
    factors: ALSModel
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``prediction``: the mean, both effects and the product of the factors.

        What was not learned counts as zero, so an unknown user or movie still gets a finite prediction.
        """
        base = self.effects
        for stage in base.stages:
            side = stage.table.select(F.col("_k").alias(f"{stage.key}_id"), F.col("e0").alias(f"_{stage.key}_effect"))
            pairs = pairs.join(broadcast_if_small(side), f"{stage.key}_id", "left")
        vectors = {"user": (self.users, self.factors.userFactors), "movie": (self.movies, self.factors.itemFactors)}
        for key, (dictionary, factors) in vectors.items():
            side = factors.join(dictionary, F.col("id") == F.col("code")).select(f"{key}_id", F.col("features").alias(f"_{key}_factors"))
            pairs = pairs.join(side, f"{key}_id", "left")
        product = F.aggregate(
            F.zip_with("_user_factors", "_movie_factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x
        )
        parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("_movie_effect"), F.col("_user_effect"), product)]
        return pairs.withColumn("prediction", F.lit(base.mu) + parts[0] + parts[1] + parts[2]).drop(
            "_movie_effect", "_user_effect", "_user_factors", "_movie_factors"
        )


def fit_factors(
    ratings: DataFrame, rank: int = 8, penalty: float = 0.15, iterations: int = 8, lam: float = 4.75, seed: int = 1
) -> FactorModel:
    """Fit vectors of length ``rank`` on ``ratings`` (the wide table, without null ratings).

    ``penalty`` is the regularisation of the factors, ``lam`` that of the effects. Several ratings of a movie by
    one user count as their mean. The solver's lineage is cut in the shared checkpoint folder.
    """
    spark = ratings.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    effects = fit_jointly(ratings, [("movie", "user")], [Variant(lam)]).model(("movie", "user"))
    users, movies = codes(ratings, "user_id"), codes(ratings, "movie_id")
    if max(users.count(), movies.count()) > MAX_CODE:
        raise ValueError("the solver takes at most 2^31 - 1 users or movies")
    left = effects.residuals(ratings.select("user_id", "movie_id", "rating"))
    pairs = left.groupBy("user_id", "movie_id").agg(F.avg("r0").alias("left"))
    coded = pairs.join(users.withColumnRenamed("code", "user"), "user_id").join(
        broadcast_if_small(movies.withColumnRenamed("code", "movie")), "movie_id"
    )
    coded = materialize(coded.select(F.col("user").cast("int"), F.col("movie").cast("int"), F.col("left").cast("float")), "coded-ratings")
    solver = ALS(
        rank=rank, regParam=penalty, maxIter=iterations, userCol="user", itemCol="movie", ratingCol="left", seed=seed, checkpointInterval=4
    )
    return FactorModel(effects, solver.fit(coded), users, movies)
