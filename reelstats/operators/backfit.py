"""One additive model of all predictors together, each effect fitted with the others in place.

The sequential models fit a key once, on what earlier keys leave. Here the fit goes round: every sweep fits
each key again on what all other keys leave unexplained, so effects that overlap, such as those of a
movie and of its genres, settle between them. A sweep passes twice over the ratings, once for the users and
once to sum the user effects per movie and rating year; all other keys are fitted from those sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.effects import KEY_COLUMNS, EffectTable, lookup
from reelstats.operators.joint_effects import CELL
from reelstats.session import materialize

#: Keys known from the movie and the rating year, in fitting order, and every key with its shrinkage.
CELL_KEYS = ("movie", "genres", "movie_year", "rating_year")
SHRINK = {"movie": 5.0, "user": 5.0, "genres": 20.0, "movie_year": 20.0, "rating_year": 20.0}
SWEEPS = 3


@dataclass(frozen=True)
class PredictorModel:
    """The mean rating and an effect table per key."""

    mean: float
    effects: dict[str, EffectTable]

    def save(self, path: str) -> None:
        """Write the model to new folders under ``path``."""
        for key, effect in self.effects.items():
            effect.table.write.parquet(f"{path}/{key}")
            spark = effect.table.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{path}/mean")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PredictorModel":
        """The model saved under ``path``, ready to predict."""
        tables = {key: spark.read.parquet(f"{path}/{key}") for key in SHRINK}
        effects = {key: EffectTable(key, "sum", table, table.count()) for key, table in tables.items()}
        return PredictorModel(spark.read.parquet(f"{path}/mean").first()["mean"], effects)

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` (with the columns of all keys) with the prediction; what was never seen has no effect."""
        joined, found = lookup(rows, tuple(self.effects.values()))
        effects = [F.coalesce(F.col(names[0]), F.lit(0.0)) for names in found]
        return joined.withColumn(name, sum(effects, F.lit(self.mean))).drop(*[names[0] for names in found])


def fit_predictors(ratings: DataFrame, shrink: dict[str, float] | None = None, sweeps: int = SWEEPS) -> PredictorModel:
    """Fit all keys on ``ratings`` (the wide table, without null ratings).

    ``shrink`` changes the shrinkage of some keys: an effect is the sum of what the other keys leave, divided by
    the number of ratings plus that value.
    """
    shrink = SHRINK | (shrink or {})
    ratings = ratings.select("user_id", "rating", *CELL)
    sums = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")]
    cells = materialize(ratings.groupBy(*CELL).agg(*sums).withColumn("by_users", F.lit(0.0)), "cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    effects: dict[str, EffectTable] = {}

    def fitted(rows: DataFrame, key: str, left, n) -> None:
        grouped = rows.groupBy(F.col(KEY_COLUMNS[key]).alias("_k")).agg(F.sum(n).alias("n"), F.sum(left).alias("left"))
        table = materialize(grouped.select("_k", "n", (F.col("left") / (F.col("n") + F.lit(shrink[key]))).alias("e0")), f"effects-{key}")
        effects[key] = EffectTable(key, "sum", table, table.count())

    for _ in range(sweeps):
        for key in CELL_KEYS:
            others = tuple(effects[k] for k in CELL_KEYS if k != key and k in effects)
            joined, names = lookup(cells, others)
            explained = sum((F.col(c[0]) for c in names), F.lit(mean))
            fitted(joined, key, F.col("total") - F.col("by_users") - F.col("n") * explained, F.col("n"))
        joined, names = lookup(ratings, tuple(effects[k] for k in CELL_KEYS))
        fitted(joined, "user", F.col("rating") - sum((F.col(c[0]) for c in names), F.lit(mean)), F.lit(1))
        joined, ((by_user,),) = lookup(ratings, (effects["user"],))
        cells = materialize(joined.groupBy(*CELL).agg(*sums, F.sum(by_user).alias("by_users")), "cells")
    return PredictorModel(mean, effects)
