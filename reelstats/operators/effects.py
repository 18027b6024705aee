"""Additive effect models: a global mean plus one fitted bias per value of each key, in order.

Fitting is sequential, as in the classic baseline predictor: ``mu`` is the mean training
rating, and each key's effect is the (optionally shrunk) mean of what ``mu`` and the earlier
effects leave unexplained. Every stage is one grouped aggregate over the training rows joined
to the earlier effect tables; each effect table is written to the shared folder, which cuts
the lineage so later stages scan files instead of re-running the chain.

Several shrinkage values are fitted together: the residual and the effect are carried as one
column per value of lambda, so a whole lambda sweep costs one aggregate per key.

Shrink rules per key:

- ``"sum"``:  effect = sum(residual) / (n + lambda)
- ``"mean"``: effect = mean(residual) / (n + lambda)

With lambda 0 and the ``"sum"`` rule an effect is the plain mean residual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import LOOKUP_BYTES, estimated_bytes, materialize

# Short names of the model keys and the columns they group by.
KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "movie_year": "movie_year",
    "rating_year": "rating_year",
}
# The shrink rules of the regularized five-key model: sums for movie, user and genres, means
# for the two year keys.
REGULARIZED_RULES = {"movie": "sum", "user": "sum", "genres": "sum", "movie_year": "mean", "rating_year": "mean"}
FIVE_KEYS = ("movie", "user", "genres", "movie_year", "rating_year")


@dataclass(frozen=True)
class EffectTable:
    """Fitted effects of one key: columns ``_k`` (key value), ``n`` and ``e0 .. e{L-1}``."""

    key: str
    rule: str
    table: DataFrame
    rows: int


@dataclass(frozen=True)
class AdditiveModel:
    """``mu`` plus an ordered list of effect tables, for one or more lambdas."""

    mu: float
    lambdas: tuple[float, ...]
    stages: tuple[EffectTable, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(s.key for s in self.stages)

    def residuals(self, df: DataFrame, target: str = "rating") -> DataFrame:
        """``df`` with ``r0 .. r{L-1}``: target minus mu minus every fitted effect (null if one is missing)."""
        joined, effect_cols = lookup(df, self.stages)
        cols = {}
        for j in range(len(self.lambdas)):
            total: Column = F.lit(self.mu)
            for stage_cols in effect_cols:
                total = total + F.col(stage_cols[j])
            cols[f"r{j}"] = F.col(target) - total
        return joined.withColumns(cols).drop(*[c for sc in effect_cols for c in sc])

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``p0 .. p{L-1}``: mu plus the effects; null when any effect is missing."""
        joined, effect_cols = lookup(df, self.stages)
        cols = {}
        for j in range(len(self.lambdas)):
            total: Column = F.lit(self.mu)
            for stage_cols in effect_cols:
                total = total + F.col(stage_cols[j])
            cols[f"p{j}"] = total
        return joined.withColumns(cols).drop(*[c for sc in effect_cols for c in sc])

    def extend(self, train: DataFrame, key: str, rule: str = "sum") -> "AdditiveModel":
        """This model with one more key fitted on what it leaves unexplained in ``train``."""
        resid = self.residuals(train)
        column = KEY_COLUMNS[key]
        aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f"r{j}").alias(f"s{j}") for j in range(len(self.lambdas))]
        grouped = resid.groupBy(F.col(column).alias("_k")).agg(*aggs)
        effects = []
        for j, lam in enumerate(self.lambdas):
            s, n = F.col(f"s{j}"), F.col("n")
            if rule == "sum":
                effects.append((s / (n + F.lit(lam))).alias(f"e{j}"))
            elif rule == "mean":
                effects.append(((s / n) / (n + F.lit(lam))).alias(f"e{j}"))
            else:
                raise ValueError(f"unknown shrink rule {rule!r}")
        table = materialize(grouped.select("_k", "n", *effects), f"effects-{key}")
        stage = EffectTable(key, rule, table, table.count())
        return AdditiveModel(self.mu, self.lambdas, self.stages + (stage,))


_lookup_counter = [0]


def lookup(df: DataFrame, stages: tuple[EffectTable, ...]) -> tuple[DataFrame, list[list[str]]]:
    """Left join each stage's effects onto ``df`` by its key, null keys matching null.

    Small tables (movies, genres, years) are broadcast after a size check; large ones (users)
    go through a shuffle join, where adaptive execution splits skewed partitions.
    """
    names: list[list[str]] = []
    out = df
    for stage in stages:
        _lookup_counter[0] += 1
        tag = f"_x{_lookup_counter[0]}"
        column = KEY_COLUMNS[stage.key]
        width = len([c for c in stage.table.columns if c.startswith("e")])
        cols = [f"{tag}_e{j}" for j in range(width)]
        side = stage.table.select(F.col("_k").alias(f"{tag}_k"), *[F.col(f"e{j}").alias(c) for j, c in enumerate(cols)])
        if estimated_bytes(side, stage.rows) <= LOOKUP_BYTES:
            side = F.broadcast(side)
        out = out.join(side, F.col(column).eqNullSafe(F.col(f"{tag}_k")), "left").drop(f"{tag}_k")
        names.append(cols)
    return out, names


def training_mean(train: DataFrame, target: str = "rating") -> float:
    return train.agg(F.avg(target)).collect()[0][0]


def fit_effects(
    train: DataFrame,
    keys: tuple[str, ...] | list[str],
    lambdas: tuple[float, ...] | list[float] = (0.0,),
    rules: dict[str, str] | None = None,
    mu: float | None = None,
) -> AdditiveModel:
    """Fit ``keys`` in order on ``train`` for every lambda; rules default to ``"sum"``."""
    rules = rules or {}
    model = AdditiveModel(training_mean(train) if mu is None else mu, tuple(float(x) for x in lambdas))
    for k in keys:
        model = model.extend(train, k, rules.get(k, "sum"))
    return model


def effects_long(model: AdditiveModel, j: int = 0) -> DataFrame:
    """All effects as ``key, value, n, effect``; values as decimal text (null for null)."""
    parts = [
        s.table.select(
            F.lit(s.key).alias("key"),
            F.col("_k").cast("string").alias("value"),
            F.col("n"),
            F.col(f"e{j}").alias("effect"),
        )
        for s in model.stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rmse_columns(df: DataFrame, preds: list[str], target: str = "rating") -> list[Column]:
    """RMSE of each prediction column; null when any prediction is missing."""
    out = []
    for p in preds:
        err2 = F.pow(F.col(target) - F.col(p), 2)
        out.append(F.when(F.count_if(F.col(p).isNull()) == 0, F.sqrt(F.avg(err2))).alias(p))
    return out


def score_models(df: DataFrame, models: dict[str, AdditiveModel], target: str = "rating") -> dict[str, float | None]:
    """RMSE of several single-lambda models on ``df`` in one pass.

    Models built by extending one another share effect tables; each shared table is joined
    once, and all RMSEs come from one aggregate.
    """
    unique: dict[int, EffectTable] = {}
    for m in models.values():
        for s in m.stages:
            unique.setdefault(id(s), s)
    order = list(unique)
    joined, cols = lookup(df, tuple(unique[i] for i in order))
    position = {sid: i for i, sid in enumerate(order)}
    preds = {}
    for idx, (name, m) in enumerate(models.items()):
        total: Column = F.lit(m.mu)
        for s in m.stages:
            total = total + F.col(cols[position[id(s)]][0])
        preds[f"_p{idx}"] = total
    scored = joined.withColumns(preds)
    row = scored.agg(*rmse_columns(scored, list(preds), target)).collect()[0]
    return {name: row[f"_p{idx}"] for idx, name in enumerate(models)}


def save_model(model: AdditiveModel, spark: SparkSession, path: str) -> None:
    """Write a model's effect tables and mean to new folders under ``path``."""
    for stage in model.stages:
        stage.table.write.parquet(f"{path}/{stage.key}")
    rows = [(i, s.key, s.rule, s.rows, model.mu, list(model.lambdas)) for i, s in enumerate(model.stages)]
    spark.createDataFrame(rows, "place int, key string, rule string, n bigint, mu double, lambdas array<double>").write.parquet(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> AdditiveModel:
    """The model that :func:`save_model` wrote to ``path``."""
    rows = sorted(spark.read.parquet(f"{path}/model").collect(), key=lambda r: r["place"])
    stages = tuple(EffectTable(r["key"], r["rule"], spark.read.parquet(f"{path}/{r['key']}"), r["n"]) for r in rows)
    return AdditiveModel(rows[0]["mu"], tuple(rows[0]["lambdas"]), stages)
