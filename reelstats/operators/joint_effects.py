"""Fitting many additive effect models together, in three passes over the ratings.

All keys but the user are known from the movie and the rating year. So the ratings are first reduced
to one row per movie and rating year (a cell, with the count and the sum of its ratings), and every
model without users is fitted from the cells. Only user effects need the ratings again: one pass fits
the user effects of all models, and one sums them up per value of each later key. Those values are
few, such as the genres and the years, so that pass moves little, however many ratings there are.

Several variants are fitted at once, in columns side by side. A variant has its own shrinkage, and
may be blind to all ratings from some year on.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.effects import KEY_COLUMNS, AdditiveModel, EffectTable, lookup
from reelstats.session import LOOKUP_BYTES, estimated_bytes, materialize

CELL = ["movie_id", "genres", "movie_year", "rating_year"]
Keys = tuple[str, ...]


@dataclass(frozen=True)
class Variant:
    """One of the fits made together: its shrinkage, and the rating year from which it sees nothing."""

    lam: float = 0.0
    before: int | None = None

    def seen(self, value: Column) -> Column:
        """``value``, or null for a row of a year that this variant must not see."""
        return value if self.before is None else F.when(F.col("rating_year") < self.before, value)


@dataclass(frozen=True)
class JointFit:
    """Effect tables of every fitted prefix of keys, and the mean rating of every variant."""

    means: tuple[float, ...]
    variants: tuple[Variant, ...]
    tables: dict[Keys, EffectTable]
    cells: DataFrame

    def stages(self, keys: Keys) -> tuple[EffectTable, ...]:
        return tuple(self.tables[keys[:depth]] for depth in range(1, len(keys) + 1))

    def model(self, keys: Keys) -> AdditiveModel:
        """The model of ``keys``, for variants that share their mean."""
        return AdditiveModel(self.means[0], tuple(v.lam for v in self.variants), self.stages(keys))


def _effect(total: Column, n: Column, lam: float, rule: str) -> Column:
    return (total if rule == "sum" else total / n) / (n + F.lit(lam))


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Count and sum of the ratings per movie and rating year, written once."""
    return materialize(ratings.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "cells")


def fit_jointly(
    ratings: DataFrame, models: Iterable[Keys], variants: Iterable[Variant] = (Variant(),),
    rules: dict[str, str] | None = None, mean: float | None = None, cells: DataFrame | None = None,
) -> JointFit:
    """Fit all ``models``, each a tuple of keys in fitting order, on ``ratings`` (the wide table, without null ratings).

    Models with the same first keys share their effects. ``rules`` gives the shrink rule of a key (see
    ``operators.effects``). An effect is null for a key value of which a variant has seen no row. ``cells`` may
    be given if :func:`rating_cells` was called for the same ratings before.
    """
    rules, variants = rules or {}, tuple(variants)
    wanted = {keys[:depth] for keys in models for depth in range(1, len(keys) + 1)}
    cells = rating_cells(ratings) if cells is None else cells
    if mean is None:
        row = cells.agg(*[F.sum(v.seen(F.col("total"))) / F.sum(v.seen(F.col("n"))) for v in variants]).collect()[0]
        means = tuple(row)
    else:
        means = (mean,) * len(variants)
    tables: dict[Keys, EffectTable] = {}
    _fit_cells(cells, {keys for keys in wanted if "user" not in keys}, tables, variants, means, rules)
    by_user = sorted(keys for keys in wanted if keys[-1] == "user")
    if by_user:
        users = _fit_users(ratings, cells, by_user, tables, variants, means, rules)
        after_user = {keys for keys in wanted if "user" in keys[:-1]}
        if after_user:
            _fit_after_users(ratings, cells, users, by_user, after_user, tables, variants, means, rules)
    return JointFit(means, variants, tables, cells)


def _fit_cells(cells, wanted, tables, variants, means, rules) -> None:
    """Fit the effects of models that the cells hold; those of one depth are written together."""
    for depth in sorted({len(keys) for keys in wanted}):
        parts = {}
        for keys in sorted(k for k in wanted if len(k) == depth):
            joined, effects = lookup(cells, tuple(tables[keys[:d]] for d in range(1, depth)))
            sums = []
            for j, v in enumerate(variants):
                left = F.col("total") - F.col("n") * F.lit(means[j])
                for names in effects:
                    left = left - F.col("n") * F.col(names[j])
                sums += [F.sum(v.seen(left)).alias(f"s{j}"), F.sum(v.seen(F.col("n"))).alias(f"n{j}")]
            parts[keys] = joined.groupBy(F.col(KEY_COLUMNS[keys[-1]]).alias("_k")).agg(F.sum("n").alias("n"), *sums)
        _write_effects(cells, parts, tables, variants, rules)


def _write_effects(cells, parts, tables, variants, rules) -> None:
    """Write the effects of several models in one table; ``parts`` has the sums ``s`` and counts ``n`` of each variant."""
    every = None
    for keys, sums in parts.items():
        rule = rules.get(keys[-1], "sum")
        fitted = [_effect(F.col(f"s{j}"), F.col(f"n{j}"), v.lam, rule).alias(f"e{j}") for j, v in enumerate(variants)]
        part = sums.select(F.lit("+".join(keys)).alias("model"), F.col("_k").cast("string"), "n", *fitted)
        every = part if every is None else every.unionByName(part)
    written = materialize(every, "effects")
    rows = {r["model"]: r["count"] for r in written.groupBy("model").count().collect()}
    for keys in parts:
        name, kind = "+".join(keys), cells.schema[KEY_COLUMNS[keys[-1]]].dataType
        table = written.where(F.col("model") == name).select(F.col("_k").cast(kind), "n", *[f"e{j}" for j in range(len(variants))])
        tables[keys] = EffectTable(keys[-1], rules.get(keys[-1], "sum"), table, rows.get(name, 0))


def _with_earlier(ratings, cells, by_user, tables, variants, means, rules) -> tuple[DataFrame, dict[Keys, list[Column]]]:
    """``ratings`` joined to the effects fitted before the user's, and those effects per variant.

    The first effect of a model follows from the count and the sum of a key value's ratings. So these two columns
    are joined, not one per variant, unless variants see different years.
    """
    earlier = sorted({keys[:d] for keys in by_user for d in range(1, len(keys))})
    short = [keys for keys in earlier if len(keys) == 1 and len(variants) > 2 and all(v.before is None for v in variants)]
    stages = []
    for keys in earlier:
        stage = tables[keys]
        if keys in short:
            sums = cells.groupBy(F.col(KEY_COLUMNS[keys[0]]).alias("_k")).agg(F.sum("n").alias("e0"), F.sum("total").alias("e1"))
            stage = EffectTable(keys[0], stage.rule, sums, stage.rows)
        stages.append(stage)
    joined, names = lookup(ratings.select("user_id", "rating", *CELL), tuple(stages))
    effects = {}
    for keys, own in zip(earlier, names):
        effects[keys] = [F.col(c) for c in own]
        if keys in short:
            n, total = effects[keys]
            effects[keys] = [_effect(total - n * F.lit(means[j]), n, v.lam, rules.get(keys[0], "sum")) for j, v in enumerate(variants)]
    return joined, effects


def _fit_users(ratings, cells, by_user, tables, variants, means, rules) -> DataFrame:
    """Fit the user effects of all models in one pass; returns them side by side, ``e{model}_{variant}``."""
    joined, effects = _with_earlier(ratings, cells, by_user, tables, variants, means, rules)
    rule = rules.get("user", "sum")
    sums = [F.sum(v.seen(F.lit(1))).alias(f"n{j}") for j, v in enumerate(variants)]
    fitted = []
    for i, keys in enumerate(by_user):
        for j, v in enumerate(variants):
            left = F.col("rating") - F.lit(means[j])
            for depth in range(1, len(keys)):
                left = left - effects[keys[:depth]][j]
            sums.append(F.sum(v.seen(left)).alias(f"s{i}_{j}"))
            fitted.append(_effect(F.col(f"s{i}_{j}"), F.col(f"n{j}"), v.lam, rule).alias(f"e{i}_{j}"))
    grouped = joined.groupBy(F.col("user_id").alias("_k")).agg(F.count(F.lit(1)).alias("n"), *sums)
    users = materialize(grouped.select("_k", "n", *fitted), "effects-user")
    rows = users.count()
    for i, keys in enumerate(by_user):
        own = [F.col(f"e{i}_{j}").alias(f"e{j}") for j in range(len(variants))]
        tables[keys] = EffectTable("user", rule, users.select("_k", "n", *own), rows)
    return users


def _fit_after_users(ratings, cells, users, by_user, wanted, tables, variants, means, rules) -> None:
    """Fit the effects that follow a user effect.

    What ``mu`` and the keys before the user leave is known from the cells. So only the user effects are summed up over
    the ratings, per value of each later key, and a rating is moved without its value and the other effects.
    """
    columns = sorted({KEY_COLUMNS[key] for keys in wanted for key in keys[keys.index("user") + 1:]})
    years = ["rating_year"] if any(v.before is not None for v in variants) else []
    side = users.drop("n").withColumnRenamed("_k", "_user")
    if estimated_bytes(side, users.count()) <= LOOKUP_BYTES:
        side = F.broadcast(side)
    joined = ratings.select("user_id", *dict.fromkeys(columns + years)).join(side, F.col("user_id") == F.col("_user"))
    by_users = {f"s{i}_{j}": v.seen(F.col(f"e{i}_{j}")) for i in range(len(by_user)) for j, v in enumerate(variants)}
    rows = joined.select(*columns, *[effect.alias(name) for name, effect in by_users.items()])
    sums = [F.sum(name).alias(name) for name in by_users]
    per_value = rows.groupingSets([[c] for c in columns], *columns).agg(F.grouping_id().alias("_set"), *sums)
    per_value = materialize(per_value, "user-effects-by-key")
    # The grouping id has a bit per column, the last column's lowest, which is 0 for the column grouped by.
    every = 2 ** len(columns) - 1
    set_of = {c: every - 2 ** (len(columns) - 1 - i) for i, c in enumerate(columns)}

    earlier = sorted({keys[:d] for keys in by_user for d in range(1, len(keys))})
    known, names = lookup(cells, tuple(tables[keys] for keys in earlier))
    effects, left = dict(zip(earlier, names)), []
    for i, keys in enumerate(by_user):
        for j in range(len(variants)):
            explained = sum((F.col(effects[keys[:d]][j]) for d in range(1, len(keys))), F.lit(means[j]))
            left.append(F.sum(F.col("total") - F.col("n") * explained).alias(f"left{i}_{j}"))
    groups = materialize(known.groupBy(*dict.fromkeys(columns + years)).agg(F.sum("n").alias("n"), *left), "groups")
    for depth in sorted({len(keys) for keys in wanted}):
        parts = {}
        for keys in sorted(k for k in wanted if len(k) == depth):
            place, column = keys.index("user") + 1, KEY_COLUMNS[keys[-1]]
            i = by_user.index(keys[:place])
            looked_up, between = lookup(groups, tuple(tables[keys[:d]] for d in range(place + 1, depth)))
            counts = []
            for j, v in enumerate(variants):
                explained = sum((F.col(names[j]) for names in between), F.lit(0.0))
                counts += [F.sum(v.seen(F.col(f"left{i}_{j}") - F.col("n") * explained)).alias(f"s{j}"), F.sum(v.seen(F.col("n"))).alias(f"n{j}")]
            counted = looked_up.groupBy(F.col(column).alias("_k")).agg(F.sum("n").alias("n"), *counts)
            own = per_value.where(F.col("_set") == set_of[column]).select(
                F.col(column).alias("_own"), *[F.col(f"s{i}_{j}").alias(f"_users{j}") for j in range(len(variants))]
            )
            both = counted.join(own, F.col("_k").eqNullSafe(F.col("_own")))
            parts[keys] = both.withColumns({f"s{j}": F.col(f"s{j}") - F.col(f"_users{j}") for j in range(len(variants))})
        _write_effects(cells, parts, tables, variants, rules)
