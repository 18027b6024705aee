"""Top unseen items per user from an additive model, without scoring every pair of user and item.

A user's own effect is the same for all items, so one list of items by their own effects is in the right
order for everyone. A user with ``j`` rated items among the first ones reads ``k + j`` entries of
the list, and nothing else is ever paired.

Scores are compared at nine decimals. Two items whose effects differ by less than that can
swap places for some users, so entries that close behind the last one are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import numbered
from reelstats.session import broadcast_if_small, materialize

#: Decimals at which scores are compared, and those kept of an item's effects, beyond which sums are noise.
SCORE_DECIMALS = 9
EFFECT_DECIMALS = 12


def item_list(items: DataFrame) -> DataFrame:
    """``items`` (``movie_id``, ``effect``, ...) in the order of all users, written once.

    Adds ``position`` from 1, by descending effect and ascending id, and ``until``: the last position that may
    come before this one for some user, because scores of different effects are equal at nine decimals.
    """
    rounded = items.withColumn("effect", F.round("effect", EFFECT_DECIMALS))
    placed = materialize(numbered(rounded, F.col("effect").desc(), F.col("movie_id").asc()), "item-list")
    # Distinct effects within one unit of the ninth decimal lie in the same or the next bucket of that width.
    bucket = F.floor(F.col("effect") * 10**SCORE_DECIMALS)
    values = placed.groupBy("effect").agg(F.max("position").alias("last")).withColumn("bucket", bucket)
    lower = values.select(F.col("effect").alias("lower"), F.col("last").alias("lower_last"), F.col("bucket").alias("b"))
    pairs = (
        values.select("effect", F.explode(F.array(F.col("bucket"), F.col("bucket") - 1)).alias("b")).join(lower, "b")
        .where((F.col("lower") < F.col("effect")) & (F.col("effect") - F.col("lower") <= 1.001 * 10**-SCORE_DECIMALS))
    )
    # The end of the lower items counts for both: any of them may overtake one of the upper items.
    near = pairs.select(F.explode(F.array("effect", "lower")).alias("effect"), "lower_last").groupBy("effect")
    near = near.agg(F.max("lower_last").alias("near_last"))
    joined = placed.join(broadcast_if_small(materialize(near, "near-ties")), "effect", "left")
    return materialize(joined.withColumn("until", F.coalesce("near_last", "position")).drop("near_last"), "item-list")


def top_unseen(users: DataFrame, rated: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items of highest score that each user has not rated: ``user_id, movie_id, rank, score``.

    ``users`` has ``user_id`` and ``base`` (the mean plus the user's effect), ``rated`` a row for every rating,
    repeats allowed, ``items`` comes from :func:`item_list`. Ranks go by descending score at nine
    decimals, ties to the smaller id; the score itself is not rounded. Users with fewer unseen
    items get fewer rows.
    """
    size = items.count()
    listed = broadcast_if_small(items.select("movie_id", "position"))
    seen = rated.select("user_id", "movie_id").join(listed, "movie_id").groupBy("user_id").agg(
        F.array_sort(F.collect_set("position")).alias("seen")
    )
    # The i-th rated item (from 0) comes before the k-th unseen one if fewer than k unseen items precede it.
    ahead = F.size(F.filter("seen", lambda position, i: position - 1 - i < k))
    readers = users.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
    readers = readers.withColumn("needed", F.least(ahead + k, F.lit(size)).cast("long")).where("needed > 0")
    ends = broadcast_if_small(items.select(F.col("position").alias("needed"), "until"))
    unseen = F.array_except(F.sequence(F.lit(1).cast("long"), F.col("until")), F.col("seen"))
    pairs = readers.join(ends, "needed").select("user_id", "base", F.explode(unseen).alias("position"))
    scored = pairs.join(broadcast_if_small(items.select("position", "movie_id", "effect")), "position").select(
        "user_id", "movie_id", (F.col("base") + F.col("effect")).alias("score")
    )
    order = Window.partitionBy("user_id").orderBy(F.round("score", SCORE_DECIMALS).desc(), "movie_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "movie_id", "rank", "score")
