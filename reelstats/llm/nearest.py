"""Exact top-k inner products: vectors bucketed by length, pruned by local cosine thresholds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats import session

TOP_K = 5
SCALE = 256
#: Vectors and queries that meet in one comparison task.
CELL_VECTORS, CELL_QUERIES = 8192, 1024
#: Above this local threshold, few coordinates decide whether a vector can be close enough.
COORDINATE_COSINE = 0.5
#: Largest query coordinates that coordinate pruning looks at.
FOCUS = 8


def _usable(vector: str) -> Column:
    """Whether a vector is not null and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    width = max(map(len, vectors))
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are exact while every partial sum stays below 2^53."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _cell(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best ``k`` vectors of a bucket for each query that the bucket may improve."""
    found = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("vec_id")
        ids, lengths, matrix = vectors["vec_id"].to_numpy(), vectors["size"].to_numpy(), _matrix(vectors["values"])
        for query, vector, size, floor in queries[["query_id", "v", "length", "floor"]].itertuples(index=False):
            q = np.zeros((1, max(matrix.shape[1], len(vector))))
            q[0, : len(vector)] = vector
            near = ids != query
            if floor is not None and not np.isnan(floor):
                near &= lengths * size * (1 + 1e-9) >= floor
                cosine = floor / max(size * lengths.max(), 1e-300)
                if cosine >= COORDINATE_COSINE and matrix.shape[1] > FOCUS:
                    # What the focused coordinates give, plus the most that the others can add.
                    focus = np.argsort(-np.abs(q[0, : matrix.shape[1]]))[:FOCUS]
                    part = matrix[:, focus]
                    rest = np.sqrt(np.maximum(lengths**2 - (part**2).sum(axis=1), 0))
                    rest_q = np.sqrt(max(size**2 - (q[0, focus] ** 2).sum(), 0))
                    near &= (part @ q[0, focus] + rest * rest_q) * (1 + 1e-9) + 1e-6 >= floor
            at = np.flatnonzero(near)
            if len(at) == 0:
                continue
            scores = _dots(q, matrix[at])[0]
            if len(at) > k:
                least = np.partition(scores, len(at) - k)[len(at) - k]
                above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
                chosen = np.concatenate((above, level[: k - len(above)]))
                at, scores = at[chosen], scores[chosen]
            found.extend((query, int(ids[i]), int(s)) for i, s in zip(at, scores))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def _compare(queries: DataFrame, vectors: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Top ``k`` of every query within every bucket whose lengths can reach the query's floor."""
    session.ship_package(queries.sparkSession)
    blocks = queries.agg(F.max("part")).first()[0]
    cells = queries.crossJoin(F.broadcast(sizes)).where(
        F.col("floor").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("floor"))
    )
    spread = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(int(blocks or 0)))))
    return (
        cells.groupBy("bucket", "part")
        .cogroup(spread.groupBy("bucket", "part"))
        .applyInPandas(lambda a, b: _cell(a, b, k), "query_id long, vec_id long, score long")
    )


def top_products(vectors: DataFrame, queries: Column, k: int = TOP_K) -> DataFrame:
    """Find each query's ``k`` largest inner products over all other vectors, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows are queries.
    Components become ``floor(256 * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer than ``k`` other
    vectors gets them all. Null vectors and those with a null or non-finite component take no
    part; missing components of shorter vectors count as 0.

    Vectors are bucketed by length. The longest bucket gives each query a first floor; other
    buckets are visited only where the lengths can reach it, and within them a vector is
    multiplied out only if its length, or its largest coordinates, can.
    """
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    whole = vectors.where(_usable("embedding")).select("vec_id", v.alias("v"), queries.alias("is_query"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    whole = session.materialize(whole.withColumn("length", length), "vectors")
    n, longest = whole.agg(F.count("*"), F.max("length")).first()
    bins = max(1, -(-n // CELL_VECTORS))
    bounds = sorted(set(whole.approxQuantile("length", [i / bins for i in range(1, bins)], 0.2 / bins))) if bins > 1 else []
    level = sum(((F.col("length") > b).cast("int") for b in bounds), F.lit(0))
    counts = F.broadcast(whole.groupBy(level.alias("level")).agg(F.count("*").alias("level_rows")))
    own = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("level_rows") / CELL_VECTORS))
    bucketed = whole.withColumn("level", level).join(counts, "level").withColumn("bucket", F.struct("level", own.alias("slice")))
    bucketed = session.materialize(bucketed.select("vec_id", "v", "length", "is_query", "bucket"), "buckets")
    sizes = session.materialize(bucketed.groupBy("bucket").agg(F.max("length").alias("longest")), "lengths")
    n_queries = bucketed.where("is_query").count()
    asked = bucketed.where("is_query").select(
        F.col("vec_id").alias("query_id"), "v", "length",
        F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n_queries // CELL_QUERIES)))).cast("int").alias("part"),
    )
    # Queries and vectors meet in a cogroup, which wants columns of separate origin.
    candidates = bucketed.select("vec_id", F.col("v").alias("values"), F.col("length").alias("size"), "bucket")
    first = sizes.orderBy(F.desc("longest"), "bucket").limit(1)
    opening = session.materialize(_compare(asked.withColumn("floor", F.lit(None).cast("double")), candidates.join(F.broadcast(first.select("bucket")), "bucket"), first, k), "opening")
    floors = opening.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= k)
    rest = sizes.join(F.broadcast(first.select("bucket")), "bucket", "left_anti")
    others = _compare(asked.join(floors.drop("n"), "query_id", "left"), candidates, rest, k)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        opening.union(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest products of every fiftieth vector of the ``embeddings`` table."""
    return top_products(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
