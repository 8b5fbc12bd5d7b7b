"""Approximate nearest neighbours by a small tree over stable projections.

Vectors are projected to a few dimensions by Gaussian directions, and a
kd-tree holds the projections. For a query, leaves are visited in the order
of their projected distance and their vectors are verified exactly. The ratio
of squared projected to true distance follows a chi-square distribution, so
the search stops once a vector closer than the current k-th neighbour would
have shown up already with the wanted probability.

Largest inner products become smallest distances by one more coordinate, which
brings all indexed vectors to the same length. Every vector is indexed, in
blocks; queries meet each block in chunks, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.vectors import matrix, usable_vectors
from workledger.sources.storage import checkpointed

NEIGHBOURS = 20
PROJECTIONS = 8
LEAF_VECTORS = 512
#: Chance that a true neighbour has been seen when the search stops.
CONFIDENCE = 0.98
INDEX_BLOCK, QUERY_CHUNK = 25_000, 2_000


def chi_square(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def leaves_of(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side."""
    if len(rows) <= LEAF_VECTORS:
        return [rows]
    side = np.ptp(points[rows], axis=0).argmax()
    order = rows[np.argsort(points[rows, side], kind="stable")]
    half = len(order) // 2
    return leaves_of(points, order[:half]) + leaves_of(points, order[half:])


def search(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best found for each query; missing ones have a score of -inf."""
    by_id = np.argsort(ids)  # a smaller row is then a smaller id, which settles ties
    ids, vectors = ids[by_id], vectors[by_id]
    directions = np.random.default_rng(13).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    level = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    points = np.column_stack([vectors, level]) @ directions
    asked = queries @ directions[:-1]
    leaves = leaves_of(points, np.arange(len(points)))
    low = np.array([points[rows].min(0) for rows in leaves])
    high = np.array([points[rows].max(0) for rows in leaves])
    apart = np.stack([(np.maximum(np.maximum(a - asked, asked - b), 0) ** 2).sum(1) for a, b in zip(low, high)], axis=1)
    order = np.argsort(apart, axis=1, kind="stable")
    lengths = (queries**2).sum(1)
    digits = 12 - math.ceil(math.log10(np.clip(longest * np.sqrt(lengths.max()), 1e-100, 1e100)))
    best = np.full((len(queries), k), -np.inf)
    best_rows = np.zeros((len(queries), k), np.int64)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        nearest = order[active, turn]
        true = np.maximum(lengths[active] + longest**2 - 2 * best[active, -1], 1e-12)
        go_on = chi_square(apart[active, nearest] / true) < CONFIDENCE
        active, nearest = active[go_on], nearest[go_on]
        for leaf in np.unique(nearest):
            who, rows = active[nearest == leaf], leaves[leaf]
            # Products of equal vectors can differ in their last bits here, which must not decide ties.
            scores = np.round(queries[who] @ vectors[rows].T, digits)
            scores[query_ids[who][:, None] == ids[rows][None]] = -np.inf
            bound = best[who, -1]
            if len(rows) > k:
                bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k])
            owner, column = np.nonzero(scores >= bound[:, None])
            better = np.unique(owner)
            who, owner, scores = who[better], np.searchsorted(better, owner), scores[owner, column]
            owner = np.concatenate([np.repeat(np.arange(len(who)), k), owner])
            scores = np.concatenate([best[who].ravel(), scores])
            places = np.concatenate([best_rows[who].ravel(), rows[column]])
            ranked = np.lexsort((places, -scores, owner))
            first = ranked[np.searchsorted(owner[ranked], np.arange(len(who)))[:, None] + np.arange(k)]
            best[who], best_rows[who] = scores[first], places[first]
    for i in range(k):  # full precision, by the same steps for every pair
        best[:, i] = np.where(np.isfinite(best[:, i]), (queries * vectors[best_rows[:, i]]).sum(1), -np.inf)
    return ids[best_rows], best


def nearest_neighbours(rows: DataFrame, is_query: Column, *, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found.

    Queries are the rows that satisfy ``is_query``. Vectors that can't be
    compared take no part, nor do rows without an id. Of rows that repeat an
    id the one with the largest vector counts.
    """
    vectors = usable_vectors(rows).filter("vec_id IS NOT NULL")
    vectors = vectors.groupBy("vec_id").agg(F.max(F.col("embedding").cast("array<double>")).alias("embedding"))
    vectors = checkpointed(vectors.withColumn("asks", F.coalesce(is_query, F.lit(False))))
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    total, asking, longest = vectors.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max(square))).first()
    blocks, chunks = max(1, -(-total // INDEX_BLOCK)), max(1, -(-asking // QUERY_CHUNK))
    drawn = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    # The stated queries meet every block of the index.
    index = vectors.select(
        "vec_id", "embedding", F.lit(False).alias("asks"),
        F.pmod(drawn, F.lit(blocks)).alias("block"), every(chunks).alias("chunk"),
    )
    query = vectors.filter("asks").select(
        "vec_id", "embedding", "asks",
        every(blocks).alias("block"), F.pmod(drawn, F.lit(chunks)).alias("chunk"),
    )

    def best_of(group: pd.DataFrame) -> pd.DataFrame:
        own, asked = group[~group["asks"]], group[group["asks"]]
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        ids = asked["vec_id"].to_numpy()
        found, scores = search(own["vec_id"].to_numpy(), matrix(own["embedding"]), ids, matrix(asked["embedding"]), longest, k)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    found = index.unionByName(query).groupBy("block", "chunk").applyInPandas(best_of, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
