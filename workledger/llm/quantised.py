"""Near-duplicate vectors by product quantisation.

A coarse codebook sorts vectors into inverted lists, and the residual of each
vector is coded by one codeword per subspace. A vector is compared with every
list whose border comes near enough for a partner to lie behind it. Table
lookups give its distance to the coded vectors there. The length of what the
code leaves out is stored with each code, so by the triangle inequality no
partner is discarded on its coded distance. Survivors are ranked by their exact cosine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.components import connected_components
from workledger.llm.vectors import matrix, usable_vectors
from workledger.sources.storage import checkpointed

LEAST_COSINE = 0.95
#: Vectors on which the codebooks are fitted, at most.
TRAINING_VECTORS = 20_000
VECTORS_PER_LIST, MOST_LISTS = 200, 4_096
SUBSPACES, CODEWORDS = 8, 64
#: Vectors of a list, and vectors compared with them, that meet in one group.
INDEX_BLOCK, QUERY_BLOCK = 2_000, 10_000


def cluster(points: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres of ``k`` clusters at most, by Lloyd's iterations."""
    k = min(k, len(points))
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        home = nearest(points, centres)
        counts = np.bincount(home, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * points @ centres.T - (centres**2).sum(1)).argmax(1)


@dataclass(frozen=True)
class Codebook:
    """Coarse centres, residual codewords by subspace, and how far from a border partners are sought."""

    centres: np.ndarray
    codewords: list[np.ndarray]
    margin: float

    def border_distances(self, points: np.ndarray, homes: np.ndarray) -> np.ndarray:
        """Distance of each point from the border between its own list and every other list."""
        squares = (self.centres**2).sum(1)
        far = squares - 2 * points @ self.centres.T
        between = squares[homes][:, None] + squares - 2 * self.centres[homes] @ self.centres.T
        out = (far - far[np.arange(len(points)), homes][:, None]) / (2 * np.sqrt(np.maximum(between, 1e-18)))
        out[np.arange(len(points)), homes] = 0
        return out

    def subspaces(self, points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(points, len(self.codewords), axis=1)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the length of what they leave out."""
        parts = self.subspaces(residuals)
        codes = np.stack([nearest(p, w) for p, w in zip(parts, self.codewords)], axis=1).astype(np.uint8)
        left = sum(((p - w[codes[:, m]]) ** 2).sum(1) for m, (p, w) in enumerate(zip(parts, self.codewords)))
        return codes, np.sqrt(left)

    def coded_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from query residuals to coded residuals, by table lookups."""
        total = np.zeros((len(codes), len(residuals)), np.float32)
        for m, (part, words) in enumerate(zip(self.subspaces(residuals), self.codewords)):
            table = ((words[:, None] - part[None]) ** 2).sum(2).astype(np.float32)
            total += table[codes[:, m]]
        return np.sqrt(total).T


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps squares of extreme values finite
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_codebook(vectors: DataFrame, least_cosine: float) -> Codebook | None:
    """Fit on at most ``TRAINING_VECTORS`` vectors, picked by a hash of their id."""
    total = vectors.count()
    if not total:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toPandas()
    points = unit(matrix(sample["embedding"]))
    centres = cluster(points, min(MOST_LISTS, max(1, total // VECTORS_PER_LIST)))
    residuals = points - centres[nearest(points, centres)]
    parts = np.array_split(residuals, min(SUBSPACES, points.shape[1]), axis=1)
    reach = math.sqrt(2 - 2 * least_cosine)
    # Of two partners on either side of a border, one is within half their distance of it and finds the other.
    return Codebook(centres, [cluster(p, CODEWORDS) for p in parts], reach / 2 + 1e-9)


def _groups(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links and the smallest node each is connected to."""
    nodes, at = np.unique(np.concatenate([low, high]), return_inverse=True)
    a, b = at[: len(low)], at[len(low) :]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def vector_links(vectors: DataFrame, codebook: Codebook, *, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Partial sums of links for distinct ``vectors`` (``vec_id``, ``embedding``, ``copies``).

    Rows hold ``vec_id``, ``linked`` (copies of partners found in one group)
    and ``neighbour`` (a vector of the same component, or null). Links within
    a group become a spanning set, so close vectors don't emit all their pairs.
    """
    reach = math.sqrt(2 - 2 * least_cosine)

    def assign(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                points = unit(matrix(part["embedding"]))
                homes = nearest(points, codebook.centres)
                near = codebook.border_distances(points, homes) <= codebook.margin
                yield part.assign(home=homes.astype("int32"), probes=[np.flatnonzero(n).astype("int32") for n in near])

    shape = "vec_id long, embedding array<double>, copies long, home int, probes array<int>"
    assigned = checkpointed(vectors.select("vec_id", "embedding", "copies").mapInPandas(assign, shape))
    # At most one row per list: how many blocks its vectors and the vectors that probe it make.
    held = assigned.groupBy(F.col("home").alias("list")).agg(F.ceil(F.count("*") / INDEX_BLOCK).alias("blocks"))
    asked = assigned.select(F.explode("probes").alias("list")).groupBy("list")
    sizes = checkpointed(held.join(asked.agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("chunks")), "list"))
    drawn = F.xxhash64("vec_id")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    rows = ["vec_id", "embedding", "copies", "home", "list"]
    index = assigned.withColumn("list", F.col("home")).join(F.broadcast(sizes), "list")
    index = index.select(*rows, F.pmod(drawn, F.col("blocks")).alias("block"), every("chunks").alias("chunk"), F.lit(False).alias("asks"))
    query = assigned.withColumn("list", F.explode("probes")).join(F.broadcast(sizes), "list")
    query = query.select(*rows, every("blocks").alias("block"), F.pmod(drawn, F.col("chunks")).alias("chunk"), F.lit(True).alias("asks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own, asking = group[~group["asks"]], group[group["asks"]]
        empty = pd.DataFrame({"vec_id": [], "linked": [], "neighbour": []}).astype("int64")
        if own.empty or asking.empty:
            return empty
        centre = codebook.centres[own["list"].iloc[0]]
        points = unit(matrix(own["embedding"]))
        codes, left = codebook.encode(points - centre)
        ids, copies = own["vec_id"].to_numpy(), own["copies"].to_numpy()
        out = []
        for at in range(0, len(asking), 1_000):
            part = asking.iloc[at : at + 1_000]
            queries = unit(matrix(part["embedding"]))
            q, i = np.nonzero(codebook.coded_distances(queries - centre, codes) <= reach + left + 1e-4)
            exact = np.einsum("ij,ij->i", queries[q], points[i]) if len(q) else np.zeros(0)
            asker = part["vec_id"].to_numpy()[q]
            found = (exact >= least_cosine) & (asker != ids[i])
            q, i, asker = q[found], i[found], asker[found]
            if not len(q):
                continue
            # The partner finds this link as well, unless the asker's list is out of its reach.
            partners, at_row = np.unique(i, return_inverse=True)
            back = codebook.border_distances(points[partners], np.full(len(partners), own["list"].iloc[0]))
            alone = back[at_row, part["home"].to_numpy()[q]] > codebook.margin
            who = np.concatenate([asker, ids[i][alone]])
            count = np.concatenate([copies[i], part["copies"].to_numpy()[q][alone]])
            sums = pd.Series(count).groupby(who).sum()
            nodes, least = _groups(asker, ids[i])
            out.append(pd.DataFrame({"vec_id": nodes, "linked": sums.reindex(nodes, fill_value=0).to_numpy(), "neighbour": least}))
        return pd.concat(out) if out else empty

    grouped = index.unionByName(query).groupBy("list", "block", "chunk")
    return grouped.applyInPandas(compare, "vec_id long, linked long, neighbour long")


def near_duplicate_vectors(rows: DataFrame, *, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Equal vectors are compared once and count as often as they occur. Vectors
    that can't be compared have no links and are their own component.
    """
    usable = usable_vectors(rows).filter("vec_id IS NOT NULL")
    usable = checkpointed(usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))
    merged = usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    # A repeated id with different vectors stands for the first of them.
    distinct = checkpointed(merged.select(F.col("first").alias("vec_id"), "embedding", "copies"))
    codebook = fit_codebook(distinct, least_cosine)
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if codebook is None:
        return alone.withColumn("kept", F.lit(True))
    found = checkpointed(vector_links(distinct, codebook, least_cosine=least_cosine))
    links = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select("vec_id", "neighbour")).withColumnRenamed("node", "vec_id")
    named = distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "embedding",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = usable.join(named, "embedding").select("vec_id", "n_links", "component_id")
    rest = alone.join(usable.select("vec_id").distinct(), "vec_id", "left_anti")
    return linked.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
