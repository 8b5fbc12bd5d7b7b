"""Hard negatives: rows of another label that score a little below a positive.

Scores are inner products. One more coordinate brings all rows to the same
length, so that a higher score is a smaller distance and a range of scores is
a ring around the anchor. A tree with several split points per node sends each
row to the nearest of them. Every split point knows how near and how far the
rows below each of its siblings lie. If these ranges rule out the anchor's
ring, nothing below that sibling can matter and the anchor isn't sent there.
Leaves are searched in full, so no negative is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.vectors import matrix
from workledger.sources.storage import checkpointed

POSITIVES = NEGATIVES = 5
#: A negative's score is at least this percentage of its positive's.
LEAST_PERCENT = 80
SPLIT_POINTS = 8
#: Vectors from which the split points are taken, at most.
SAMPLE_VECTORS = 20_000
#: Rows of a leaf: by the number of tasks, within these bounds.
LEAST_LEAF, MOST_LEAF = 2_000, 50_000
QUERIES_AT_ONCE = 256


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to the rows below split point j."""

    points: np.ndarray
    below: list[int]
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        shape = (len(self.points), len(self.points))
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)


class Tree:
    """Split points fitted on a sample. A child is the number of a node or, below zero, that of a leaf."""

    def __init__(self, sample: np.ndarray, leaves: int, longest: float):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.longest = longest
        self.root = self._grow(self.levelled(sample), leaves)

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the coordinate that gives all of them the same length."""
        missing = np.maximum(self.longest**2 - (vectors**2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        chosen = points[:1]
        while len(chosen) < min(SPLIT_POINTS, leaves):  # the point farthest from those chosen so far
            apart = distances(points, chosen).min(1)
            if apart.max() <= 1e-6 * self.longest:
                break
            chosen = np.vstack([chosen, points[apart.argmax()]])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node, number = Node(chosen, []), len(self.nodes)
        self.nodes.append(node)
        side = distances(points, chosen).argmin(1)
        for j in range(len(chosen)):
            own = points[side == j]
            node.below.append(self._grow(own, max(1, round(leaves * len(own) / len(points)))))
        return number

    def descend(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(child, rows, distances)`` for each split point on the way of the levelled ``points`` to their leaves."""
        open_nodes = [(self.root, np.arange(len(points)))]
        while open_nodes:
            at, rows = open_nodes.pop()
            if at < 0:
                yield at, rows, np.zeros((len(rows), 0))
                continue
            apart = distances(points[rows], self.nodes[at].points)
            side = apart.argmin(1)
            for j, child in enumerate(self.nodes[at].below):
                if (side == j).any():
                    yield at * SPLIT_POINTS + j, rows[side == j], apart[side == j]
                    open_nodes.append((child, rows[side == j]))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(vectors), np.int64)
        for child, rows, apart in self.descend(self.levelled(vectors)):
            if not apart.shape[1]:
                leaf[rows] = -child - 1
        return leaf

    def reach(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(leaf, rows)``: the queries whose scores from ``low`` to ``high`` the leaf may hold, in any of their columns."""
        points = np.column_stack([vectors, np.zeros(len(vectors))])
        lengths = (vectors**2).sum(1)[:, None] + self.longest**2
        slack = 1e-6 * np.sqrt(lengths)
        near = np.sqrt(np.maximum(lengths - 2 * high, 0)) - slack
        far = np.sqrt(np.maximum(lengths - 2 * low, 0)) + slack
        open_nodes = [(self.root, np.arange(len(points)))]
        while open_nodes:
            at, rows = open_nodes.pop()
            if at < 0:
                yield -at - 1, rows
                continue
            node = self.nodes[at]
            apart = distances(points[rows], node.points)
            for j, child in enumerate(node.below):
                least = np.maximum(node.low[:, j] - apart, apart - node.high[:, j]).max(1)
                most = (apart + node.high[:, j]).min(1)
                hit = ((near[rows] <= most[:, None]) & (far[rows] >= least[:, None])).any(1)
                if hit.any():
                    open_nodes.append((child, rows[hit]))


def fit_tree(rows: DataFrame) -> Tree | None:
    """A tree for ``rows`` (``vec_id``, ``vector``) with the ranges of all of them; None without rows.

    What reaches the driver is the sample and one row for each pair of split points of a node.
    """
    longest = F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    total, longest = rows.agg(F.count("*"), longest).first()
    if not total:
        return None
    tasks = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = -(-total // min(MOST_LEAF, max(LEAST_LEAF, total // tasks)))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toPandas()
    tree = Tree(matrix(sample["vector"]), min(leaves, len(sample)), longest)

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (child, i, apart[:, i].min(), apart[:, i].max())
                for child, _, apart in tree.descend(tree.levelled(matrix(batch["vector"])))
                for i in range(apart.shape[1])
            ]
            yield pd.DataFrame(found, columns=["child", "point", "low", "high"])

    ranges = rows.select("vector").mapInPandas(seen, "child long, point long, low double, high double")
    for child, point, low, high in ranges.groupBy("child", "point").agg(F.min("low"), F.max("high")).collect():
        node = tree.nodes[child // SPLIT_POINTS]
        node.low[point, child % SPLIT_POINTS], node.high[point, child % SPLIT_POINTS] = low, high
    return tree


QUERY = "vec_id long, label long, vector array<double>, low array<double>, high array<double>, leaf long"


def best_in_ranges(index: DataFrame, queries: DataFrame, tree: Tree | None, *, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores of each query in each of its ranges: ``query_id``, ``place``, ``vec_id``, ``score``.

    ``index`` has ``vec_id``, ``label``, ``vector`` and ``leaf``; ``queries``
    also have ``low`` and ``high``, in hundredths of a score. ``place`` is the
    range's position there. Queries go only to leaves that can hold such
    scores, or without a tree to their own ``leaf``. A leaf with very many
    rows, such as copies, is split by a hash.
    """
    largest = index.groupBy("leaf").agg(F.ceil(F.count("*") / MOST_LEAF).alias("blocks"))
    blocks = F.broadcast(checkpointed(largest))  # one row for each leaf of the tree

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = matrix(batch["low"]) / 100, matrix(batch["high"]) / 100
            for leaf, rows in tree.reach(matrix(batch["vector"]), low, high):
                yield batch.iloc[rows].assign(leaf=leaf)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids = [], None
        for batch in batches:
            asks = batch["low"].notna().to_numpy()
            held.append(batch[~asks])
            if not asks.any():
                continue
            if ids is None:  # all rows of the block have come, as they are sorted before the queries
                own = pd.concat(held).sort_values("vec_id")
                if own.empty:
                    return
                ids, labels, vectors = own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"])
            for at in range(0, asks.sum(), QUERIES_AT_ONCE):
                asked = batch[asks].iloc[at : at + QUERIES_AT_ONCE]
                scores = matrix(asked["vector"]) @ vectors.T
                agree = asked["label"].to_numpy()[:, None] == labels
                scores[(agree != same_label) | (asked["vec_id"].to_numpy()[:, None] == ids)] = -np.inf
                low, high = matrix(asked["low"]), matrix(asked["high"])
                for place in range(low.shape[1]):
                    inside = (100 * scores >= low[:, [place]]) & (100 * scores <= high[:, [place]])
                    open_scores = np.where(inside, scores, -np.inf)
                    bound = np.full((len(asked), 1), -np.inf)
                    if len(ids) > k:
                        bound = np.partition(open_scores, -k, axis=1)[:, [-k]]
                    query, row = np.nonzero((open_scores >= bound) & np.isfinite(open_scores))
                    order = np.lexsort((row, -open_scores[query, row], query))  # a smaller row is a smaller id
                    query, row = query[order], row[order]
                    first = np.arange(len(query)) - np.searchsorted(query, query) < k
                    query, row = query[first], row[first]
                    yield pd.DataFrame(
                        {"query_id": asked["vec_id"].to_numpy()[query], "place": place, "vec_id": ids[row], "score": scores[query, row]}
                    )

    sent = (queries.mapInPandas(spread, QUERY) if tree else queries).join(blocks, "leaf")
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    none = F.lit(None).cast("array<double>")
    own = index.withColumns({"low": none, "high": none}).join(blocks, "leaf")
    own = own.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    dealt = own.unionByName(sent).drop("blocks").repartition("leaf", "block")
    found = dealt.sortWithinPartitions("leaf", "block", F.col("low").isNotNull()).groupBy("leaf", "block")
    found = found.applyInPandas(search, "query_id long, place int, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def usable_rows(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can take part, one for each id.

    Left out are null ids and labels, vectors that are null, empty or hold a
    null or non-finite component, and those of another length than most. Of
    rows that repeat an id the one with the largest label and vector counts.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.filter(whole & (F.size("vector") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (common["n"] if common else 0))
    return rows.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """The highest-scoring negatives of each anchor and positive, from ``vec_id``, ``label`` and ``vector``.

    An anchor's positives are the rows of its label with the highest scores.
    A negative has another label and scores at most as high as the positive
    and at least ``least_percent`` of it, so a positive with a score below
    zero has none. Ties go to the smaller id. Scores of whole numbers are
    exact. ``rank`` counts from 1 for each anchor and positive.
    """
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    usable = checkpointed(usable_rows(rows))
    tree = fit_tree(usable)
    if tree is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.leaf_of(matrix(batch["vector"])))

    index = checkpointed(usable.mapInPandas(assign, "vec_id long, label long, vector array<double>, leaf long"))
    anchors = index.filter(F.coalesce(is_anchor, F.lit(False)))
    any_score = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    # An anchor's own leaf shows how high the last positive must score at least, which rules out other leaves.
    near = best_in_ranges(index, any_score, None, k=positives, same_label=True)
    near = near.filter(F.col("rank") == positives).select(F.col("query_id").alias("vec_id"), (F.col("score") * 100).alias("least"))
    asked = any_score.join(near, "vec_id", "left").withColumn("low", F.array(F.coalesce("least", F.col("low")[0]))).drop("least")
    found = checkpointed(best_in_ranges(index, asked, tree, k=positives, same_label=True))
    # One range for each positive, best first; anchors with fewer repeat the last.
    ranges = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best"))
    own = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.col("best")[F.least(i, F.size("best")) - 1]["score"])
    ranges = ranges.select(
        F.col("query_id").alias("vec_id"),
        F.transform(own, lambda s: s * least_percent).alias("low"),
        F.transform(own, lambda s: s * 100).alias("high"),
    )
    mined = best_in_ranges(index, anchors.join(ranges, "vec_id"), tree, k=negatives, same_label=False)
    pairs = found.select(
        F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place"),
    )
    mined = mined.select(
        F.col("query_id").alias("anchor_id"), "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return pairs.join(mined, ["anchor_id", "place"]).select(*names)


def hard_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256, with a seventh of the labels moved on by one."""

    def steps(x: Column) -> Column:  # numbers that are not finite stay so
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")).otherwise(x.cast("double"))

    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", steps).alias("vector"),
    )
    found = hard_negatives(rows, F.col("vec_id") % 100 == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
