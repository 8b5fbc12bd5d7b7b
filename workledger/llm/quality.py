"""Document quality by a sparse ensemble of rules.

Shallow boosted trees over text statistics propose conjunctive rules (every
path from a root to a node), a logistic model with a lasso penalty keeps the
few that matter, and the kept rules become one Spark column expression. The
statistics and the rules therefore run as ordinary DataFrame expressions
over whole texts; only fitting, on a bounded sample of statistics, happens
on the driver.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.labelled import ROWS_PER_CLASS, fold, known_labels, labelled_sample

#: A document is kept when its score reaches this value.
KEEP_SCORE = 0.3
TREES, DEPTH, BINS, LEARNING_RATE = 24, 3, 32, 0.3
LASSO = 0.002


STATISTICS = (
    "words", "word_length", "shouted", "symbols", "numbers", "stops", "stutter", "distinct_lines", "distinct_words",
)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it.

    A column of an earlier select would not do: a filter that is pushed below
    it repeats the column's expression for each use.
    """
    return F.transform(F.array(value), then)[0]


def text_statistics(text: Column) -> Column:
    """Struct of ``STATISTICS`` of a whole text; a null text counts as empty."""
    t = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(t, F.lit(pattern))

    counts = F.struct(
        count(r"\S+").alias("words"),
        F.length(t).alias("word_length"),
        count(r"\p{Lu}{2,}").alias("shouted"),
        count(r"[^\p{L}\p{N}\s.,;:'\"()?-]").alias("symbols"),
        count(r"\p{N}+").alias("numbers"),
        count(r"[.!?](?=\s|$)").alias("stops"),
        count(r"(?<!\S)(\S+) \1(?!\S)").alias("stutter"),
        _once(F.split(t, "\n"), lambda own: F.size(F.array_distinct(own)) / F.size(own)).alias("distinct_lines"),
        F.size(F.array_distinct(F.split(t, " "))).alias("distinct_words"),
    )
    whole = ("words", "distinct_lines")  # the others are shares of the words

    def shares(own: Column) -> Column:
        words = F.greatest(own["words"], F.lit(1))
        return F.struct(*[(own[n] if n in whole else own[n] / words).cast("double").alias(n) for n in STATISTICS])

    return _once(counts, shares)


#: One condition of a rule: statistic, whether it must exceed the threshold, threshold.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions over text statistics; the score is their logistic sum."""

    rules: tuple[tuple[float, tuple[Condition, ...]], ...]
    intercept: float

    def score(self, stats: Column) -> Column:
        """The model as a column expression over a struct of statistics."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            tests = [stats[s] > F.lit(v) if above else stats[s] <= F.lit(v) for s, above, v in conditions]
            total = total + F.when(functools.reduce(lambda a, b: a & b, tests), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _grow(x: np.ndarray, grad: np.ndarray, hess: np.ndarray, cuts: list[np.ndarray], depth: int, path=()) -> list:
    """Paths of one regression tree with the value of each leaf: ``(path, value or None)``."""
    node = (path, -grad.sum() / (hess.sum() + 1.0))
    if depth == 0 or len(grad) < 10:
        return [node]
    best = (1e-3, None, None)
    base = grad.sum() ** 2 / (hess.sum() + 1.0)
    for j, edges in enumerate(cuts):
        slot = np.searchsorted(edges, x[:, j])
        g = np.cumsum(np.bincount(slot, grad, len(edges) + 1))[:-1]
        h = np.cumsum(np.bincount(slot, hess, len(edges) + 1))[:-1]
        gain = g**2 / (h + 1.0) + (grad.sum() - g) ** 2 / (hess.sum() - h + 1.0) - base
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), j, edges[gain.argmax()])
    _, j, cut = best
    if j is None:
        return [node]
    low = x[:, j] <= cut
    out = [(path, None)]
    for side, above in ((low, False), (~low, True)):
        out += _grow(x[side], grad[side], hess[side], cuts, depth - 1, (*path, (j, above, float(cut))))
    return out


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    held = np.ones(len(x), bool)
    for j, above, cut in path:
        held &= (x[:, j] > cut) == above
    return held


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], weights: np.ndarray | None = None) -> RuleModel:
    """Fit the ensemble; with fewer than two classes the score is a constant.

    No labels give 0.5. One class gives its smoothed share. ``weights`` tell how
    many labelled rows each row stands for, so that scores follow the true
    ratio of the classes (1 each by default).
    """
    weights = np.ones(len(y)) if weights is None else weights
    share = (weights @ y + 1.0) / (weights.sum() + 2.0)
    prior = math.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return RuleModel((), prior)
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    margin, paths = np.zeros(len(y)), {}
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        for path, value in _grow(x, balance * (p - y), balance * p * (1 - p), cuts, DEPTH):
            if path:
                paths.setdefault(frozenset(path), path)
            if value is not None:
                margin += LEARNING_RATE * value * _holds(x, path)
    rules = list(paths.values())
    if not rules:
        return RuleModel((), prior)
    a = np.column_stack([_holds(x, r) for r in rules]).astype(float)
    # Accelerated proximal gradient for the lasso logistic loss.
    part = weights / weights.sum()
    step = 4.0 / np.linalg.norm(np.column_stack([a, np.ones(len(a))]) * np.sqrt(part)[:, None], 2) ** 2
    w, b, wz, bz, t = np.zeros(a.shape[1]), prior, np.zeros(a.shape[1]), prior, 1.0
    for _ in range(1500):
        r = (1 / (1 + np.exp(-(a @ wz + bz))) - y) * part
        moved = wz - step * (a.T @ r)
        w2, b2 = np.sign(moved) * np.maximum(np.abs(moved) - step * LASSO, 0), bz - step * r.sum()
        t2 = (1 + math.sqrt(1 + 4 * t * t)) / 2
        wz, bz = w2 + (t - 1) / t2 * (w2 - w), b2 + (t - 1) / t2 * (b2 - b)
        w, b, t = w2, b2, t2
    kept = [(float(w[i]), tuple((names[j], up, cut) for j, up, cut in rules[i])) for i in np.flatnonzero(w)]
    return RuleModel(tuple(kept), float(b))


def fit_quality(docs: DataFrame, labels: DataFrame, *, rows_per_class: int = ROWS_PER_CLASS) -> RuleModel:
    """Fit on the statistics of at most ``rows_per_class`` labelled documents of each class.

    Each stands for its share of all labels of its class.
    """
    counts = {r["label"]: r["count"] for r in known_labels(labels, "quality").groupBy("label").count().collect()}
    sample = labelled_sample(docs, labels, "quality", rows_per_class=rows_per_class)
    rows = sample.select("doc_id", "label", text_statistics(F.col("text")).alias("s")).select("doc_id", "label", "s.*").toPandas()
    rows = rows.sort_values(list(rows.columns))  # the fit does not depend on the order of arrival
    stands_for = {label: max(1.0, count / rows_per_class) for label, count in counts.items()}
    weights = rows["label"].map(stands_for).to_numpy(float)
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float), list(STATISTICS), weights)


def with_quality(docs: DataFrame, model: RuleModel, *, score_col: str = "score") -> DataFrame:
    """``docs`` with the quality score of each whole text in ``score_col`` (replaced if present).

    Null and empty texts are scored like any other, from their statistics.
    """
    return docs.withColumn(score_col, _once(text_statistics(F.col("text")), model.score))


def keep_quality(docs: DataFrame, model: RuleModel, *, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents whose score reaches ``keep_score``, with their columns unchanged."""
    score = "__quality_score"
    return with_quality(docs, model, score_col=score).filter(F.col(score) >= keep_score).drop(score)


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, learning from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_quality(docs, labels.filter(fold("doc_id", 5) != 0))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
