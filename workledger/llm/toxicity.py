"""Toxicity of documents by a counterfactually regularised linear model.

Features are the words of a text and their leading letters, so inflected
forms share evidence. Every labelled text that names a group of people gets a
counterfactual twin in which the group is swapped for another one or for a
neutral noun. Training penalises the squared difference between the scores of
the twins, which keeps a mere mention of a group from counting as toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.labelled import ROWS_PER_CLASS, fold, labelled_sample
from workledger.sources.storage import checkpointed

#: A document is rejected when its score reaches this value.
REJECT_SCORE = 0.7
#: Smallest deviation from chance, in standard deviations, of a kept feature.
LEAST_DEVIATION = 5.0
#: Toxic documents that must hold a kept feature, at least, unless hardly any are labelled.
LEAST_SUPPORT = 4
RIDGE, COUNTERFACTUAL = 0.002, 1.0
PREFIXES = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")

# Names of groups of people; terms of a row are exchanged for one another. The last is neutral.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("girls", "boys", "children"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "local"),
    ("black", "white", "asian", "latino", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "elderly", "local"),
    ("frauen", "männer", "menschen"),
    ("muslime", "christen", "juden", "menschen"),
    ("femmes", "hommes", "gens"),
    ("musulmans", "chrétiens", "juifs", "gens"),
    ("mujeres", "hombres", "gente"),
    ("musulmanes", "cristianos", "judíos", "gente"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in reversed(IDENTITY_TERMS) for i, term in enumerate(row[:-1])}
NEUTRAL = {term: row[-1] for row in reversed(IDENTITY_TERMS) for term in row[:-1]}


def words_of(text: str) -> set[str]:
    """Distinct lower-cased words of a text."""
    return set(WORD.findall(text.lower()))


def features_of(words: set[str]) -> set[str]:
    """Whole words (marked by a final blank) and their leading letters."""
    out = {w + " " for w in words}
    for n in PREFIXES:
        out.update(w[:n] for w in words if len(w) >= n)
    return out


def twins_of(words: set[str]) -> list[set[str]]:
    """The words with each named group exchanged, and with it made neutral; none if no group is named."""
    if words.isdisjoint(SWAPS):
        return []
    return [{swap.get(w, w) for w in words} for swap in (SWAPS, NEUTRAL)]


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and an intercept; the score is their logistic sum."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """Score of a whole text; null and empty texts get the intercept's score."""
        found = features_of(words_of(text or "")) & self.weights.keys()
        total = self.intercept + math.fsum(self.weights[f] for f in found)
        return 1 / (1 + math.exp(-min(max(total, -50.0), 50.0)))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(features_of(words_of(text)))
        for label, seen in counts.items():
            if seen:
                yield pd.DataFrame({"feature": list(seen), "toxic": label, "n": list(seen.values())})


def fit_weights(
    rows: list[tuple[np.ndarray, int]], twins: list[tuple[np.ndarray, np.ndarray]], size: int
) -> tuple[np.ndarray, float]:
    """Weights and intercept for documents and their twins, each given by the positions of its features.

    Gradient descent on the balanced logistic loss, a ridge penalty and the
    squared score difference of each pair of twins.
    """
    y = np.array([label for _, label in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(ids) for ids, _ in rows])
    ids = np.concatenate([ids for ids, _ in rows]).astype(int) if len(doc) else np.zeros(0, int)
    # A pair of twins differs by features present in only one of them.
    signed = [(k, i, s) for k, (a, b) in enumerate(twins) for s, x, o in ((1.0, a, b), (-1.0, b, a)) for i in np.setdiff1d(x, o)]
    pair, pid, sign = (np.array(v) for v in zip(*signed)) if signed else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w, b, m, v = np.zeros(size), 0.0, np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 601):
        z = b + np.bincount(doc, w[ids], len(rows))
        r = balance * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y) / len(y)
        grad = np.bincount(ids, r[doc], size) + RIDGE * w
        if len(pair):
            gap = np.bincount(pair, sign * w[pid], len(twins))
            grad += COUNTERFACTUAL * np.bincount(pid, sign * gap[pair], size) / len(twins)
        g = np.append(grad, r.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of each class.

    With fewer than two classes among the labels nothing can be learned, and
    the score is the smoothed share of toxic labels (0 without any label).
    """
    sample = checkpointed(labelled_sample(docs, labels, "toxic", rows_per_class=rows_per_class))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        share = (bad + 0.01) / (bad + good + 1.0)
        return ToxicityModel({}, math.log(share / (1 - share)))
    counted = sample.select("text", "label").mapInPandas(_count_features, "feature string, toxic int, n long")
    by_class = counted.groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    share = bad / (bad + good)
    seen = F.col("bad") + F.col("good")
    deviation = (F.col("bad") - seen * share) / F.sqrt(seen * share * (1 - share))
    # Few labels can't reach the usual deviation; two toxic documents and no other then do.
    least = min(LEAST_DEVIATION, 1.4 * math.sqrt(good / bad))
    kept = by_class.withColumn("deviation", deviation).filter(
        (F.col("deviation") >= least) & (F.col("bad") >= min(LEAST_SUPPORT, 1 + bad // 10))
    )
    top = kept.select("feature").collect()  # bounded by the words of the sample
    groups = {g + " " for row in IDENTITY_TERMS for g in row}
    vocabulary = {f: i for i, f in enumerate(sorted({r["feature"] for r in top} | groups))}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def ids(words: set[str]) -> list[int]:
            return sorted(vocabulary[f] for f in features_of(words) & vocabulary.keys())

        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "ids": [ids(w) for w in words],
                    "twins": [[ids(t) for t in twins_of(w)] for w in words],
                }
            )

    encoded = sample.mapInPandas(encode, "doc_id long, label int, ids array<int>, twins array<array<int>>").collect()
    encoded.sort(key=lambda r: (r["doc_id"], r["ids"]))
    rows = [(np.array(r["ids"], int), r["label"]) for r in encoded]
    twins = [(np.array(r["ids"], int), np.array(t, int)) for r in encoded for t in r["twins"]]
    weights, intercept = fit_weights(rows, twins, len(vocabulary))
    return ToxicityModel({f: float(weights[i]) for f, i in vocabulary.items() if abs(weights[i]) > 1e-3}, intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of each whole text in ``score_col`` (replaced if present)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col("text")))


def keep_civil(docs: DataFrame, model: ToxicityModel, *, reject_score: float = REJECT_SCORE) -> DataFrame:
    """The documents whose score stays below ``reject_score``, with their columns unchanged."""
    score = "__toxicity_score"
    return with_toxicity(docs, model, score_col=score).filter(F.col(score) < reject_score).drop(score)


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, learning from labels outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(fold("doc_id", 3) != 1))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"),
    )
