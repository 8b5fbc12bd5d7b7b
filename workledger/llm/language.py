"""Language of documents by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes, each
keeps its largest response in a window, and a softmax layer turns these into
language probabilities. A text's score is the mean over all of its windows.
Training runs in numpy on a bounded number of windows; prediction runs in
batches inside Spark tasks and reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.labelled import fold

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Documents of each language and windows of each document used for training, about and at most.
DOCS_PER_LANGUAGE, WINDOWS_PER_DOC = 400, 3
STEPS, BATCH = 600, 128
UNDETERMINED = "und"


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte windows of all texts in lower case, padded with zero bytes, and the text each belongs to."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    counts = np.array([-(-len(b) // WINDOW_BYTES) for b in raw], np.int64)
    padded = b"".join(b.ljust(n * WINDOW_BYTES, b"\0") for b, n in zip(raw, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(raw)), counts)


@dataclass(frozen=True)
class ByteNetwork:
    """One table of byte weights for each filter position, and the softmax layer."""

    languages: tuple[str, ...]
    tables: tuple[np.ndarray, ...]  # by width: (width, 256, FILTERS)
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Responses of the filters of each width at every position of every window."""
        span, found = windows.shape[1], []
        for width, table in zip(WIDTHS, self.tables):
            total = np.take(table[0], windows[:, : span - width + 1], axis=0)
            for k in range(1, width):
                total += np.take(table[k], windows[:, k : span - width + 1 + k], axis=0)
            found.append(total)
        return found

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), 256):  # keeps the responses in the processor's cache
            pooled = np.concatenate([_largest(r) for r in self.responses(windows[at : at + 256])], axis=1)
            out[at : at + 256] = _softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
        return out


def _largest(responses: np.ndarray) -> np.ndarray:
    """Largest response over all positions, by halves: much faster than ``max`` over a middle axis."""
    while (n := responses.shape[1]) > 1:
        # With an odd number, the middle position is in both halves.
        responses = np.maximum(responses[:, : n - n // 2], responses[:, n // 2 :])
    return responses[:, 0]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_network(windows: np.ndarray, target: np.ndarray, languages: tuple[str, ...], seed: int = 3) -> ByteNetwork:
    """Fit by Adam; the gradient of the pooling goes to the strongest position alone."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)]
    weights += [np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(windows), BATCH)
        batch = windows[rows]
        net = ByteNetwork(languages, tuple(weights[:-2]), weights[-2], weights[-1])
        found = net.responses(batch)
        peaks = [r.argmax(1) for r in found]
        pooled = np.concatenate([r.max(1) for r in found], axis=1)
        active = np.maximum(pooled, 0)
        error = _softmax(active @ net.dense + net.bias)
        error[np.arange(BATCH), target[rows]] -= 1
        error /= BATCH
        back = (error @ net.dense.T) * (pooled > 0)
        grads = []
        for i, width in enumerate(WIDTHS):
            grad = np.zeros_like(weights[i])
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(width):
                seen = np.take_along_axis(batch, peaks[i] + k, axis=1)
                np.add.at(grad[k], (seen, np.arange(FILTERS)[None, :]), own)
            grads.append(grad)
        grads += [active.T @ error, error.sum(0)]
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, tuple(weights[:-2]), weights[-2], weights[-1])


def _training_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        windows, owner = windows_of(batch["text"].tolist())
        order = np.random.default_rng(5).permutation(len(windows))  # windows from anywhere in a text
        rank = pd.Series(owner[order]).groupby(owner[order]).cumcount().to_numpy()
        kept = np.sort(order[rank < WINDOWS_PER_DOC])
        langs = batch["lang"].to_numpy()[owner[kept]]
        yield pd.DataFrame({"lang": langs, "window": [w.tobytes() for w in windows[kept]]})


def fit_language(docs: DataFrame, *, docs_per_language: int = DOCS_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on windows of about ``docs_per_language`` documents of each language; None without any.

    Only ``text`` and ``lang`` are learned from. Documents are picked by a hash of their id.
    """
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count()
    share = counts.select("lang", (docs_per_language / F.col("count")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(share), "lang").filter(drawn < F.col("share")).select("text", "lang")
    rows = sample.mapInPandas(_training_windows, "lang string, window binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "window"])
    languages = tuple(sorted(rows["lang"].unique()))
    windows = np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW_BYTES)
    target = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    # Every language weighs the same.
    picks = np.random.default_rng(7).integers(0, 1 << 30, (len(languages), 4 * docs_per_language))
    even = np.concatenate([(own := np.flatnonzero(target == i))[p % len(own)] for i, p in enumerate(picks)])
    return train_network(windows[even], target[even], languages)


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its mean probability ``score`` (replaced if present).

    ``und`` with score 0 where the text is null or has no letter, or nothing was learned.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        lettered = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        if network is None or not lettered:
            return out
        for at in range(0, len(lettered), 500):  # bounds the memory for windows
            part = lettered[at : at + 500]
            windows, owner = windows_of([texts.iloc[i] for i in part])
            chances = network.probabilities(windows)
            mean = np.add.reduceat(chances, np.flatnonzero(np.diff(owner, prepend=-1)), axis=0, dtype=np.float64)
            mean /= np.bincount(owner)[:, None]
            out.iloc[part, 0] = np.array(network.languages, object)[mean.argmax(1)]
            out.iloc[part, 1] = np.minimum(mean.max(1), 1.0)
        return out

    found = "__language"
    scored = docs.withColumn(found, predict(F.col("text")))
    return scored.withColumn("lang_pred", F.col(found)["lang_pred"]).withColumn("score", F.col(found)["score"]).drop(found)


def predict_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = fit_language(docs.filter(fold("doc_id", 3) != 1))
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
