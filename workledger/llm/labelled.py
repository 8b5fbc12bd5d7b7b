"""Bounded samples of labelled documents, for fitting classifiers.

Scoring always covers every row; only fitting uses a sample. The sample is
picked from the narrow label table by a hash of the id, so the same rows are
picked on every run, and its ids are few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents per class used for fitting, at most.
ROWS_PER_CLASS = 4_000


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold number of a document: ``crc32`` of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and its 0/1 ``label`` from the column of that name; an id labelled both ways counts as 1."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, *, rows_per_class: int = ROWS_PER_CLASS
) -> DataFrame:
    """Texts of at most ``rows_per_class`` labelled ids of each class, as ``text`` and ``label``.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label``; rows with
    a null in either are ignored. An id labelled both ways counts as 1.
    """
    known = known_labels(labels, label)
    picked = None
    for value in (0, 1):  # a limit after a sort keeps only that many rows per task
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        picked = part if picked is None else picked.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")
