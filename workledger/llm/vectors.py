"""Shared steps of the vector operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector can be compared.

    Left out are vectors that are null, empty, zero or hold a null or
    non-finite component, and those of another length than most.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.select("vec_id", "embedding").filter(whole & F.exists("embedding", lambda x: x != 0))
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (common["n"] if common else 0))


def matrix(vectors: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """The vectors of a non-empty column as rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(dtype)
