"""Ranking and run detection that stay parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    k: int,
    *,
    tie_break_cols: Sequence[str] = (),
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, rank being 1 + the number of rows with a larger value.

    Ranking runs in two rounds so that no task holds a whole group: rows are
    first ranked inside ``buckets`` hash slices of each group (keyed on
    ``tie_break_cols``, or the whole row), and only the local top ``k`` with
    ties survive. A row that belongs to the global top ``k`` also belongs to
    its slice's top ``k``, and every row ranked above it survives too, so the
    second ranking over the survivors is exact.
    """
    slice_key = list(tie_break_cols) or df.columns
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in slice_key]), F.lit(buckets)))
    local = Window.partitionBy(*group, "_slice").orderBy(F.col(order_col).desc())
    survivors = sliced.withColumn("_local_rank", F.rank().over(local)).filter(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group).orderBy(F.col(order_col).desc())
    return (
        survivors.withColumn(rank_col, F.rank().over(final).cast("int"))
        .filter(F.col(rank_col) <= k)
        .drop("_slice", "_local_rank")
    )


def consecutive_day_runs(days: DataFrame, key: Sequence[str], day_col: str) -> DataFrame:
    """Label maximal runs of consecutive calendar days per ``key`` with ``_run`` (gaps and islands).

    ``days`` holds one row per key and day. Within a run, day minus its
    position is constant. The window spans one key's distinct days, which the
    calendar bounds whatever the number of facts.
    """
    w = Window.partitionBy(*key).orderBy(day_col)
    return days.withColumn("_run", F.date_sub(F.col(day_col), F.row_number().over(w).cast("int")))
