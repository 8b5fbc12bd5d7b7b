"""Dense identity numbers without a global window.

A window with no partition key would send every row to one task. Instead,
rows are counted per group of the ordering columns (plus, when a group is
large, a hash slice of the row), each group's offset is a running total over
the small table of group counts, and rows are numbered inside their group.
The table of group counts is bounded by the number of distinct ordering
values times the slices, not by the number of rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.operators.joins import sized_broadcast
from workledger.sources.storage import checkpointed

#: Rows numbered by one task at most, before a group is split into hash slices.
ROWS_PER_SLICE = 1_000_000


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    start: int = 1,
    id_col: str = "activity_id",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in steps of one, in ``order_by`` order.

    The order among rows that tie on ``order_by`` is free. Ties are ordered
    by all columns, so equal rows are interchangeable and a recomputed task
    gives the same multiset of numbered rows.
    """
    keyed = df.select(*df.columns, *[c.alias(f"_k{i}") for i, c in enumerate(order_by)])
    keys = [f"_k{i}" for i in range(len(order_by))]
    # Rows per ordering value, stored once: bounded by the distinct ordering values.
    sizes = checkpointed(keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    largest = sizes.agg(F.max("_n")).first()[0] or 0
    slices = max(1, math.ceil(largest / rows_per_slice))
    keyed = keyed.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slices)))
    groups = keys + ["_slice"]
    if slices == 1:
        counts = sizes.withColumn("_slice", F.lit(0).cast("bigint"))
    else:
        counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    # One row per (ordering value, slice): bounded by distinct ordering values times slices.
    ordered = Window.orderBy(*[F.col(k).asc_nulls_first() for k in groups]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_o{g}") for g in groups],
        F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*groups).orderBy(*[F.col(c) for c in df.columns])
    numbered = keyed.withColumn("_row", F.row_number().over(within))
    cond = [F.col(g).eqNullSafe(F.col(f"_o{g}")) for g in groups]
    joined = numbered.join(sized_broadcast(offsets, materialize=True), functools.reduce(lambda a, b: a & b, cond))
    ident = (F.lit(start) + F.col("_offset") + F.col("_row") - F.lit(1)).cast("bigint")
    return joined.select(*df.columns, ident.alias(id_col))


def without_held(rows: DataFrame, held: DataFrame, key: str = "activity_id") -> DataFrame:
    """``rows`` whose ``key`` is NULL or not in ``held``.

    Only held keys between the smallest and the largest new one are read, so
    Parquet skips what earlier loads wrote in other ranges.
    """
    first, last = rows.agg(F.min(key), F.max(key)).first()
    near = held.filter(F.col(key).between(F.lit(first), F.lit(last))).select(key)
    return rows.join(near, key, "left_anti").select(*rows.columns)
