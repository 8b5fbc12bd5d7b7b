"""Grouped aggregation, including aggregation through dimension lookups.

Spark already aggregates partially on the map side, so a hot group key (the
pool account) is collapsed before it is shuffled. ``aggregate_with_lookups``
goes one step further for star joins: when a dimension is too big to
broadcast, the facts are first reduced to the grain of that dimension's key
and the report's own fact-side columns, and only those partial results take
part in the shuffle join. Sums, counts and averages are re-assembled from the
partial states exactly as if the raw facts had been joined, including the
multiplication of facts by repeated dimension keys.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast

#: A measure is (kind, column): kind is "sum", "count" (non-NULL values), "rows" (count(*)) or "avg".
Measure = tuple[str, str | None]


def _partial_states(name: str, kind: str, col: str | None) -> list[Column]:
    if kind == "sum":
        return [F.sum(col).alias(f"_{name}_s")]
    if kind == "count":
        return [F.count(col).alias(f"_{name}_c")]
    if kind == "rows":
        return [F.count(F.lit(1)).alias(f"_{name}_n")]
    if kind == "avg":
        return [F.sum(col).alias(f"_{name}_s"), F.count(col).alias(f"_{name}_c")]
    raise ValueError(f"unknown measure kind: {kind}")


def _merge_state(name: str, kind: str) -> Column:
    if kind == "sum":
        return F.sum(f"_{name}_s").alias(name)
    if kind == "count":
        return F.sum(f"_{name}_c").cast("bigint").alias(name)
    if kind == "rows":
        return F.sum(f"_{name}_n").cast("bigint").alias(name)
    return (F.sum(f"_{name}_s") / F.nullif(F.sum(f"_{name}_c"), F.lit(0))).alias(name)


def _direct(name: str, kind: str, col: str | None) -> Column:
    if kind == "sum":
        return F.sum(col).alias(name)
    if kind == "count":
        return F.count(col).alias(name)
    if kind == "rows":
        return F.count(F.lit(1)).alias(name)
    return F.avg(col).alias(name)


def aggregate(df: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]) -> DataFrame:
    """``groupBy(by)`` with the given measures; NULL values are ignored and an all-NULL sum is NULL."""
    return df.groupBy(*by).agg(*[_direct(n, k, c) for n, (k, c) in measures.items()])


def aggregate_with_lookups(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, str]],
    by: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    where: Column | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner-join ``fact`` to each ``(dimension, key)`` and aggregate ``measures`` by ``by``.

    Dimensions that pass the broadcast size check are joined to the raw facts.
    The others are joined after the facts are pre-aggregated to their keys.
    ``where`` filters the joined rows. It is applied as early as its columns
    allow: before the pre-aggregation when the fact and the broadcast
    dimensions hold them, otherwise after the large dimensions are joined
    (it may then use the ``by`` columns, the lookup keys and the large
    dimensions' columns).
    """
    # The size checks are independent small jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(lookups))) as pool:
        fits = list(pool.map(lambda lookup: fits_broadcast(lookup[0], max_rows), lookups))
    sized = [(d, k, f) for (d, k), f in zip(lookups, fits)]
    small = [(d, k) for d, k, fits in sized if fits]
    large = [(d, k) for d, k, fits in sized if not fits]
    joined = fact
    for dim, key in small:
        joined = joined.join(F.broadcast(dim), key, "inner")
    if not large:
        return aggregate(joined if where is None else joined.filter(where), by, measures)

    late_where = where
    if where is not None:
        try:
            joined.filter(where).schema
            joined, late_where = joined.filter(where), None
        except AnalysisException:
            pass
    grain = [k for _, k in large]
    grain += [c for c in by if c in joined.columns and c not in grain]
    states = [s for n, (k, c) in measures.items() for s in _partial_states(n, k, c)]
    keys_present = functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for _, k in large])
    partial = joined.filter(keys_present).groupBy(*grain).agg(*states)
    for dim, key in large:
        partial = partial.join(dim, key, "inner")
    if late_where is not None:
        partial = partial.filter(late_where)
    return partial.groupBy(*by).agg(*[_merge_state(n, k) for n, (k, _) in measures.items()])


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is zero or NULL."""
    return numerator / F.nullif(denominator, F.lit(0))


#: Decimal places to which summed hours are compared. Hours carry two
#: decimals, so a sum is a multiple of 0.01; rounding to six places removes
#: the floating-point noise that summation order leaves, and makes threshold
#: tests and ties independent of how rows were partitioned.
SUM_COMPARE_DIGITS = 6


def settled(total: Column) -> Column:
    """A summed value rounded for comparisons (see ``SUM_COMPARE_DIGITS``)."""
    return F.round(total, SUM_COMPARE_DIGITS)


def exceeds(total: Column, threshold: float) -> Column:
    """``total > threshold`` on the settled sum; NULL never exceeds."""
    return settled(total) > F.lit(threshold)
