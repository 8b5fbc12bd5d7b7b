"""Fact-to-dimension joins.

Dimensions are broadcast only after their size is checked: the check is a
distributed row count of the dimension (partial counts per task; Parquet
answers it from row-group metadata), cheap next to the join it guards. A
dimension over the bound is joined by shuffle instead. Because one pool
account may own a large share of all facts, that shuffle join first looks
for hot keys in a sample of the fact's key column and salts their rows over
several tasks. Reports that aggregate avoid the problem altogether: they
shrink the fact side to the join key's grain before the shuffle join (see
``operators.aggregates``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.sources.storage import checkpointed

#: Largest dimension, in rows, that is shipped whole to every task. Dimensions here
#: carry a few short columns, so this bounds a broadcast to some tens of megabytes.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows."""
    return dim.count() <= max_rows


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *, materialize: bool = False) -> DataFrame:
    """``dim`` with a broadcast hint when its size is proven under the bound, else unchanged.

    With ``materialize`` the rows are first checkpointed to the shared
    checkpoint folder, so that a side derived from the facts (an aggregate,
    a summary) is computed once: the size check and the join then read the
    same stored rows.
    """
    if materialize:
        dim = checkpointed(dim)
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


#: A key is hot when it holds more than this share of the sampled fact rows.
HOT_KEY_SHARE = 0.01
#: Share of fact rows sampled to find hot keys; the sample only picks keys, every row is joined.
HOT_KEY_SAMPLE = 0.01


def hot_keys(
    fact: DataFrame, key: str, *, share: float = HOT_KEY_SHARE, fraction: float = HOT_KEY_SAMPLE, seed: int = 17
) -> DataFrame:
    """Key values holding more than ``share`` of a sample of the facts, as a small stored table.

    Only the key column is read. The result has fewer than ``1 / share``
    rows, a bound that makes it safe to broadcast.
    """
    sample = fact.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    total = sample.count()
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.filter(F.col("_n") > F.lit(share * total))
    return checkpointed(hot.select(key))


def salted_join(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", *, hot: DataFrame, salts: int | None = None
) -> DataFrame:
    """Shuffle join that spreads each hot key's fact rows over ``salts`` tasks, by default all tasks of a shuffle.

    ``hot`` holds the hot key values (a bounded table, see ``hot_keys``); it
    is broadcast to mark hot rows on both sides. Fact rows of a hot key get
    a salt from a hash of the row (so a recomputed task salts the same way);
    the dimension rows of hot keys are repeated once per salt. Other keys
    keep salt 0 and join as usual. NULL keys match nothing, but an outer join
    keeps their rows, so they are spread as well. The fact is read once and
    every row is joined.
    """
    salts = salts or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    salted_fact = (
        fact.join(marks, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))).otherwise(
                F.lit(0).cast("bigint")
            ),
        )
        .drop("_hot")
    )
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")
    salted_dim = (
        dim.join(marks, key, "left")
        .withColumn("_salt", F.explode(F.when(F.col("_hot"), every_salt).otherwise(F.array(F.lit(0).cast("bigint")))))
        .drop("_hot")
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    strategy: str | None = None,
) -> DataFrame:
    """Join a fact to a dimension.

    ``strategy`` forces a physical join: ``"broadcast"``, ``"shuffle_hash"``,
    ``"merge"`` or ``"shuffle_replicate_nl"``. By default the dimension is
    broadcast when its size check passes; otherwise it is joined by shuffle,
    with hot keys of the fact salted over several tasks. A shared key name
    appears once in the output; NULL and unmatched keys drop out of inner
    joins.
    """
    if strategy is None:
        if fits_broadcast(dim, max_rows):
            return fact.join(F.broadcast(dim), on, how)
        if isinstance(on, str) and how in ("inner", "left"):
            return salted_join(fact, dim, on, how, hot=hot_keys(fact, on))
        return fact.join(dim, on, how)
    if strategy == "broadcast":
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim.hint(strategy), on, how)


def join_on_pair(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join on differently named keys, keeping both key columns.

    The key types must agree: comparing text with a number would cast under
    ANSI rules and fail at run time, so a mismatch is refused up front.
    """
    left_type = fact.schema[fact_key].dataType
    right_type = dim.schema[dim_key].dataType
    if left_type != right_type:
        raise TypeError(f"join keys differ in type: {fact_key} {left_type} vs {dim_key} {right_type}")
    right = sized_broadcast(dim, max_rows)
    return fact.join(right, fact[fact_key] == right[dim_key], how)


def prefixed(dim: DataFrame, prefix: str, columns: Sequence[str] | set[str]) -> DataFrame:
    """Rename ``columns`` of ``dim`` to ``<prefix>_<name>`` to avoid clashes after a join."""
    return dim.select(*[F.col(c).alias(f"{prefix}_{c}") if c in columns else F.col(c) for c in dim.columns])


def join_star(
    fact: DataFrame,
    lookups: Sequence[tuple[str, DataFrame, str | tuple[str, str]]],
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact to several dimensions in the given order.

    Each lookup is ``(name, dimension, key)``, the key being a shared column
    name or a ``(fact column, dimension column)`` pair. Dimension columns
    whose names clash with columns already joined (other than a shared key)
    are renamed ``<name>_<column>``.
    """
    out = fact
    for name, dim, key in lookups:
        shared = key if isinstance(key, str) else None
        clashes = [c for c in dim.columns if c in out.columns and c != shared]
        renamed = prefixed(dim, name, clashes)
        if shared is not None:
            out = join_dimension(out, renamed, shared, how, max_rows=max_rows)
        else:
            fact_key, dim_key = key
            out = join_on_pair(
                out, renamed, fact_key, f"{name}_{dim_key}" if dim_key in clashes else dim_key, how, max_rows=max_rows
            )
    return out
