"""Refreshing the curated layer from a list of extracts."""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.plans.extracts import extract_dimension, extract_recent_facts

log = logging.getLogger("workledger.curated")


@dataclass(frozen=True)
class Extract:
    """One raw table to copy: the columns to keep (all by default) and an SQL predicate from trusted configuration.

    ``raw_root`` names the table's storage root where it isn't the common one.
    """

    table: str
    columns: tuple[str, ...] = ()
    where: str = ""
    raw_root: str | None = None


def column_profile(name: str, rows: DataFrame) -> DataFrame:
    """For each column of ``rows`` its position, the rows and those where it is not NULL, from one pass."""
    counts = rows.select(F.struct([F.col(f"`{c}`").isNotNull().alias(f"c{i}") for i, c in enumerate(rows.columns)]).alias("has"))
    totals = counts.agg(F.count("*").alias("n"), *[F.count_if(F.col(f"has.c{i}")).alias(f"c{i}") for i in range(len(rows.columns))])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("filled")) for i, c in enumerate(rows.columns)]
    return totals.select("n", F.explode(F.array(*entries)).alias("e")).select(
        F.lit(name).alias("table_name"), "e.column_name", "e.position", F.col("n").alias("row_count"), F.col("e.filled").alias("filled_count")
    )


def refresh_curated_layer(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    extracts: Sequence[Extract],
    *,
    base: str = "activity",
    as_of: str | dt.date | None = None,
    months: int = 24,
) -> DataFrame:
    """Run all ``extracts`` and report what each curated dataset holds, column by column.

    ``hr_fact_table`` is extracted for the month folders of the window, other
    tables whole. An extract that fails leaves its earlier dataset as it was
    and doesn't keep the others from running; all errors are raised together in the end.
    """
    datasets, errors = {}, []
    for extract in extracts:
        root, columns = extract.raw_root or raw_root, list(extract.columns)
        try:
            if extract.table == "hr_fact_table":
                rows = extract_recent_facts(
                    spark, root, silver_root, base, as_of=as_of, months=months, columns=columns, where=extract.where
                )
            else:
                rows = extract_dimension(spark, root, silver_root, extract.table, columns=columns, where=extract.where)
            datasets[extract.table] = rows
        except Exception as err:
            log.error("extract of %s failed: %s", extract.table, err)
            errors.append(err)
    if errors:
        raise ExceptionGroup(f"{len(errors)} of {len(extracts)} extracts failed", errors)
    return functools.reduce(lambda a, b: a.unionByName(b), [column_profile(n, rows) for n, rows in datasets.items()])
