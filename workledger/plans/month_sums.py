"""Partial sums of hours per month folder, so that reports need not read unchanged facts again.

The sums are kept by employee, day and project code, without any dimension or
window. Reports join these when they merge the months, so a new calendar or a
renamed project needs no new sums. Each refresh adds a generation for the
folders that changed; a folder's latest generation counts. The generation is
logged last, so a refresh that stops halfway changes nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.sources.storage import path_exists, refuse_overlap
from workledger.sources.tables import filed_in_month

LOG = "year int, month int, generation int"
SUMS = "year int, month int, employee_id bigint, date_id bigint, project_code string, hours_worked double, valued bigint"


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store.rstrip('/')}/log"
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def refresh_month_sums(
    fact: DataFrame, store: str, folders: Sequence[tuple[int, int]] | None = None, *, sources: list[str]
) -> None:
    """Compute the sums of the given ``(year, month)`` folders anew, or of all that ``fact`` has.

    Only facts of these folders are read. A folder that has no facts any more
    no longer adds to the sums.
    """
    spark = fact.sparkSession
    refuse_overlap(spark, store, sources)
    if folders is None:
        folders = [tuple(r) for r in fact.select("year", "month").distinct().collect()]  # bounded by the months
    if not folders:
        return
    generation = (_log(spark, store).agg(F.max("generation")).first()[0] or 0) + 1
    changed = fact.filter(functools.reduce(lambda a, b: a | b, [filed_in_month(*folder) for folder in folders]))
    sums = changed.groupBy("year", "month", "employee_id", "date_id", "project_code").agg(
        F.sum("hours_worked").alias("hours_worked"), F.count("hours_worked").alias("valued")
    )
    sums.write.mode("overwrite").parquet(f"{store.rstrip('/')}/sums/generation={generation}")
    rows = [(year, month, generation) for year, month in folders]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/log")


def month_sums(spark: SparkSession, store: str) -> DataFrame:
    """The latest sums of all folders, usable as facts by the project reports."""
    latest = _log(spark, store).groupBy("year", "month").agg(F.max("generation").alias("generation"))
    sums = spark.read.schema(f"{SUMS}, generation int").parquet(f"{store.rstrip('/')}/sums")
    return sums.join(F.broadcast(latest), ["year", "month", "generation"]).drop("generation")  # one row for each month
