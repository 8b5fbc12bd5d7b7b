"""Repeatable synthetic data for the warehouse schema.

Rows are generated set-wise from ``spark.range``; every random value is a
hash of (seed, column tag, row id), so the output is the same at any
partition count and on any number of executors.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger import schemas
from workledger.functions.dates import as_of_date, as_of_timestamp, date_key, shift_hours, wall_clock
from workledger.operators.identity import assign_dense_ids
from workledger.operators.joins import BROADCAST_MAX_ROWS
from workledger.sources.storage import checkpointed, path_exists, scratch_path
from workledger.sources.tables import Tables

#: Fact keys drawn from their dimensions: (fact column, dimension table, dimension column).
DRAWN_KEYS = [
    ("employee_id", "dim_employee", "employee_id"),
    ("date_id", "dim_date", "date_id"),
    ("project_id", "dim_project", "project_id"),
    ("job_id", "dim_job", "job_id"),
    ("department_id", "dim_department", "department_id"),
    ("location_id", "dim_location", "location_id"),
    ("time_type_id", "dim_time_type", "time_type_id"),
]


def random_int(row_id: Column, seed: int, tag: str, lo: int, hi: int) -> Column:
    """A repeatable integer in [lo, hi] drawn from (seed, tag, row id)."""
    draw = F.xxhash64(F.lit(seed), F.lit(tag), row_id)
    return F.lit(lo) + F.pmod(draw, F.lit(hi - lo + 1))


def pick_label(row_id: Column, seed: int, tag: str, labels: tuple[str, ...]) -> Column:
    """One of ``labels`` with even chances, drawn once per row."""
    index = random_int(row_id, seed, tag, 1, len(labels)).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index)


def generate_calendar(spark: SparkSession, as_of: str | dt.date | None = None, days: int = 1095) -> DataFrame:
    """One row per day for ``days`` days ending on as_of, in the ``dim_date`` layout."""
    end = as_of_date(as_of)
    day = F.date_sub(F.lit(end), F.col("id").cast("int"))
    return spark.range(days).select(
        date_key(day).alias("date_id"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
    )


#: Hash groups the distinct keys of a dimension are numbered in; bounds the table of group offsets.
KEY_POOL_GROUPS = 1024


def _key_pool(dim: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The dimension's distinct non-NULL keys numbered 0..n-1 in a fixed order, and n.

    Keys are ordered by a hash group, then by value, so the numbering is
    repeatable and the offsets table stays small however many keys there are.
    """
    keys = dim.select(key).filter(F.col(key).isNotNull()).distinct()
    group = F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_POOL_GROUPS))
    numbered = checkpointed(assign_dense_ids(keys, [group], start=0, id_col="_pick"))
    return numbered, numbered.count()


def generate_activity(
    spark: SparkSession,
    dims: dict[str, DataFrame],
    *,
    rows: int = 100_000,
    seed: int = 42,
    as_of: str | dt.datetime | None = None,
    partitions: int | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Random activity facts whose seven keys are drawn uniformly from their dimensions' keys.

    Identities count from ``first_id``. Hours lie in [0, 12] with two
    decimals; labels have even chances; start times are as_of plus 8 to 15
    whole hours and end times as_of plus 17 to 24, drawn independently.
    """
    start = as_of_timestamp(as_of)
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    rid = F.col("id")
    facts = base.select(
        (rid + first_id).alias("activity_id"),
        *[random_int(rid, seed, col, 0, 2**62).alias(f"_draw_{col}") for col, _, _ in DRAWN_KEYS],
        (random_int(rid, seed, "hours_worked", 0, 1200) / F.lit(100.0)).alias("hours_worked"),
        pick_label(rid, seed, "activity_type", schemas.ACTIVITY_TYPE_LABELS).alias("activity_type"),
        pick_label(rid, seed, "status", schemas.STATUS_LABELS).alias("status"),
        (random_int(rid, seed, "overtime", 0, 1) == 1).alias("overtime"),
        shift_hours(wall_clock(start), random_int(rid, seed, "start_time", 8, 15).cast("int")).alias("start_time"),
        shift_hours(wall_clock(start), random_int(rid, seed, "end_time", 17, 24).cast("int")).alias("end_time"),
        F.concat(F.lit("Test data row #"), rid.cast("string")).alias("comment"),
    )
    # The seven key pools are independent; they are built as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(DRAWN_KEYS)) as workers:
        pools = list(workers.map(lambda spec: _key_pool(dims[spec[1]], spec[2]), DRAWN_KEYS))
    for (col, dim_name, dim_col), (pool, n) in zip(DRAWN_KEYS, pools):
        if n == 0:
            raise ValueError(f"{dim_name} has no keys to draw from")
        facts = facts.withColumn(f"_pick_{col}", F.pmod(F.col(f"_draw_{col}"), F.lit(n)))
        chosen = pool.select(F.col("_pick").alias(f"_pick_{col}"), F.col(dim_col).cast("bigint").alias(col))
        # The pool is stored and counted, so its size is known before it is broadcast.
        facts = facts.join(F.broadcast(chosen) if n <= BROADCAST_MAX_ROWS else chosen, f"_pick_{col}")
    return facts.select(*schemas.FACT_ACTIVITY.names)


def generate_activity_into(table_path: str, facts: DataFrame) -> DataFrame:
    """Append generated facts to the fact table at ``table_path`` and return the table.

    A table that holds some of their identities already is refused, as one of
    two activities with the same identity would later count as a copy.
    """
    spark = facts.sparkSession
    if path_exists(spark, table_path):
        held = spark.read.schema(schemas.FACT_ACTIVITY).parquet(table_path)
        first, last = facts.agg(F.min("activity_id"), F.max("activity_id")).first()
        highest = held.agg(F.max("activity_id")).first()[0]
        if not held.filter(F.col("activity_id").between(F.lit(first), F.lit(last))).isEmpty():
            raise ValueError(f"{table_path} holds activities from {first} to {last} already; generate with first_id={highest + 1}")
    facts.write.mode("append").parquet(table_path)
    return spark.read.schema(schemas.FACT_ACTIVITY).parquet(table_path)


def generate_activity_job(spark: SparkSession, root: str, rows=100_000, seed=42, as_of="2025-09-30 00:00:00", dest=None):
    t = Tables(spark, root)
    dims = {name: t(name) for _, name, _ in DRAWN_KEYS}
    facts = generate_activity(spark, dims, rows=rows, seed=seed, as_of=as_of)
    return generate_activity_into(dest or scratch_path(spark, "fact_generated"), facts)
