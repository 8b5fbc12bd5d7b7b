"""Selective lookups of activities, each answered from a copy of the fact laid out for it.

Parquet has no secondary indexes. A copy that is sorted on the columns of a
lookup does their job: the matching rows lie together, and the files' own
minima and maxima let Spark skip the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.plans.maintenance import write_clustered
from workledger.sources.storage import scratch_path
from workledger.sources.tables import Tables

#: Copies of the fact and the columns each is sorted on.
INDEXES: dict[str, tuple[str, ...]] = {
    "idx_fact_employee_date": ("employee_id", "date_id"),
    "idx_fact_project": ("project_id",),
    "idx_fact_status": ("status",),
    "idx_fact_start_time": ("start_time",),
    "idx_fact_department": ("department_id",),
}
#: Files are not skipped by times without a zone, so the copy sorted on them has their day, too.
START_DAY = "start_day"


def write_indexes(fact: DataFrame, dest_root: str, *, sources: list[str], rows_per_file: int | None = None) -> None:
    """Write one copy of the fact for each of ``INDEXES`` below ``dest_root``, which must not overlap the sources."""

    def write(name: str, keys: tuple[str, ...]) -> None:
        rows = fact
        if keys == ("start_time",):
            rows, keys = fact.withColumn(START_DAY, F.to_date("start_time")), (START_DAY, "start_time")
        write_clustered(
            rows, f"{dest_root.rstrip('/')}/{name}", list(keys), sources=sources, rows_per_file=rows_per_file,
            bloom_filter_columns=(),
        )

    with ThreadPoolExecutor(max_workers=len(INDEXES)) as pool:  # the copies are independent jobs
        for done in [pool.submit(write, *index) for index in INDEXES.items()]:
            done.result()


def best_index(columns: Collection[str]) -> str | None:
    """The index whose leading columns a filter on ``columns`` uses most; None if it uses none."""

    def used(keys: tuple[str, ...]) -> int:
        return next((n for n, key in enumerate(keys) if key not in columns), len(keys))

    name = max(INDEXES, key=lambda n: used(INDEXES[n]))
    return name if used(INDEXES[name]) else None


def look_up(spark: SparkSession, dest_root: str, **wanted) -> DataFrame:
    """Activities that satisfy all conditions, read from the copy that suits them.

    A condition is a value or a ``(first, last)`` pair of inclusive bounds for
    the column it is named after. NULL never matches.
    """
    name = best_index(wanted.keys())
    if name is None:
        raise ValueError(f"no index starts with any of {', '.join(wanted)}; filter the fact itself")
    extra = INDEXES[name] == ("start_time",)
    schema = T.StructType([*schemas.FACT_ACTIVITY, *([T.StructField(START_DAY, T.DateType())] if extra else [])])
    rows = spark.read.schema(schema).parquet(f"{dest_root.rstrip('/')}/{name}")
    tests: list[Column] = []
    for column, value in wanted.items():
        first, last = value if isinstance(value, tuple) else (value, value)
        kind = schema[column].dataType
        tests.append(F.col(column).between(F.lit(first).cast(kind), F.lit(last).cast(kind)))
        if column == "start_time" and extra:
            tests.append(F.col(START_DAY).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return rows.filter(functools.reduce(lambda a, b: a & b, tests)).select(*schemas.FACT_ACTIVITY.names)


#: One lookup for each index.
STANDARD_LOOKUPS: dict[str, dict] = {
    "idx_fact_employee_date": {"employee_id": 7, "date_id": (20240101, 20241231)},
    "idx_fact_project": {"project_id": 3},
    "idx_fact_status": {"status": "Cancelled"},
    "idx_fact_start_time": {"start_time": ("2024-05-01 00:00:00", "2024-05-31 23:59:59.999999")},
    "idx_fact_department": {"department_id": 3},
}


def lookup_indexed_activities_job(spark: SparkSession, root: str, dest=None) -> DataFrame:
    """Write the five copies and answer one lookup from each, named by ``index_name``."""
    t = Tables(spark, root)
    dest = dest or scratch_path(spark, "fact_indexes")
    write_indexes(t("fact_employee_activity"), dest, sources=[t.path("fact_employee_activity")])
    found = [
        look_up(spark, dest, **wanted).select(F.lit(name).alias("index_name"), *schemas.FACT_ACTIVITY.names)
        for name, wanted in STANDARD_LOOKUPS.items()
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), found)


LOOKUP_INDEXED_ACTIVITIES_SQL = """
SELECT 'idx_fact_employee_date' AS index_name, * FROM fact_employee_activity
WHERE employee_id = 7 AND date_id BETWEEN 20240101 AND 20241231
UNION ALL SELECT 'idx_fact_project', * FROM fact_employee_activity WHERE project_id = 3
UNION ALL SELECT 'idx_fact_status', * FROM fact_employee_activity WHERE status = 'Cancelled'
UNION ALL SELECT 'idx_fact_start_time', * FROM fact_employee_activity
WHERE start_time >= TIMESTAMP '2024-05-01' AND start_time < TIMESTAMP '2024-06-01'
UNION ALL SELECT 'idx_fact_department', * FROM fact_employee_activity WHERE department_id = 3
"""
