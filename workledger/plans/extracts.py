"""Jobs that move activity data between layers: raw lake, curated (silver) layer and warehouse.

Every job takes its storage locations as arguments, refuses to write where it
reads, and returns its output as read back from the destination, so callers
see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.functions.dates import key_month, key_year, parse_date, window_start
from workledger.operators.identity import assign_dense_ids
from workledger.operators.joins import join_dimension, join_on_pair, sized_broadcast
from workledger.sources.storage import (
    mark_done,
    path_exists,
    refuse_overlap,
    scratch_path,
    write_overwrite,
    write_partitioned,
)
from workledger.sources.tables import Tables, dated_within, filed_in_month, scan_month_range, select_columns, table_path

log = logging.getLogger("workledger.extracts")

#: Columns of the curated activity-structure dataset, in order.
STRUCTURE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("hours_worked", T.DoubleType()),
        T.StructField("time_type", T.StringType()),
    ]
)


def _read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written dataset with its schema (an empty partitioned dataset has none of its own)."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def activity_structure(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_time_type: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = 24,
    time_type_keys: tuple[str, str] = ("activity_type", "time_type_id"),
) -> DataFrame:
    """Recent facts with their calendar date and time-type label.

    Dates are parsed strictly: a calendar text that is not a date fails the
    job. The time type matches the fact's activity type to the dimension's
    code by default; facts of a type without a code drop out.
    """
    start = window_start(as_of, months)
    cal = dim_date.select("date_id", parse_date("date").alias("date"), "year", "month").filter(
        F.col("date") >= F.lit(start)
    )
    fact_key, dim_key = time_type_keys
    facts = dated_within(fact, cal).select("date_id", "employee_id", fact_key, "hours_worked")
    joined = join_dimension(facts, cal, "date_id")
    joined = join_on_pair(joined, dim_time_type.select("time_type_id", "time_type"), fact_key, dim_key)
    return joined.select(*STRUCTURE.names)


def export_activity_structure(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_time_type: DataFrame,
    dest: str,
    *,
    sources: list[str],
    as_of: str | dt.date | None = None,
    months: int = 24,
) -> DataFrame:
    """Write the activity structure partitioned by calendar year and month, replacing the whole dataset."""
    rows = activity_structure(fact, dim_date, dim_time_type, as_of=as_of, months=months)
    write_partitioned(rows, dest, ["year", "month"], sources=sources)
    return _read_back(fact.sparkSession, dest, STRUCTURE)


def _month_folder(dest: str, year: int | None, month: int | None) -> str:
    names = ["__HIVE_DEFAULT_PARTITION__" if part is None else part for part in (year, month)]
    return f"{dest.rstrip('/')}/year={names[0]}/month={names[1]}"


def _done_marker(dest: str, year: int | None, month: int | None) -> str:
    # Names starting with "_" are hidden from Spark's readers.
    return f"{dest.rstrip('/')}/_complete/{year}-{month if month is None else f'{month:02d}'}"


def backfill_activity_structure(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_time_type: DataFrame,
    dest: str,
    *,
    sources: list[str],
    as_of: str | dt.date | None = None,
    months: int = 24,
    max_steps: int | None = None,
    parallel_steps: int = 4,
) -> DataFrame:
    """Build the activity structure one calendar month per step, resumable after a stop.

    Each step replaces one month folder and then records the month as
    complete. A restart skips recorded months and redoes any month that was
    written only in part. Months are those that the calendar's rows name, as
    in the export. Each step reads only the facts between the smallest and the
    largest ``date_id`` of its month, a range the Parquet statistics use to
    skip row groups.
    Months are independent, so up to ``parallel_steps`` steps run as
    concurrent Spark jobs. ``max_steps`` bounds the months done in one call,
    for scheduled runs.
    """
    spark = fact.sparkSession
    refuse_overlap(spark, dest, sources)
    start = window_start(as_of, months)
    cal = dim_date.select("date_id", parse_date("date").alias("date"), "year", "month").filter(
        F.col("date") >= F.lit(start)
    )
    # The calendar months of the window: a list bounded by the calendar, not by the facts.
    wanted = cal.groupBy("year", "month").agg(F.min("date_id"), F.max("date_id")).orderBy("year", "month").collect()
    todo = [m for m in wanted if not path_exists(spark, _done_marker(dest, m["year"], m["month"]))]
    if max_steps is not None:
        todo = todo[:max_steps]
    calendar = sized_broadcast(cal)
    time_types = sized_broadcast(dim_time_type.select("time_type_id", "time_type"))

    def step(year: int | None, month: int | None, first: int | None, last: int | None) -> None:
        in_range = F.col("date_id").between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))
        month_facts = fact.filter(in_range).select(
            "date_id", "employee_id", "activity_type", "hours_worked"
        )
        month_days = calendar.filter(
            F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month))
        )
        rows = month_facts.join(month_days, "date_id").join(
            time_types, F.col("activity_type") == F.col("time_type_id")
        )
        rows.select("date", "employee_id", "hours_worked", "time_type").write.mode("overwrite").parquet(
            _month_folder(dest, year, month)
        )
        mark_done(spark, _done_marker(dest, year, month))

    with ThreadPoolExecutor(max_workers=max(1, parallel_steps)) as pool:
        for done in [pool.submit(step, *month) for month in todo]:
            done.result()
    return _read_back(spark, dest, STRUCTURE)


def _parse_columns(columns: str | list[str] | None) -> list[str]:
    """A column list from JSON text; malformed text is reported and treated as empty."""
    if columns is None or columns == "":
        return []
    if isinstance(columns, list):
        parsed = columns
    else:
        try:
            parsed = json.loads(columns)
        except (json.JSONDecodeError, TypeError) as err:
            log.warning("columns parameter is not valid JSON (%s); keeping all columns", err)
            return []
    if not isinstance(parsed, list) or not all(isinstance(c, str) for c in parsed):
        raise ValueError(f"columns must be a JSON list of column names, got {columns!r}")
    return parsed


def _filter_then_project(df: DataFrame, where: str | None, columns: list[str]) -> DataFrame:
    if where:
        df = df.filter(where)
    return select_columns(df, columns)


def extract_dimension(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    table: str,
    *,
    columns: str | list[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Copy a lake dimension to ``<silver>/selected_dim_table_columns/<table>``, filtered then projected.

    Every column that the dimension's files hold can be used. ``where`` is SQL from trusted job configuration. Analysis errors (an
    unknown table, column or a bad predicate) are reported and raised before
    anything is written.
    """
    dest = f"{silver_root.rstrip('/')}/selected_dim_table_columns/{table}"
    cols = _parse_columns(columns)
    try:
        df = _filter_then_project(spark.read.parquet(table_path(raw_root, table)), where, cols)
        df.schema  # analyse now, so errors surface before any write
        write_overwrite(df, dest, sources=[table_path(raw_root, table)])
    except AnalysisException as err:
        log.error("extract of %s failed: %s", table, err)
        raise
    return spark.read.parquet(dest)


def extract_recent_facts(
    spark: SparkSession,
    raw_root: str,
    silver_root: str,
    base: str,
    *,
    as_of: str | dt.date | None = None,
    months: int = 24,
    columns: str | list[str] | None = None,
    where: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Copy the facts filed in the month folders from ``months`` before as_of's month through it.

    Folders are selected by the partition columns, so absent months are
    simply skipped (or, with ``strict``, reported as an error) and on a
    partitioned dataset the others are never listed. The output is
    unpartitioned and leaves out the folder columns unless ``columns`` names
    them.
    """
    if not base or ".." in base:
        raise ValueError(f"invalid base folder: {base!r}")
    first = window_start(as_of, months)
    last = window_start(as_of, 0)
    dest = f"{silver_root.rstrip('/')}/{base}/selected_fact_table"
    cols = _parse_columns(columns)
    facts = scan_month_range(spark, raw_root, (first.year, first.month), (last.year, last.month), strict=strict, all_columns=True)
    try:
        out = _filter_then_project(facts, where, cols)
        if not cols:
            out = out.drop("year", "month")
        out.schema
        write_overwrite(out, dest, sources=[table_path(raw_root, "hr_fact_table")])
    except AnalysisException as err:
        log.error("extract of recent facts failed: %s", err)
        raise
    return spark.read.parquet(dest)


def ingest_lake_facts(spark: SparkSession, source: str, lake_root: str) -> DataFrame:
    """Land raw activity rows in ``<lake_root>/hr_fact_table`` as ``year=Y/month=M`` folders.

    Rows are read with the declared lake schema, so a row that does not fit
    the types or has no year or month fails the job. A rerun replaces only the month folders present
    in its input.
    """
    rows = spark.read.schema(schemas.LAKE_FACT).parquet(source)
    rows = rows.withColumns(
        {c: F.coalesce(c, F.raise_error(F.lit(f"a row has no {c}")).cast("int")) for c in ("year", "month")}
    )
    dest = table_path(lake_root, "hr_fact_table")
    write_partitioned(rows, dest, ["year", "month"], dynamic=True, sources=[source])
    return _read_back(spark, dest, schemas.LAKE_FACT)


def lake_layout(fact: DataFrame, dim_project: DataFrame) -> DataFrame:
    """Warehouse activities in the lake fact layout, one row per dated activity."""
    activities = fact.filter(F.col("date_id").isNotNull()).dropDuplicates(["activity_id"])
    codes = dim_project.select("project_id", "project_code")
    joined = join_dimension(activities, codes, "project_id", "left")
    return joined.select(
        "employee_id",
        "date_id",
        "hours_worked",
        "project_code",
        "activity_type",
        "project_id",
        "department_id",
        F.upper("activity_type").alias("time_type"),
        key_year("date_id").alias("year"),
        key_month("date_id").alias("month"),
    )


def publish_lake_facts(fact: DataFrame, dim_project: DataFrame, dest: str, *, sources: list[str]) -> DataFrame:
    """Write the warehouse fact in the lake layout, filed by the month of its date."""
    write_partitioned(lake_layout(fact, dim_project), dest, ["year", "month"], sources=sources)
    return _read_back(fact.sparkSession, dest, schemas.LAKE_FACT)


def sync_lake_facts(fact: DataFrame, dim_project: DataFrame, lake: str, *, sources: list[str]) -> DataFrame:
    """Bring published lake facts up to date with the warehouse fact, rewriting only month folders that differ.

    Folders are compared by their row counts and the sums of their rows'
    hashes, so neither identities nor an earlier version of the warehouse are
    needed. A folder is always rewritten whole from the warehouse: a sync that
    was stopped can be repeated, and without changes nothing is written.
    """
    spark = fact.sparkSession
    refuse_overlap(spark, lake, sources)
    wanted = lake_layout(fact, dim_project)
    held = spark.read.schema(schemas.LAKE_FACT).parquet(lake)

    def fingerprints(rows: DataFrame, name: str) -> DataFrame:
        digest = F.struct(F.count("*"), F.sum(F.xxhash64(*schemas.LAKE_FACT.names).cast("decimal(38,0)")))
        return rows.groupBy("year", "month").agg(digest.alias(name))

    both = fingerprints(wanted, "new").join(fingerprints(held, "old"), ["year", "month"], "full_outer")
    # One row for each month that differs, so bounded by the months.
    changed = both.filter(~F.col("new").eqNullSafe(F.col("old"))).select("year", "month", F.col("new").isNull().alias("gone")).collect()
    kept = [filed_in_month(r.year, r.month) for r in changed if not r.gone]
    if kept:
        write_partitioned(wanted.filter(functools.reduce(lambda a, b: a | b, kept)), lake, ["year", "month"], dynamic=True, sources=sources)
    nothing = spark.createDataFrame([], schemas.LAKE_FACT).drop("year", "month")
    for r in changed:
        if r.gone:
            nothing.write.mode("overwrite").parquet(_month_folder(lake, r.year, r.month))
    return _read_back(spark, lake, schemas.LAKE_FACT)


def assign_activity_ids(fact: DataFrame, *, start: int = 1) -> DataFrame:
    """Every lake row with a dense ``activity_id`` from ``start``, in (year, month, date_id) order, NULL dates first."""
    order = [F.col("year"), F.col("month"), F.col("date_id")]
    return assign_dense_ids(fact, order, start=start, id_col="activity_id")


# ---------------------------------------------------------------------------
# Standard runs over a storage root, writing into fresh folders of the shared scratch space.


def export_activity_structure_job(spark: SparkSession, root: str, as_of="2025-06-15", months=24, dest=None):
    t = Tables(spark, root)
    dest = dest or scratch_path(spark, "structure_activity")
    return export_activity_structure(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_time_type"), dest,
        sources=[t.path("hr_fact_table"), t.path("hr_dim_date"), t.path("hr_dim_time_type")],
        as_of=as_of, months=months,
    )


def backfill_activity_structure_job(spark: SparkSession, root: str, as_of="2025-06-15", months=24, dest=None):
    t = Tables(spark, root)
    dest = dest or scratch_path(spark, "structure_activity_backfill")
    return backfill_activity_structure(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_time_type"), dest,
        sources=[t.path("hr_fact_table"), t.path("hr_dim_date"), t.path("hr_dim_time_type")],
        as_of=as_of, months=months,
    )


def extract_dimension_job(
    spark: SparkSession, root: str, table="hr_dim_date", columns='["date_id", "date"]', where="year = 2024", silver=None
):
    return extract_dimension(spark, root, silver or scratch_path(spark, "silver"), table, columns=columns, where=where)


def extract_recent_facts_job(
    spark: SparkSession, root: str, as_of="2025-06-15", months=24, base="activity", columns="", where="", silver=None
):
    return extract_recent_facts(
        spark, root, silver or scratch_path(spark, "silver"), base,
        as_of=as_of, months=months, columns=columns, where=where,
    )


def ingest_lake_facts_job(spark: SparkSession, root: str, lake_root=None):
    return ingest_lake_facts(spark, table_path(root, "hr_fact_table"), lake_root or scratch_path(spark, "lake"))


def publish_lake_facts_job(spark: SparkSession, root: str, dest=None):
    t = Tables(spark, root)
    dest = dest or scratch_path(spark, "published_hr_fact_table")
    return publish_lake_facts(
        t("fact_employee_activity"), t("dim_project"), dest,
        sources=[t.path("fact_employee_activity"), t.path("dim_project")],
    )


def assign_activity_ids_job(spark: SparkSession, root: str, start=1):
    return assign_activity_ids(Tables(spark, root)("hr_fact_table"), start=start)


# ---------------------------------------------------------------------------
# The same results in SQL.

ACTIVITY_STRUCTURE_SQL = """
SELECT c.d AS date, c.year, c.month, f.employee_id, f.hours_worked, t.time_type
FROM hr_fact_table f
JOIN (SELECT date_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS d, year, month FROM hr_dim_date) c
  ON f.date_id = c.date_id
JOIN hr_dim_time_type t ON f.activity_type = t.time_type_id
WHERE c.d >= DATE '2023-06-01'
"""

EXTRACT_DIMENSION_SQL = """
SELECT date_id, date FROM hr_dim_date WHERE year = 2024
"""

EXTRACT_RECENT_FACTS_SQL = """
SELECT employee_id, date_id, hours_worked, project_code, activity_type, project_id, department_id, time_type
FROM hr_fact_table
WHERE year * 12 + month BETWEEN 2023 * 12 + 6 AND 2025 * 12 + 6
"""

INGEST_LAKE_FACTS_SQL = """
SELECT employee_id, date_id, hours_worked, project_code, activity_type, project_id, department_id, time_type, year, month
FROM hr_fact_table
"""

PUBLISH_LAKE_FACTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fact_employee_activity WHERE date_id IS NOT NULL)
SELECT a.employee_id, a.date_id, a.hours_worked, p.project_code, a.activity_type, a.project_id, a.department_id,
       upper(a.activity_type) AS time_type, CAST(a.date_id // 10000 AS INTEGER) AS year,
       CAST((a.date_id // 100) % 100 AS INTEGER) AS month
FROM a LEFT JOIN dim_project p ON a.project_id = p.project_id
"""
