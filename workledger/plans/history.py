"""Employees' home departments over time.

The warehouse keeps an employee's current department only. The history has
one row per version, so that past activity can be reported under the
department of its time. A version is open while ``valid_to`` is NULL; without
``valid_from`` it has been valid for as long as anything is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions.dates import as_of_date
from workledger.operators.joins import join_dimension
from workledger.plans.maintenance import dedupe_activities
from workledger.sources.storage import scratch_path, write_overwrite
from workledger.sources.tables import Tables

HISTORY = "employee_id bigint, department_id bigint, valid_from date, valid_to date"


def first_history(dim_employee: DataFrame) -> DataFrame:
    """Every employee's only version, open, with the department that the dimension has."""
    never = F.lit(None).cast("date")
    return dim_employee.select("employee_id", "department_id", never.alias("valid_from"), never.alias("valid_to")).distinct()


def _folded(name: Column | str) -> Column:
    return F.lower(F.trim(name))


def listed_departments(listing: DataFrame, dim_department: DataFrame) -> DataFrame:
    """``employee_id`` and ``new_department`` of those whose listed names mean exactly one department.

    Names are compared without case and surrounding spaces. NULL and unknown
    names mean none. A name that two departments share means both.
    """
    named = dim_department.filter(F.col("department_id").isNotNull()).select("department_id", _folded("department_name").alias("_name"))
    known = join_dimension(listing.select("employee_id", _folded("department").alias("_name")), named, "_name")
    meant = known.groupBy("employee_id").agg(F.min("department_id").alias("new_department"), F.max("department_id").alias("_last"))
    return meant.filter(F.col("new_department") == F.col("_last")).drop("_last")


def apply_listing(
    history: DataFrame, listing: DataFrame, dim_department: DataFrame, effective: str | dt.date
) -> DataFrame:
    """The history after an HR listing takes effect.

    Where the listing gives one department and it isn't the open version's,
    that version ends and a new one starts. Employees without an open version
    get one. Applying the same listing again changes nothing, and a listing
    of the same day replaces what an earlier one of that day started.
    Listings are applied in the order of their dates.
    """
    day = F.lit(as_of_date(effective)).cast("date")
    new = listed_departments(listing, dim_department)
    moved = F.col("valid_to").isNull() & F.col("new_department").isNotNull() & ~F.col("department_id").eqNullSafe(F.col("new_department"))
    marked = history.join(new, "employee_id", "left").withColumn("valid_to", F.when(moved, day).otherwise(F.col("valid_to")))
    marked = marked.select("employee_id", "department_id", "valid_from", "valid_to")
    started = new.join(marked.filter(F.col("valid_to").isNull()), "employee_id", "left_anti").select(
        "employee_id", F.col("new_department").alias("department_id"), day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    lasted = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    return marked.filter(lasted).unionByName(started)


def restate_department_hours(fact: DataFrame, dim_date: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly activities and hours by the home department of the time (``_then``) and by today's (``_now``).

    Activities are first summed per employee and day, so an account with very
    many of them meets its versions as a few rows. An employee without a
    version at the time, or without an open one, counts under a NULL department.
    """
    once = dedupe_activities(fact).filter(F.col("employee_id").isNotNull())
    dated = join_dimension(once.select("employee_id", "date_id", "hours_worked"), dim_date.select("date_id", "full_date"), "date_id")
    days = dated.groupBy("employee_id", "full_date").agg(F.count("*").alias("activities"), F.sum("hours_worked").alias("hours"))
    versions = history.groupBy("employee_id").agg(F.collect_list(F.struct("department_id", "valid_from", "valid_to")).alias("versions"))
    known = join_dimension(days, versions, "employee_id", "left")

    def department(valid) -> Column:
        return F.get(F.filter("versions", valid), F.lit(0))["department_id"]

    day = F.col("full_date")
    then = department(
        lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= day)) & (v["valid_to"].isNull() | (v["valid_to"] > day))
    )
    views = F.array(
        F.struct(then.alias("department_id"), F.lit("then").alias("view")),
        F.struct(department(lambda v: v["valid_to"].isNull()).alias("department_id"), F.lit("now").alias("view")),
    )
    seen = known.select("full_date", "activities", "hours", F.explode(views).alias("v"))
    month = [F.col("v.department_id").alias("department_id"), F.year("full_date").alias("year"), F.month("full_date").alias("month")]
    sums = [
        total.alias(f"{name}_{view}")
        for view in ("then", "now")
        for name, total in (
            ("activities", F.sum(F.when(F.col("v.view") == view, F.col("activities")).otherwise(0))),
            ("hours", F.sum(F.when(F.col("v.view") == view, F.col("hours")))),
        )
    ]
    return seen.groupBy(*month).agg(*sums)


def track_employee_departments(
    history: DataFrame, listing: DataFrame, dim_department: DataFrame, effective: str | dt.date, dest: str, *, sources: list[str]
) -> DataFrame:
    """Write the history after the listing as a new table at ``dest``, which must not overlap its ``sources``."""
    write_overwrite(apply_listing(history, listing, dim_department, effective), dest, sources=sources)
    return history.sparkSession.read.schema(HISTORY).parquet(dest)


def track_employee_departments_job(spark: SparkSession, root: str, effective="2025-06-15", dest=None) -> DataFrame:
    """Start the history from ``dim_employee`` and apply the HR listing ``hr_dim_employee`` to it."""
    t = Tables(spark, root)
    names = ("dim_employee", "hr_dim_employee", "dim_department")
    return track_employee_departments(
        first_history(t("dim_employee")), t("hr_dim_employee"), t("dim_department"), effective,
        dest or scratch_path(spark, "employee_departments"), sources=list(map(t.path, names)),
    )


def restate_department_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the hours before and after the transfers that the HR listing brings."""
    t = Tables(spark, root)
    return restate_department_hours(t("fact_employee_activity"), t("dim_date"), track_employee_departments_job(spark, root))


TRACK_EMPLOYEE_DEPARTMENTS_SQL = """
WITH new AS (
  SELECT l.employee_id, MIN(d.department_id) AS department_id
  FROM hr_dim_employee l JOIN dim_department d ON lower(trim(l.department)) = lower(trim(d.department_name))
  GROUP BY l.employee_id HAVING COUNT(DISTINCT d.department_id) = 1),
old AS (SELECT DISTINCT employee_id, department_id FROM dim_employee)
SELECT o.employee_id, o.department_id, CAST(NULL AS DATE) AS valid_from,
       CASE WHEN n.department_id IS NOT NULL AND o.department_id IS DISTINCT FROM n.department_id THEN DATE '2025-06-15' END AS valid_to
FROM old o LEFT JOIN new n USING (employee_id)
UNION ALL
SELECT n.employee_id, n.department_id, DATE '2025-06-15', NULL
FROM new n WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.employee_id = n.employee_id AND o.department_id = n.department_id)
"""

RESTATE_DEPARTMENT_HOURS_SQL = f"""
WITH versions AS ({TRACK_EMPLOYEE_DEPARTMENTS_SQL}),
a AS (
  SELECT f.employee_id, f.hours_worked, c.full_date AS day FROM (SELECT DISTINCT * FROM fact_employee_activity) f
  JOIN dim_date c USING (date_id) WHERE f.employee_id IS NOT NULL),
views AS (
  SELECT v.department_id, a.day, a.hours_worked, 1 AS "then", 0 AS now FROM a LEFT JOIN versions v
    ON v.employee_id = a.employee_id AND COALESCE(v.valid_from <= a.day, true) AND COALESCE(v.valid_to > a.day, true)
  UNION ALL
  SELECT v.department_id, a.day, a.hours_worked, 0, 1 FROM a LEFT JOIN versions v ON v.employee_id = a.employee_id AND v.valid_to IS NULL)
SELECT department_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(SUM("then") AS BIGINT) AS activities_then, SUM(hours_worked) FILTER ("then" = 1) AS hours_then,
       CAST(SUM(now) AS BIGINT) AS activities_now, SUM(hours_worked) FILTER (now = 1) AS hours_now
FROM views GROUP BY ALL
"""
