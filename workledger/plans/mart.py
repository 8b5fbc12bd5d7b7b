"""One wide table of activities for analysts, with every dimension's attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger import schemas
from workledger.operators.joins import join_dimension
from workledger.plans.maintenance import dedupe_activities
from workledger.sources.storage import scratch_path, write_overwrite
from workledger.sources.tables import Tables

COLUMNS = [
    "activity_id", "full_date", "employee_id", "first_name", "last_name", "home_department", "department_name",
    "project_code", "project_name", "job_title", "city", "country", "time_type", "activity_type", "status",
    "hours_worked", "overtime", "start_time", "end_time", "comment",
]


def official_label(raw: Column | str, labels: tuple[str, ...]) -> Column:
    """The label that ``raw`` equals without case and surrounding spaces; NULL if there is none."""
    known = F.create_map(*[F.lit(x) for label in labels for x in (label.lower(), label)])
    return F.try_element_at(known, F.lower(F.trim(raw)))


def activity_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """Every activity once, with the attributes of its seven dimensions.

    A NULL or unknown key leaves its dimension's columns NULL and keeps the
    activity, so that rows and hours equal those of the deduplicated fact.
    ``job_title`` is the activity's job, ``department_name`` the department
    charged and ``home_department`` the employee's own.
    """
    department = tables["dim_department"].select("department_id", "department_name")
    homes = department.withColumnRenamed("department_name", "home_department")
    employee = tables["dim_employee"].select("employee_id", "first_name", "last_name", "department_id")
    lookups = {
        "date_id": tables["dim_date"].select("date_id", "full_date"),
        "employee_id": join_dimension(employee, homes, "department_id", "left").drop("department_id"),
        "department_id": department,
        "project_id": tables["dim_project"],
        "job_id": tables["dim_job"].select("job_id", "job_title"),
        "location_id": tables["dim_location"],
        "time_type_id": tables["dim_time_type"],
    }
    wide = dedupe_activities(tables["fact_employee_activity"]).withColumns(
        {
            "activity_type": official_label("activity_type", schemas.ACTIVITY_TYPE_LABELS),
            "status": official_label("status", schemas.STATUS_LABELS),
        }
    )
    for key, dim in lookups.items():
        wide = join_dimension(wide, dim, key, "left")
    return wide.select(*COLUMNS)


def build_activity_mart(tables: dict[str, DataFrame], dest: str, *, sources: list[str]) -> DataFrame:
    """Write the wide table to ``dest``, which must not overlap its ``sources``, and return it."""
    mart = activity_mart(tables)
    write_overwrite(mart, dest, sources=sources)
    return mart.sparkSession.read.schema(mart.schema).parquet(dest)


def build_activity_mart_job(spark: SparkSession, root: str, dest=None) -> DataFrame:
    t = Tables(spark, root)
    return build_activity_mart(
        {name: t(name) for name in schemas.WAREHOUSE}, dest or scratch_path(spark, "activity_mart"),
        sources=[t.path(name) for name in schemas.WAREHOUSE],
    )


def _label_sql(column: str, labels: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)
    return f"CASE lower(trim(f.{column})) {cases} END AS {column}"


BUILD_ACTIVITY_MART_SQL = f"""
SELECT f.activity_id, c.full_date, f.employee_id, e.first_name, e.last_name, h.department_name AS home_department,
       d.department_name, p.project_code, p.project_name, j.job_title, l.city, l.country, t.time_type,
       {_label_sql("activity_type", schemas.ACTIVITY_TYPE_LABELS)}, {_label_sql("status", schemas.STATUS_LABELS)},
       f.hours_worked, f.overtime, f.start_time, f.end_time, f.comment
FROM (SELECT DISTINCT * FROM fact_employee_activity) f
LEFT JOIN dim_date c USING (date_id) LEFT JOIN dim_employee e ON e.employee_id = f.employee_id
LEFT JOIN dim_department h ON h.department_id = e.department_id LEFT JOIN dim_department d ON d.department_id = f.department_id
LEFT JOIN dim_project p ON p.project_id = f.project_id LEFT JOIN dim_job j ON j.job_id = f.job_id
LEFT JOIN dim_location l ON l.location_id = f.location_id LEFT JOIN dim_time_type t ON t.time_type_id = f.time_type_id
"""
