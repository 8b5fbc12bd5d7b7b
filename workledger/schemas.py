"""Declared schemas of the warehouse and lake tables.

Jobs read tables with these schemas instead of inferring them, so a file
whose column types drift fails the read rather than silently changing a
report.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACT_ACTIVITY = _struct(
    ("activity_id", _L),
    ("employee_id", _L),
    ("date_id", _L),
    ("project_id", _L),
    ("job_id", _L),
    ("department_id", _L),
    ("location_id", _L),
    ("time_type_id", _L),
    ("hours_worked", _D),
    ("activity_type", _S),
    ("status", _S),
    ("overtime", T.BooleanType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("comment", _S),
)

DIM_DATE = _struct(("date_id", _L), ("full_date", T.DateType()), ("year", _I), ("month", _I), ("day", _I))
DIM_EMPLOYEE = _struct(
    ("employee_id", _L), ("first_name", _S), ("last_name", _S), ("job_title", _S), ("department_id", _L)
)
DIM_DEPARTMENT = _struct(("department_id", _L), ("department_name", _S), ("description", _S))
DIM_LOCATION = _struct(("location_id", _L), ("city", _S), ("country", _S))
DIM_JOB = _struct(("job_id", _L), ("job_title", _S), ("job_description", _S))
DIM_PROJECT = _struct(("project_id", _L), ("project_code", _S), ("project_name", _S))
DIM_TIME_TYPE = _struct(("time_type_id", _L), ("time_type", _S))

LAKE_FACT = _struct(
    ("employee_id", _L),
    ("date_id", _L),
    ("hours_worked", _D),
    ("project_code", _S),
    ("activity_type", _S),
    ("project_id", _L),
    ("department_id", _L),
    ("time_type", _S),
    ("year", _I),
    ("month", _I),
)
LAKE_DIM_DATE = _struct(("date_id", _L), ("date", _S), ("year", _I), ("month", _I))
LAKE_DIM_EMPLOYEE = _struct(("employee_id", _L), ("department", _S))
LAKE_DIM_TIME_TYPE = _struct(("time_type_id", _S), ("time_type", _S))

#: Warehouse tables in load order: dimensions before the fact.
WAREHOUSE: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_employee": DIM_EMPLOYEE,
    "dim_department": DIM_DEPARTMENT,
    "dim_location": DIM_LOCATION,
    "dim_job": DIM_JOB,
    "dim_project": DIM_PROJECT,
    "dim_time_type": DIM_TIME_TYPE,
    "fact_employee_activity": FACT_ACTIVITY,
}

#: Lake tables. The lake also reads the warehouse's dim_project and dim_department.
LAKE: dict[str, T.StructType] = {
    "hr_fact_table": LAKE_FACT,
    "hr_dim_date": LAKE_DIM_DATE,
    "hr_dim_employee": LAKE_DIM_EMPLOYEE,
    "hr_dim_time_type": LAKE_DIM_TIME_TYPE,
    "dim_project": DIM_PROJECT,
    "dim_department": DIM_DEPARTMENT,
}

ALL_TABLES: dict[str, T.StructType] = {**WAREHOUSE, **LAKE}

#: Primary key of each warehouse table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in WAREHOUSE.items()}

#: Declared foreign keys of the fact: (constraint, fact column, dimension, dimension column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("fk_fact_employee", "employee_id", "dim_employee", "employee_id"),
    ("fk_fact_date", "date_id", "dim_date", "date_id"),
    ("fk_fact_project", "project_id", "dim_project", "project_id"),
    ("fk_fact_job", "job_id", "dim_job", "job_id"),
    ("fk_fact_department", "department_id", "dim_department", "department_id"),
    ("fk_fact_location", "location_id", "dim_location", "location_id"),
    ("fk_fact_time_type", "time_type_id", "dim_time_type", "time_type_id"),
]

#: Text limits of the warehouse columns, in characters (the NVARCHAR(n) sizes of the schema).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "dim_employee": {"first_name": 50, "last_name": 50, "job_title": 100},
    "dim_department": {"department_name": 100, "description": 150},
    "dim_location": {"city": 100, "country": 100},
    "dim_job": {"job_title": 100, "job_description": 150},
    "dim_project": {"project_code": 50, "project_name": 100},
    "dim_time_type": {"time_type": 50},
    "fact_employee_activity": {"activity_type": 50, "status": 50, "comment": 200},
    "dim_date": {},
}

#: Official labels of the fact's coded text columns.
STATUS_LABELS = ("Completed", "In Progress", "Cancelled")
ACTIVITY_TYPE_LABELS = ("Work", "Training", "Meeting", "Leave")
