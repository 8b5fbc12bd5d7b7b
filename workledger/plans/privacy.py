"""Erasing employees on request, in all tables that know them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.plans.maintenance import update_where
from workledger.sources.storage import scratch_path
from workledger.sources.tables import Tables
from workledger.sources.versions import write_version

#: Tables from which an employee's rows go, and those whose rows stay without the name.
OF_EMPLOYEES = ("dim_employee", "hr_dim_employee")
OF_ACTIVITIES = ("fact_employee_activity", "hr_fact_table")


def without_employees(tables: dict[str, DataFrame], employee_ids: Sequence[int]) -> dict[str, DataFrame]:
    """The four tables without these employees; hours and all other values of their activities stay.

    The warehouse fact's comment goes with the employee's id, as free text may name them.
    """
    named = F.coalesce(F.col("employee_id").isin(list(employee_ids)), F.lit(False))
    out = {name: tables[name].filter(~named) for name in OF_EMPLOYEES}
    for name in OF_ACTIVITIES:
        erased = [c for c in ("employee_id", "comment") if c in tables[name].columns]
        out[name] = update_where(tables[name], named, {c: F.lit(None).cast(tables[name].schema[c].dataType) for c in erased})
    return out


def erase_employees(t: Tables, employee_ids: Sequence[int], store: str) -> Tables:
    """Write the tables without these employees as one new version of ``store``, and return that version.

    All four tables are adopted together: until the last one is written,
    ``current_version(store)`` names the version before. Once the new version
    is in use, delete the old ones to complete the erasure.
    """
    names = OF_EMPLOYEES + OF_ACTIVITIES
    erased = without_employees({name: t(name) for name in names}, employee_ids)
    return Tables(t.spark, write_version(t.spark, store, erased, sources=[t.path(name) for name in names]))


def erase_employees_job(spark: SparkSession, root: str, employee_ids=(7, 12, 23), store=None) -> DataFrame:
    """The activity fact after three employees were erased."""
    return erase_employees(Tables(spark, root), employee_ids, store or scratch_path(spark, "erased"))("fact_employee_activity")


ERASE_EMPLOYEES_SQL = """
SELECT * REPLACE (
  CASE WHEN employee_id IN (7, 12, 23) THEN NULL ELSE employee_id END AS employee_id,
  CASE WHEN employee_id IN (7, 12, 23) THEN NULL ELSE comment END AS comment)
FROM fact_employee_activity
"""
