"""Refreshes that touch only what changed, and reports on hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from workledger import schemas
from workledger.plans import extracts, generate, lake_reports, warehouse_reports
from workledger.plans.curated import Extract, refresh_curated_layer
from workledger.plans.month_sums import month_sums, refresh_month_sums

FACT = "employee_id long, date_id long, hours_worked double, project_code string, year int, month int"


def test_failed_extract_leaves_its_dataset_and_the_others_run(spark, scratch):
    raw, silver = f"{scratch}/raw", f"{scratch}/silver"
    spark.createDataFrame([(1, "a", "x"), (2, None, "y")], "id int, name string, `extra note` string").write.parquet(f"{raw}/one.parquet")
    spark.range(3).write.parquet(f"{raw}/two.parquet")
    rows = spark_rows(refresh_curated_layer(spark, raw, silver, [Extract("one"), Extract("two", where="id > 5")]))
    assert sorted(rows) == [("one", "extra note", 3, 2, 2), ("one", "id", 1, 2, 2), ("one", "name", 2, 2, 1), ("two", "id", 1, 0, 0)]
    with pytest.raises(ExceptionGroup, match="1 of 2 extracts failed"):
        refresh_curated_layer(spark, raw, silver, [Extract("one", ("unknown",)), Extract("two", where="id > 0")])
    curated = f"{silver}/selected_dim_table_columns"
    assert spark.read.parquet(f"{curated}/one").count() == 2 and spark.read.parquet(f"{curated}/two").count() == 2


def test_only_changed_folders_are_summed_anew(spark, scratch):
    store = f"{scratch}/store"

    def facts(rows):
        return spark.createDataFrame(rows, FACT)

    def summed():
        return {(r.year, r.month, r.employee_id): (r.hours_worked, r.valued) for r in month_sums(spark, store).collect()}

    refresh_month_sums(facts([(1, 20240101, 2.0, "p", 2024, 1), (1, 20240101, None, "p", 2024, 1), (2, 20240201, 3.0, "p", 2024, 2)]), store, sources=[])
    assert summed() == {(2024, 1, 1): (2.0, 1), (2024, 2, 2): (3.0, 1)}
    later = facts([(1, 20240101, 99.0, "p", 2024, 1), (3, 20240301, None, "p", 2024, 3)])
    for _ in range(2):  # a refresh can be repeated
        refresh_month_sums(later, store, [(2024, 2), (2024, 3)], sources=[])
        assert summed() == {(2024, 1, 1): (2.0, 1), (2024, 3, 3): (None, 0)}

    # Sums whose generation was never logged, as a stopped refresh leaves them, don't count.
    before = spark_rows(month_sums(spark, store))
    later.selectExpr("year", "month", "employee_id", "date_id", "project_code", "hours_worked", "1L AS valued").write.parquet(os.path.join(store, "sums", "generation=9"))
    assert_same_rows(spark_rows(month_sums(spark, store)), before)


def test_sync_rewrites_only_folders_that_differ(spark, scratch):
    lake = f"{scratch}/lake"

    def warehouse(*rows):
        given = spark.createDataFrame(rows, "activity_id long, date_id long, hours_worked double")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT_ACTIVITY if f.name not in given.columns]
        return given.select("*", *others)

    def files():
        return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(lake) for name in names if name.startswith("part-")}

    projects = spark.createDataFrame([], schemas.DIM_PROJECT)
    january, february, march = (1, 20240105, 2.0), (2, 20240205, 2.0), (3, 20240305, 2.0)
    extracts.publish_lake_facts(warehouse(january, february, (9, 20240205, 2.0), march), projects, lake, sources=[])
    before = files()
    for _ in range(2):
        rows = extracts.sync_lake_facts(warehouse(january, february, (4, 20240405, 1.0)), projects, lake, sources=[])
        assert sorted((r.date_id, r.hours_worked) for r in rows.collect()) == [(20240105, 2.0), (20240205, 2.0), (20240405, 1.0)]
        after = files()
        assert {f for f in before if "month=1/" in f} <= set(after) and not {f for f in before if "month=2/" in f} & set(after)
    assert extracts.sync_lake_facts(warehouse(january), projects, lake, sources=[]).count() == 1


def test_generated_activities_never_repeat_identities(spark, scratch):
    dims = {name: spark.range(1, 4).withColumnRenamed("id", key) for _, name, key in generate.DRAWN_KEYS}
    table = f"{scratch}/facts"
    generate.generate_activity_into(table, generate.generate_activity(spark, dims, rows=10, as_of="2025-01-01"))
    with pytest.raises(ValueError, match="first_id=11"):
        generate.generate_activity_into(table, generate.generate_activity(spark, dims, rows=10, as_of="2025-01-01"))
    more = generate.generate_activity(spark, dims, rows=10, as_of="2025-01-01", first_id=11)
    assert generate.generate_activity_into(table, more).select("activity_id").distinct().count() == 20


def test_wide_month_finds_all_attributes(spark):
    fact = spark.createDataFrame(
        [(1, 20230501, 2.0, "PRJ-1", "WORK", 5, 7, "x", 2023, 5), (1, 20230501, 2.0, "PRJ-1", "Work", 5, 7, "x", 2023, 5),
         (2, 20230501, 2.0, "PRJ-1", "WORK", 6, 7, "x", 2023, 5), (3, 20230501, 2.0, "PRJ-1", "WORK", 5, 7, "x", 2023, 6)],
        schemas.LAKE_FACT,
    )
    types = spark.createDataFrame([("W", "WORK")], schemas.LAKE_DIM_TIME_TYPE)
    projects = spark.createDataFrame([(5, "PRJ-5", "Bridge")], schemas.DIM_PROJECT)
    departments = spark.createDataFrame([(7, "Sales", None)], schemas.DIM_DEPARTMENT)
    rows = lake_reports.enrich_month_wide(fact, types, projects, departments, year=2023, month=5).collect()
    assert [tuple(r)[-6:] for r in rows] == [("W", "WORK", "PRJ-5", "Bridge", "Sales", None)] and rows[0].employee_id == 1


def test_inactive_employees_are_those_without_recent_activity(spark):
    people = spark.createDataFrame([(i, "Ann", "Lee", None, None) for i in range(1, 5)], schemas.DIM_EMPLOYEE)
    days = [dt.date(2025, 7, 2), dt.date(2025, 7, 3), dt.date(2025, 10, 1)]
    calendar = spark.createDataFrame([(i, day, day.year, day.month, day.day) for i, day in enumerate(days)], schemas.DIM_DATE)
    fact = spark.createDataFrame([(1, 0), (2, 0), (2, 1), (3, 2)], "employee_id long, date_id long")
    rows = warehouse_reports.inactive_employees(people, fact, calendar, as_of="2025-09-30", days=90).collect()
    assert {(r.employee_id, r.last_activity_date) for r in rows} == {(1, days[0]), (3, None), (4, None)}
