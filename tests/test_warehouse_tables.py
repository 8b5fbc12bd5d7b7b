"""Typed warehouse tables, guarded loads and the data generator."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger import schemas
from workledger.plans import generate as gen
from workledger.plans import warehouse_tables as wt
from workledger.sources.tables import Tables


def test_create_star_schema_describes_limits(spark, scratch):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    out = wt.create_star_schema(spark, os.path.join(scratch, "wh"), "wh_create",
                                {n: t(n).schema for n in schemas.WAREHOUSE})
    rows = {(r.table_name, r.column_name): r for r in out.collect()}
    assert len(rows) == sum(len(s.fields) for s in schemas.WAREHOUSE.values())
    assert rows[("fact_employee_activity", "comment")].max_length == 200
    assert rows[("fact_employee_activity", "start_time")].data_type == "timestamp_ntz"
    assert rows[("dim_employee", "employee_id")].nullable is False
    assert rows[("dim_employee", "last_name")].nullable is True
    assert spark.table("wh_create.dim_job").count() == 0
    too_long = spark.createDataFrame([(1, "x" * 101, "d")], "job_id long, job_title string, job_description string")
    with pytest.raises(Exception):
        too_long.write.insertInto("wh_create.dim_job")
    accented = spark.createDataFrame([(2, "Zarządca ąę", "d")], "job_id long, job_title string, job_description string")
    accented.write.insertInto("wh_create.dim_job")
    assert spark.table("wh_create.dim_job").collect()[0].job_title == "Zarządca ąę"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_dimension_tables_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(wt.load_dimension_tables_job(spark, root)), duck_rows(root, wt.LOAD_DIMENSION_TABLES_SQL))


def test_load_rejects_null_repeated_and_long_rows(spark, scratch):
    dim = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", None), (2, "c", None), (None, "d", None), (3, "e" * 101, None)],
        "department_id long, department_name string, description string",
    )
    wt.create_star_schema(spark, os.path.join(scratch, "wh"), "wh_load", {"dim_department": dim.schema})
    out = wt.load_dimension_tables(spark, {"dim_department": dim}, "wh_load", os.path.join(scratch, "q"))
    assert [tuple(r) for r in out.collect()] == [("dim_department", 5, 1, 4)]
    assert [r[0] for r in spark.table("wh_load.dim_department").collect()] == [1]
    reasons = sorted(r.reject_reason for r in spark.read.parquet(os.path.join(scratch, "q", "dim_department")).collect())
    assert reasons == ["department_name longer than 100", "null key", "repeated key", "repeated key"]


def test_loading_a_dimension_again_adds_nothing(spark, scratch):
    schema = "department_id long, department_name string, description string"
    first = spark.createDataFrame([(1, "a", None), (2, "b", None)], schema)
    more = spark.createDataFrame([(2, "b", None), (3, "c", None)], schema)
    wt.create_star_schema(spark, os.path.join(scratch, "wh"), "wh_again", {"dim_department": first.schema})
    for rows, counts in [(first, (2, 2, 0)), (first, (2, 0, 2)), (more, (2, 1, 1))]:
        out = wt.load_dimension_tables(spark, {"dim_department": rows}, "wh_again", os.path.join(scratch, "q"))
        assert [tuple(r)[1:] for r in out.collect()] == [counts]
    assert sorted(r[0] for r in spark.table("wh_again.dim_department").collect()) == [1, 2, 3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_activity_facts_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(wt.ingest_activity_facts_job(spark, root)), duck_rows(root, wt.INGEST_ACTIVITY_FACTS_SQL))


def _dims(spark, root):
    t = Tables(spark, root)
    return {name: t(name) for _, name, _ in gen.DRAWN_KEYS}


def test_generate_is_repeatable_at_any_partitioning(spark):
    dims = _dims(spark, data_dir("sf0.001"))
    a = gen.generate_activity(spark, dims, rows=3000, seed=42, as_of="2025-09-30 00:00:00", partitions=2)
    b = gen.generate_activity(spark, dims, rows=3000, seed=42, as_of="2025-09-30 00:00:00", partitions=5)
    assert_same_rows(spark_rows(a), spark_rows(b))
    c = gen.generate_activity(spark, dims, rows=3000, seed=43, as_of="2025-09-30 00:00:00", partitions=2)
    assert sorted(spark_rows(a)) != sorted(spark_rows(c))


def test_generated_values_follow_the_rules(spark):
    root = data_dir("odd")
    dims = _dims(spark, root)
    facts = gen.generate_activity(spark, dims, rows=20000, seed=42, as_of="2025-09-30 00:00:00")
    rows = facts.collect()
    assert sorted(r.activity_id for r in rows) == list(range(1, 20001))
    assert all(r.comment == f"Test data row #{r.activity_id - 1}" for r in rows)
    assert all(0 <= r.hours_worked <= 12 and round(r.hours_worked, 2) == r.hours_worked for r in rows)
    assert all(v is not None for r in rows for v in r)
    for col, dim, key in gen.DRAWN_KEYS:
        keys = {x[0] for x in dims[dim].select(key).collect() if x[0] is not None}
        drawn = {getattr(r, col) for r in rows}
        assert drawn <= keys
    shares = facts.groupBy("activity_type").count().collect()
    assert len(shares) == 4 and all(abs(r["count"] / 20000 - 0.25) < 0.02 for r in shares)
    midnight = dt.datetime(2025, 9, 30)
    assert {(r.start_time - midnight) // dt.timedelta(hours=1) for r in rows} == set(range(8, 16))
    assert {(r.end_time - midnight) // dt.timedelta(hours=1) for r in rows} == set(range(17, 25))


def test_calendar_generation(spark):
    cal = gen.generate_calendar(spark, "2025-09-30", days=1095)
    first = cal.agg(F.min("full_date"), F.max("full_date"), F.count("*")).first()
    assert str(first[0]) == "2022-10-02" and str(first[1]) == "2025-09-30" and first[2] == 1095
    assert cal.filter("date_id = 20240229").count() == 1
