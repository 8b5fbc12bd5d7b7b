"""Extract and landing jobs: results against SQL, round trips, resumption and refusals."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.plans import extracts as ex
from workledger.sources.tables import Tables

CASES = [
    (ex.export_activity_structure_job, ex.ACTIVITY_STRUCTURE_SQL),
    (ex.backfill_activity_structure_job, ex.ACTIVITY_STRUCTURE_SQL),
    (ex.extract_dimension_job, ex.EXTRACT_DIMENSION_SQL),
    (ex.extract_recent_facts_job, ex.EXTRACT_RECENT_FACTS_SQL),
    (ex.ingest_lake_facts_job, ex.INGEST_LAKE_FACTS_SQL),
    (ex.publish_lake_facts_job, ex.PUBLISH_LAKE_FACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def _structure_inputs(spark, root):
    t = Tables(spark, root)
    return t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_time_type"), [t.path("hr_fact_table")]


def test_backfill_resumes_after_a_stop(spark, scratch):
    root = data_dir("sf0.001")
    fact, cal, types, sources = _structure_inputs(spark, root)
    dest = os.path.join(scratch, "structure")
    ex.backfill_activity_structure(fact, cal, types, dest, sources=sources, as_of="2025-06-15", max_steps=3)
    done = [n for n in os.listdir(os.path.join(dest, "_complete")) if not n.startswith(".")]
    assert len(done) == 3
    # A stop in the middle of the fourth month leaves a stray partial file behind.
    partial = os.path.join(dest, "year=2023", "month=9")
    os.makedirs(partial, exist_ok=True)
    spark.createDataFrame([(None, 1, 1.0, "X")], "date date, employee_id long, hours_worked double, time_type string") \
        .write.mode("append").parquet(partial)
    out = ex.backfill_activity_structure(fact, cal, types, dest, sources=sources, as_of="2025-06-15")
    assert_same_rows(spark_rows(out), duck_rows(root, ex.ACTIVITY_STRUCTURE_SQL))


def test_backfill_equals_the_export_when_calendar_columns_disagree(spark, scratch):
    fact = spark.createDataFrame(
        [(20240105, 1, "Work", 2.0), (20240106, 1, "Work", 3.0), (20240107, 2, "Work", 4.0)],
        "date_id long, employee_id long, activity_type string, hours_worked double",
    )
    cal = spark.createDataFrame(
        [(20240105, "2024-01-05", 2024, 1), (20240106, "2024-03-06", 2024, 1), (20240107, "2024-01-07", 2024, None)],
        "date_id long, date string, year int, month int",
    )
    types = spark.createDataFrame([("Work", "WORK")], "time_type_id string, time_type string")
    done = [
        spark_rows(write(fact, cal, types, os.path.join(scratch, write.__name__), sources=[], as_of="2024-06-15"))
        for write in (ex.export_activity_structure, ex.backfill_activity_structure)
    ]
    assert len(done[0]) == 3
    assert_same_rows(done[1], done[0])


def test_extracts_can_use_columns_that_no_schema_declares(spark, scratch):
    raw = os.path.join(scratch, "raw")
    days = spark.createDataFrame([(1, "x", 2024), (2, "y", 2024)], "date_id long, holiday string, year int")
    days.write.parquet(os.path.join(raw, "hr_dim_date.parquet"))
    out = ex.extract_dimension(spark, raw, scratch, "hr_dim_date", columns='["holiday"]', where="holiday > 'x'")
    assert spark_rows(out) == [("y",)]
    facts = spark.createDataFrame([(5, "a", 2024, 5)], "employee_id long, shift string, year int, month int")
    facts.write.parquet(os.path.join(raw, "hr_fact_table.parquet"))
    out = ex.extract_recent_facts(spark, raw, scratch, "activity", as_of="2024-06-15", columns='["shift"]')
    assert spark_rows(out) == [("a",)]


def test_export_replaces_months_absent_from_the_rerun(spark, scratch):
    root = data_dir("sf0.001")
    fact, cal, types, sources = _structure_inputs(spark, root)
    dest = os.path.join(scratch, "structure")
    ex.export_activity_structure(fact, cal, types, dest, sources=sources, as_of="2025-06-15")
    later = ex.export_activity_structure(fact, cal, types, dest, sources=sources, as_of="2025-09-15", months=1)
    months = {(r[0], r[1]) for r in later.select("year", "month").distinct().collect()}
    assert months and all((y, m) >= (2025, 8) for y, m in months)


def test_export_refuses_to_overwrite_its_input(spark):
    root = data_dir("sf0.001")
    fact, cal, types, sources = _structure_inputs(spark, root)
    with pytest.raises(ValueError):
        ex.export_activity_structure(fact, cal, types, sources[0], sources=sources, as_of="2025-06-15")


def test_extract_dimension_parameters(spark, scratch, caplog):
    root = data_dir("sf0.001")
    every = ex.extract_dimension(spark, root, scratch, "hr_dim_date", columns="", where="")
    assert every.count() == 1461 and len(every.columns) == 4
    # Malformed JSON is reported and then treated as "all columns".
    loose = ex.extract_dimension(spark, root, scratch, "hr_dim_date", columns="[date_id", where="year = 2023")
    assert len(loose.columns) == 4 and loose.count() == 365
    assert "not valid JSON" in caplog.text
    # The filter may use a column that is not kept.
    kept = ex.extract_dimension(spark, root, scratch, "hr_dim_date", columns='["date"]', where="month = 2")
    assert kept.columns == ["date"]
    with pytest.raises(AnalysisException):
        ex.extract_dimension(spark, root, scratch, "hr_dim_date", columns='["nope"]')
    with pytest.raises(ValueError):
        ex.extract_dimension(spark, root, scratch, "../hr_dim_date")


def test_extract_recent_facts_skips_missing_folders(spark, scratch):
    lake = os.path.join(scratch, "lake")
    landed = ex.ingest_lake_facts(spark, os.path.join(data_dir("sf0.001"), "hr_fact_table.parquet"), lake)
    assert not os.path.exists(os.path.join(lake, "hr_fact_table.parquet", "year=2025", "month=12"))
    out = ex.extract_recent_facts(spark, lake, scratch, "b", as_of="2025-12-15", months=5)
    expected = landed.filter("year = 2025 AND month >= 7").drop("year", "month")
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_ingest_rerun_replaces_only_present_months(spark, scratch):
    root = data_dir("sf0.001")
    source = os.path.join(root, "hr_fact_table.parquet")
    lake = os.path.join(scratch, "lake")
    first = ex.ingest_lake_facts(spark, source, lake).count()
    one_month = os.path.join(scratch, "one_month")
    spark.read.parquet(source).filter("year = 2023 AND month = 5").write.parquet(one_month)
    again = ex.ingest_lake_facts(spark, one_month, lake)
    assert again.count() == first


def test_assign_activity_ids_dense_and_ordered(spark):
    root = data_dir("odd")
    fact = Tables(spark, root)("hr_fact_table")
    out = ex.assign_activity_ids(fact, start=101)
    rows = sorted(spark_rows(out), key=lambda r: r[-1])
    ids = [r[-1] for r in rows]
    assert ids == list(range(101, 101 + len(ids)))
    keys = [(r[8], r[9], -1 if r[1] is None else r[1]) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows([r[:-1] for r in rows], spark_rows(fact))


def test_assign_ids_split_large_groups(spark):
    fact = spark.createDataFrame([(i % 3, i) for i in range(50)], "g int, v int")
    out = ex.assign_dense_ids(fact, [fact.g], start=1, id_col="id", rows_per_slice=4)
    rows = sorted(spark_rows(out), key=lambda r: r[-1])
    assert [r[-1] for r in rows] == list(range(1, 51))
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_export_fails_on_a_calendar_text_that_is_not_a_date(spark, scratch):
    from workledger import schemas

    root = data_dir("sf0.001")
    fact, _, types, sources = _structure_inputs(spark, root)
    # A calendar row made up for the test with a malformed date text.
    broken = spark.createDataFrame([(20240105, "2024-01-05", 2024, 1), (20240106, "2024/01/06", 2024, 1)], schemas.LAKE_DIM_DATE)
    with pytest.raises(Exception, match="does not parse"):
        ex.export_activity_structure(fact, broken, types, os.path.join(scratch, "out"), sources=sources, as_of="2025-06-15")


def test_strict_recent_extract_reports_missing_folders(spark, scratch):
    lake = os.path.join(scratch, "lake")
    ex.ingest_lake_facts(spark, os.path.join(data_dir("sf0.001"), "hr_fact_table.parquet"), lake)
    with pytest.raises(FileNotFoundError):
        ex.extract_recent_facts(spark, lake, scratch, "b", as_of="2025-12-15", months=5, strict=True)
    assert ex.extract_recent_facts(spark, lake, scratch, "b", as_of="2025-09-15", months=5, strict=True).count() > 0
