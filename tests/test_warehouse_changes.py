"""Department history, erasure, indexed lookups and the activity mart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger import schemas
from workledger.operators.joins import hot_keys, salted_join
from workledger.plans import history, lake_cleaning, lookups, mart, privacy, staffing
from workledger.sources import versions
from workledger.sources.tables import Tables

CASES = [
    (history.track_employee_departments_job, history.TRACK_EMPLOYEE_DEPARTMENTS_SQL),
    (privacy.erase_employees_job, privacy.ERASE_EMPLOYEES_SQL),
    (lookups.lookup_indexed_activities_job, lookups.LOOKUP_INDEXED_ACTIVITIES_SQL),
    (mart.build_activity_mart_job, mart.BUILD_ACTIVITY_MART_SQL),
    (history.restate_department_hours_job, history.RESTATE_DEPARTMENT_HOURS_SQL),
    (staffing.peak_staffing_by_location_job, staffing.PEAK_STAFFING_BY_LOCATION_SQL),
    (lake_cleaning.clean_lake_facts_job, lake_cleaning.CLEAN_LAKE_FACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_listings_end_and_start_versions(spark):
    departments = spark.createDataFrame([(1, "Sales"), (2, " SALES"), (3, "Research"), (4, "Law")], "department_id long, department_name string")
    old = spark.createDataFrame([(10, 4), (11, None), (12, 3), (13, 4), (14, 4), (15, 99)], "employee_id long, department_id long")
    listing = spark.createDataFrame(
        [(10, "research "), (11, "Law"), (12, "RESEARCH"), (13, "Sales"), (14, "Law"), (14, "Research"), (15, None), (16, "law"), (17, "unknown")],
        "employee_id long, department string",
    )
    first, day, later = history.first_history(old), dt.date(2025, 6, 15), dt.date(2025, 7, 1)
    once = history.apply_listing(first, listing, departments, "2025-06-15")
    assert set(spark_rows(once)) == {
        (10, 4, None, day), (10, 3, day, None),  # moved
        (11, None, None, day), (11, 4, day, None),  # had none
        (12, 3, None, None),  # stays
        (13, 4, None, None), (14, 4, None, None), (15, 99, None, None),  # ambiguous or unnamed
        (16, 4, day, None),  # new
    }
    assert_same_rows(spark_rows(history.apply_listing(once, listing, departments, "2025-06-15")), spark_rows(once))
    moved = spark.createDataFrame([(10, "Law")], "employee_id long, department string")
    again = history.apply_listing(once, moved, departments, later)
    assert {r for r in spark_rows(again) if r[0] == 10} == {(10, 4, None, day), (10, 3, day, later), (10, 4, later, None)}
    fact = spark.createDataFrame([(1, 10, 20250614, 2.0), (2, 10, 20250620, None), (3, 10, 20250701, 5.0), (4, None, 20250701, 5.0)],
                                 "activity_id long, employee_id long, date_id long, hours_worked double")
    days = spark.createDataFrame([(20250614, dt.date(2025, 6, 14)), (20250620, dt.date(2025, 6, 20)), (20250701, later)], "date_id long, full_date date")
    restated = history.restate_department_hours(fact, days, again)
    assert set(spark_rows(restated)) == {(4, 2025, 6, 1, 2.0, 2, 2.0), (3, 2025, 6, 1, None, 0, None), (4, 2025, 7, 1, 5.0, 1, 5.0)}


def test_erased_tables_are_adopted_together(spark, scratch, monkeypatch):
    t, store = Tables(spark, data_dir("odd")), os.path.join(scratch, "store")
    after = privacy.erase_employees(t, (7, 12), store)
    adopted = versions.current_version(spark, store)
    for name in privacy.OF_EMPLOYEES + privacy.OF_ACTIVITIES:
        assert after(name).filter("employee_id IN (7, 12)").count() == 0
    by_day = "SELECT department_id, date_id, SUM(hours_worked) FROM {t} GROUP BY ALL"
    for name in privacy.OF_ACTIVITIES:
        assert_same_rows(spark_rows(spark.sql(by_day, t=after(name))), spark_rows(spark.sql(by_day, t=t(name))))
    again = privacy.erase_employees(after, (7, 12), store)
    assert versions.current_version(spark, store) == again.root != adopted
    assert_same_rows(spark_rows(again("fact_employee_activity")), spark_rows(after("fact_employee_activity")))

    # A run that stops after two of the four tables.
    written = []

    def stop_halfway(root, name, *_):
        written.append(name)
        if len(written) == 3:
            raise OSError("made to stop")
        return os.path.join(root, name)

    monkeypatch.setattr(versions, "table_path", stop_halfway)
    with pytest.raises(OSError, match="made to stop"):
        privacy.erase_employees(again, (1,), store)
    monkeypatch.undo()
    assert versions.current_version(spark, store) == again.root
    assert again("dim_employee").filter("employee_id = 1").count() == Tables(spark, data_dir("odd"))("dim_employee").filter("employee_id = 1").count()


def test_lookups_read_few_files(spark, scratch):
    t = Tables(spark, data_dir("sf0.01"))
    fact, dest = t("fact_employee_activity"), os.path.join(scratch, "indexes")
    lookups.write_indexes(fact, dest, sources=[t.path("fact_employee_activity")], rows_per_file=1_000)
    for name, wanted in lookups.STANDARD_LOOKUPS.items():
        assert lookups.best_index(wanted) == name
        found = lookups.look_up(spark, dest, **wanted)
        files = found.select(F.input_file_name()).distinct().count()
        written = len(spark.read.parquet(f"{dest}/{name}").inputFiles())
        assert written >= 20 and files <= found.count() / 1_000 + 2.5, name
    assert lookups.best_index({"date_id", "project_id"}) == "idx_fact_project" and lookups.best_index({"comment"}) is None
    with pytest.raises(ValueError, match="no index"):
        lookups.look_up(spark, dest, comment="x")
    with pytest.raises(ValueError, match="overlaps"):
        lookups.write_indexes(fact, t.path("fact_employee_activity"), sources=[t.path("fact_employee_activity")])


def test_presence_is_shared_among_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(staffing, "ROWS_PER_TASK", 500)
    hours = spark.createDataFrame([(8, 12), (10, 14), (14, 16), (9, 11)], "first int, last int")  # overlapping, touching, covered
    moment = "make_timestamp_ntz(2025, 9, 5, {}, 0, 0)"
    fact = spark.range(1_000).crossJoin(hours).selectExpr(
        "id AS employee_id", "id % 3 AS location_id", f"{moment.format('first')} AS start_time", f"{moment.format('last')} AS end_time"
    )
    found = staffing.presence(fact)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 750
    stretches = {(r.begin.hour, r.end.hour) for r in found.filter("employee_id = 7").collect()}
    assert stretches == {(8, 12), (12, 14), (14, 16)} and sum(sizes) == 3_000
    peaks = {(r.location_id, r.peak_employees, r.peak_start.hour) for r in staffing.peak_staffing_by_location(fact).collect()}
    assert peaks == {(0, 334, 8), (1, 333, 8), (2, 333, 8)}


def test_mart_keeps_all_activities_and_hours(spark):
    t = Tables(spark, data_dir("odd"))
    wide = mart.activity_mart({name: t(name) for name in schemas.WAREHOUSE})
    fact = t("fact_employee_activity").dropDuplicates(["activity_id"])
    total = [F.count("*"), F.round(F.sum("hours_worked"), 6)]
    assert wide.agg(*total).first() == fact.agg(*total).first()


def test_outer_joins_spread_null_and_hot_keys(spark):
    fact = spark.range(4_000).select("id", F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 4 == 1, F.col("id")).otherwise(F.lit(1)).alias("k"))
    dim = spark.range(3_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(fact, dim, "k", "left", hot=hot_keys(fact, "k", fraction=1.0))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 1_000
        assert_same_rows(spark_rows(joined.select("id", "k", "v")), spark_rows(fact.join(dim, "k", "left").select("id", "k", "v")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cleaning_again_changes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    once = lake_cleaning.clean_facts(t("hr_fact_table"), t("dim_project")).checkpoint()
    assert_same_rows(spark_rows(lake_cleaning.clean_facts(once, t("dim_project"))), spark_rows(once))


def test_text_that_is_no_number_fails_the_unified_layout(spark, scratch):
    stored = os.path.join(scratch, "stored")
    spark.createDataFrame([("12", 3.5), (None, 1.0)], "employee_id string, hours double").write.parquet(f"{stored}/year=2022/month=1")
    rows = lake_cleaning.unify_lake_layouts(spark, stored, f"{scratch}/unified").select("employee_id", "hours_worked", "year", "month", "time_type")
    assert set(spark_rows(rows)) == {(12, 3.5, 2022, 1, None), (None, 1.0, 2022, 1, None)}
    spark.createDataFrame([("1.5", 1.0)], "employee_id string, hours double").write.parquet(f"{stored}/year=2022/month=2")
    with pytest.raises(Exception, match="employee_id is no bigint"):
        lake_cleaning.unify_lake_layouts(spark, stored, f"{scratch}/unified")
