"""Data checks against the same results stated in SQL and run by DuckDB, plus hand-built edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_frames, duck_rows, spark_rows
from workledger.plans import checks as ck

CASES = [
    (ck.check_primary_keys_job, ck.CHECK_PRIMARY_KEYS_SQL),
    (ck.check_foreign_keys_job, ck.CHECK_FOREIGN_KEYS_SQL),
    (ck.warehouse_quality_report_job, ck.WAREHOUSE_QUALITY_REPORT_SQL),
    (ck.invalid_activity_times_job, ck.INVALID_ACTIVITY_TIMES_SQL),
    (ck.status_label_variants_job, ck.STATUS_LABEL_VARIANTS_SQL),
    (ck.calendar_gaps_job, ck.CALENDAR_GAPS_SQL),
    (ck.backdated_activities_job, ck.BACKDATED_ACTIVITIES_SQL),
    (ck.late_arrival_profile_job, ck.LATE_ARRIVAL_PROFILE_SQL),
    (ck.overlapping_activities_job, ck.OVERLAPPING_ACTIVITIES_SQL),
    (ck.employee_department_conflicts_job, ck.EMPLOYEE_DEPARTMENT_CONFLICTS_SQL),
    (ck.misfiled_lake_rows_job, ck.MISFILED_LAKE_ROWS_SQL),
    (ck.unknown_project_codes_job, ck.UNKNOWN_PROJECT_CODES_SQL),
    (ck.month_folder_coverage_job, ck.MONTH_FOLDER_COVERAGE_SQL),
    (ck.invalid_calendar_dates_job, ck.INVALID_CALENDAR_DATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def _shifts(spark, rows):
    return spark.createDataFrame(
        rows, "activity_id long, employee_id long, start_time timestamp_ntz, end_time timestamp_ntz"
    )


def test_overlap_touching_shifts_do_not_overlap(spark):
    t = dt.datetime
    fact = _shifts(
        spark,
        [
            (1, 7, t(2024, 1, 1, 8), t(2024, 1, 1, 12)),
            (2, 7, t(2024, 1, 1, 12), t(2024, 1, 1, 16)),  # starts exactly when 1 ends
            (3, 7, t(2024, 1, 1, 9), t(2024, 1, 2, 9)),  # spans two days and both others
            (3, 7, t(2024, 1, 1, 9), t(2024, 1, 2, 9)),  # a re-delivered copy counts once
            (4, 8, t(2024, 1, 1, 9), t(2024, 1, 1, 10)),  # another employee
            (5, 7, t(2024, 1, 1, 13), t(2024, 1, 1, 13)),  # empty shift is ignored
            (6, None, t(2024, 1, 1, 9), t(2024, 1, 1, 10)),
        ],
    )
    got = {r[0]: r[2] for r in ck.overlapping_activities(fact, bucket="hour").collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    got_day = {r[0]: r[2] for r in ck.overlapping_activities(fact, bucket="day").collect()}
    assert got_day == got
    salted = {r[0]: r[2] for r in ck.overlapping_activities(fact, max_broadcast_rows=0).collect()}
    assert salted == got


def test_overlaps_bring_the_shifts_of_an_employee_together_once(spark):
    # A pool account has a fifth of the shifts, many of them at the same time; some rows repeat or lack a value.
    shifts = spark.range(30_000).selectExpr(
        "id AS activity_id",
        "CASE WHEN id % 5 = 0 THEN -1 WHEN id % 97 = 0 THEN NULL ELSE pmod(hash(id), 400) END AS employee_id",
        "timestamp_ntz '2024-01-01 06:00:00' + make_dt_interval(id % 250, pmod(hash(id, 1), 20)) AS start_time",
    ).withColumn("end_time", F.expr("nullif(start_time, timestamp_ntz '2024-01-02 06:00:00') + make_dt_interval(0, pmod(activity_id, 9))"))
    fact = shifts.unionByName(shifts.filter("activity_id % 11 = 0"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = ck.overlapping_activities(fact)
        rows = spark_rows(found)
        nodes, moved = [found._jdf.queryExecution().executedPlan()], 0
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            written = node.metrics().get("shuffleRecordsWritten")
            moved += written.get().value() if written.isDefined() else 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 0 < moved < 4 * shifts.count()
    assert_same_rows(rows, duck_frames({"fact_employee_activity": fact.toPandas()}, ck.OVERLAPPING_ACTIVITIES_SQL))


def test_backdated_chunks_agree_with_single_chunk(spark):
    root = data_dir("odd")
    fact = ck.Tables(spark, root)("fact_employee_activity")
    small = spark_rows(ck.backdated_activities(fact, chunk_size=997))
    assert_same_rows(small, duck_rows(root, ck.BACKDATED_ACTIVITIES_SQL))


def test_foreign_keys_ignore_null_and_report_orphans(spark):
    fact = spark.createDataFrame(
        [(1, 10), (2, None), (3, 99), (4, 99)], "activity_id long, employee_id long"
    )
    dim = spark.createDataFrame([(10,)], "employee_id long")
    out = ck.check_foreign_keys(fact, {"dim_employee": dim}, [("fk_fact_employee", "employee_id", "dim_employee", "employee_id")])
    assert [tuple(r) for r in out.collect()] == [("fk_fact_employee", 99, 2)]


def test_invalid_calendar_dates_on_built_rows(spark):
    from workledger import schemas

    # Calendar rows made up for the test, most of them deliberately broken.
    cal = spark.createDataFrame(
        [
            (20240105, "2024-01-05", 2024, 1),  # clean
            (20240105, "2024-1-5", 2024, 1),  # not two-digit month and day
            (20240230, "2024-02-30", 2024, 2),  # not a calendar day
            (20240106, "x", 2024, 1),
            (20240107, "2024-01-06", 2024, 1),  # key disagrees
            (20240108, "2024-01-08", 2023, 1),  # year disagrees
            (20240109, "2024-01-09", 2024, None),  # month missing
        ],
        schemas.LAKE_DIM_DATE,
    )
    out = sorted((r.date, r.parsed_date) for r in ck.invalid_calendar_dates(cal).collect())
    assert out == sorted(
        [
            ("2024-1-5", None),
            ("2024-02-30", None),
            ("x", None),
            ("2024-01-06", dt.date(2024, 1, 6)),
            ("2024-01-08", dt.date(2024, 1, 8)),
            ("2024-01-09", dt.date(2024, 1, 9)),
        ]
    )


def test_calendar_gaps_on_built_rows(spark):
    from workledger import schemas

    days = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 8)]
    dim_date = spark.createDataFrame(
        [(int(d.strftime("%Y%m%d")), d, d.year, d.month, d.day) for d in days], schemas.DIM_DATE
    )
    hr_dim_date = spark.createDataFrame(
        [(20240101, "2024-01-01", 2024, 1), (20240103, "2024-01-03", 2024, 1), (20240199, "junk", 2024, 1)],
        schemas.LAKE_DIM_DATE,
    )
    out = sorted((r.table_name, r.missing_date.day) for r in ck.calendar_gaps(dim_date, hr_dim_date).collect())
    assert out == [("dim_date", 3), ("dim_date", 6), ("dim_date", 7), ("hr_dim_date", 2)]


def test_foreign_keys_of_a_dimension_are_read_from_it(spark):
    fact = spark.createDataFrame([(1,), (9,)], "employee_id long")
    dims = {
        "dim_employee": spark.createDataFrame([(1, 5), (2, None), (3, 6), (4, 6)], "employee_id long, department_id long"),
        "dim_department": spark.createDataFrame([(5,)], "department_id long"),
    }
    found = ck.check_foreign_keys(fact, dims, [
        ("fact employee", "employee_id", "dim_employee", "employee_id"),
        ("home department", "dim_employee.department_id", "dim_department", "department_id"),
    ])
    assert sorted(spark_rows(found)) == [("fact employee", 9, 1), ("home department", 6, 2)]


def test_quality_report_names_every_rule_of_empty_tables(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in ck.schemas.WAREHOUSE.items()}
    rows = spark_rows(ck.warehouse_quality_report(empty))
    assert len(rows) == 8 + 8 + 15 and all(r[3:] == (0, 0) for r in rows)
