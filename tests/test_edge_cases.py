"""Hand-built inputs for the boundary cases of the reports: windows, NULLs, repeats and name clashes."""

import datetime as dt

import pytest

from workledger import schemas
from workledger.plans import lake_reports as lr
from workledger.plans import warehouse_reports as wr


def _lake(spark, facts):
    """Lake tables around the given facts (made up for the test)."""
    fact = spark.createDataFrame(
        [
            (e, d, h, code, "Work", None, None, "WORK", int(str(d)[:4]), int(str(d)[4:6]))
            for e, d, h, code in facts
        ],
        schemas.LAKE_FACT,
    )
    days = [dt.date(2023, 5, 1) + dt.timedelta(days=i) for i in range(800)]
    calendar = spark.createDataFrame(
        [(int(x.strftime("%Y%m%d")), x.isoformat(), x.year, x.month) for x in days], schemas.LAKE_DIM_DATE
    )
    # Employee 2 is listed twice; employee 9 has no row.
    employees = spark.createDataFrame([(1, "Ops"), (2, "Lab"), (2, "Lab"), (3, None)], schemas.LAKE_DIM_EMPLOYEE)
    projects = spark.createDataFrame(
        [(1, "PRJ-1", "Alpha"), (2, "PRJ-2", "Beta"), (3, "PRJ-3", "Alpha")], schemas.DIM_PROJECT
    )
    return fact, calendar, employees, projects


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_open_and_closed_windows(spark):
    facts = [(1, 20230531, 1.0, "PRJ-1"), (1, 20230601, 2.0, "PRJ-1"), (1, 20250630, 4.0, "PRJ-1"), (1, 20250701, 8.0, "PRJ-1")]
    fact, cal, emp, _ = _lake(spark, facts)
    open_window = lr.quarterly_department_hours(fact, cal, emp, as_of="2025-06-15")
    assert sum(r.total_hours_worked for r in open_window.collect()) == 14.0
    closed = lr.monthly_department_hours(fact, cal, emp, as_of="2025-06-15")
    assert sum(r.total_hours_worked for r in closed.collect()) == 6.0


def test_all_null_hours_sum_to_null_but_count(spark):
    fact, cal, emp, _ = _lake(spark, [(1, 20240105, None, "PRJ-1"), (1, 20240106, None, "PRJ-1")])
    out = lr.monthly_department_hours(fact, cal, emp, as_of="2025-06-15").collect()
    assert [(r.department, r.total_hours_worked, r.activity_count) for r in out] == [("Ops", None, 2)]


def test_unknown_code_counts_only_without_project_match(spark):
    fact, cal, emp, prj = _lake(spark, [(1, 20240105, 3.0, "PRJ-1"), (1, 20240105, 5.0, "prj-1"), (1, 20240105, 7.0, None)])
    everything = lr.quarterly_department_hours(fact, cal, emp, as_of="2025-06-15").collect()
    known = lr.quarterly_known_project_hours(fact, cal, emp, prj, as_of="2025-06-15").collect()
    assert [r.total_hours_worked for r in everything] == [15.0]
    assert [r.total_hours_worked for r in known] == [3.0]


def test_repeated_employee_rows_multiply_and_null_department_is_a_group(spark):
    fact, cal, emp, _ = _lake(spark, [(2, 20240105, 3.0, "PRJ-1"), (3, 20240105, 1.5, "PRJ-1"), (9, 20240105, 100.0, "PRJ-1")])
    out = {r.department: r.total_hours_worked for r in lr.quarterly_department_hours(fact, cal, emp, as_of="2025-06-15").collect()}
    assert out == {"Lab": 6.0, None: 1.5}


def test_overload_threshold_applies_per_project_name(spark):
    # Six hours on each of two names: not overloaded per name, overloaded in total.
    facts = [(1, 20240105, 6.0, "PRJ-1"), (1, 20240105, 6.0, "PRJ-2")]
    fact, cal, emp, prj = _lake(spark, facts)
    assert lr.overloaded_days(fact, cal, emp, prj, as_of="2025-06-15").count() == 0
    assert [r.daily_hours for r in lr.daily_overload_total(fact).collect()] == [12.0]
    # PRJ-1 and PRJ-3 share the name Alpha, so their hours add up.
    same_name = [(1, 20240105, 6.0, "PRJ-1"), (1, 20240105, 6.0, "PRJ-3")]
    fact, cal, emp, prj = _lake(spark, same_name)
    assert [r.daily_hours for r in lr.overloaded_days(fact, cal, emp, prj, as_of="2025-06-15").collect()] == [12.0]


def test_threshold_exactly_met_is_not_exceeded(spark):
    facts = [(1, 20240105, 3.3, "PRJ-1"), (1, 20240105, 3.3, "PRJ-1"), (1, 20240105, 3.4, "PRJ-1")]
    fact, *_ = _lake(spark, facts)
    assert lr.daily_overload_total(fact, above=10.0).count() == 0


def _warehouse_fact(spark, rows):
    base = dict(
        activity_id=None, employee_id=1, date_id=20240105, project_id=1, job_id=1, department_id=1, location_id=1,
        time_type_id=1, hours_worked=11.0, activity_type="Work", status="Completed", overtime=False,
        start_time=dt.datetime(2024, 1, 5, 8), end_time=dt.datetime(2024, 1, 5, 20), comment=None,
    )
    return spark.createDataFrame([tuple({**base, **r}[c] for c in schemas.FACT_ACTIVITY.names) for r in rows], schemas.FACT_ACTIVITY)


@pytest.fixture()
def shared_names(spark):
    departments = spark.createDataFrame([(1, "Ops", None), (2, "Ops", "second")], schemas.DIM_DEPARTMENT)
    projects = spark.createDataFrame([(1, "PRJ-1", "Alpha"), (2, "PRJ-2", "Beta")], schemas.DIM_PROJECT)
    return departments, projects


def test_departments_sharing_a_name(spark, shared_names):
    departments, projects = shared_names
    fact = _warehouse_fact(
        spark,
        [
            {"activity_id": 1, "department_id": 1, "project_id": 1},
            {"activity_id": 2, "department_id": 2, "project_id": 1},
            {"activity_id": 3, "department_id": 2, "project_id": 2, "status": "completed"},
            {"activity_id": 4, "department_id": 2, "project_id": 2, "status": "Completed "},
            {"activity_id": 5, "department_id": 1, "hours_worked": 10.0},
            {"activity_id": 6, "department_id": 1, "start_time": dt.datetime(2023, 12, 31, 23, 59, 59, 999999)},
        ],
    )
    by_id = _rows(wr.long_completed_by_department(fact, departments))
    assert [(r[0], r[1], r[2]) for r in by_id] == [(1, "Ops", 2), (2, "Ops", 1)]
    by_name = _rows(wr.long_by_department_project(fact, departments, projects))
    assert [(r[0], r[1], r[2]) for r in by_name] == [("Ops", "Alpha", 2), ("Ops", "Beta", 2)]


def test_status_matches_exactly(spark):
    fact = _warehouse_fact(
        spark, [{"activity_id": 1}, {"activity_id": 2, "status": "completed"}, {"activity_id": 3, "status": "Completed "}]
    )
    assert [r.activity_id for r in wr.activities_by_status(fact, "Completed").collect()] == [1]


def test_project_without_facts_gives_no_row(spark):
    fact = _warehouse_fact(spark, [{"activity_id": 1, "overtime": None}, {"activity_id": 2, "overtime": False}])
    assert wr.project_avg_hours(fact, 7, True).count() == 0
    assert [r.avg_hours for r in wr.project_avg_hours(fact, 1, False).collect()] == [11.0]


def test_trusting_folders_skips_old_folders_without_changing_results(spark):
    facts = [(1, 20230531, 1.0, "PRJ-1"), (1, 20230601, 2.0, "PRJ-1"), (1, 20250630, 4.0, "PRJ-1")]
    fact, cal, emp, prj = _lake(spark, facts)
    plain = lr.quarterly_department_hours(fact, cal, emp, as_of="2025-06-15")
    trusted = lr.quarterly_department_hours(fact, cal, emp, as_of="2025-06-15", trust_folders=True)
    assert _rows(plain) == _rows(trusted)
    assert "month" in trusted._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_previous_month_and_year_need_the_adjacent_period(spark):
    departments = spark.createDataFrame([(1, "Ops", None)], schemas.DIM_DEPARTMENT)
    days = [dt.date(2023, 12, 5), dt.date(2024, 1, 5), dt.date(2024, 3, 5)]
    calendar = spark.createDataFrame(
        [(int(d.strftime("%Y%m%d")), d, d.year, d.month, d.day) for d in days], schemas.DIM_DATE
    )
    fact = _warehouse_fact(
        spark, [{"activity_id": i, "date_id": int(d.strftime("%Y%m%d")), "hours_worked": float(i)} for i, d in enumerate(days, 1)]
    )
    rows = {(r.year, r.month): (r.prev_month_hours, r.change) for r in wr.department_hours_mom_change(fact, departments, calendar).collect()}
    # January follows December of the year before; March has no February to compare with.
    assert rows == {(2023, 12): (None, None), (2024, 1): (1.0, 1.0), (2024, 3): (None, None)}
    lake, *_ = _lake(spark, [(1, 20220105, 2.0, "PRJ-1"), (1, 20240105, 3.0, "PRJ-1"), (1, 20250105, 6.0, "PRJ-1")])
    yoy = {r.year: (r.prior_year_hours, r.change_ratio) for r in lr.project_hours_year_over_year(lake).collect()}
    assert yoy == {2022: (None, None), 2024: (None, None), 2025: (3.0, 1.0)}
