"""Warehouse reports against the same results stated in SQL and run by DuckDB."""

import math

import pytest

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.plans import warehouse_reports as wr

CASES = [
    (wr.activities_by_status_job, wr.ACTIVITIES_BY_STATUS_SQL),
    (wr.project_avg_hours_job, wr.PROJECT_AVG_HOURS_SQL),
    (wr.long_completed_by_department_job, wr.LONG_COMPLETED_BY_DEPARTMENT_SQL),
    (wr.long_by_department_project_job, wr.LONG_BY_DEPARTMENT_PROJECT_SQL),
    (wr.completed_activity_details_job, wr.COMPLETED_ACTIVITY_DETAILS_SQL),
    (wr.activity_project_names_job, wr.ACTIVITY_PROJECT_NAMES_SQL),
    (wr.preview_activities_job, wr.PREVIEW_ACTIVITIES_SQL),
    (wr.overtime_rate_by_department_job, wr.OVERTIME_RATE_BY_DEPARTMENT_SQL),
    (wr.status_mix_by_project_job, wr.STATUS_MIX_BY_PROJECT_SQL),
    (wr.hours_by_location_job, wr.HOURS_BY_LOCATION_SQL),
    (wr.weekly_employee_hours_job, wr.WEEKLY_EMPLOYEE_HOURS_SQL),
    (wr.department_hours_rollup_job, wr.DEPARTMENT_HOURS_ROLLUP_SQL),
    (wr.year_to_date_department_hours_job, wr.YEAR_TO_DATE_DEPARTMENT_HOURS_SQL),
    (wr.department_hours_mom_change_job, wr.DEPARTMENT_HOURS_MOM_CHANGE_SQL),
    (wr.hours_by_job_job, wr.HOURS_BY_JOB_SQL),
    (wr.project_staffing_by_quarter_job, wr.PROJECT_STAFFING_BY_QUARTER_SQL),
    (wr.active_headcount_by_department_month_job, wr.ACTIVE_HEADCOUNT_BY_DEPARTMENT_MONTH_SQL),
    (wr.inactive_employees_job, wr.INACTIVE_EMPLOYEES_SQL),
    (wr.cross_department_activity_job, wr.CROSS_DEPARTMENT_ACTIVITY_SQL),
    (wr.hours_outliers_job, wr.HOURS_OUTLIERS_SQL),
    (wr.hours_by_weekday_job, wr.HOURS_BY_WEEKDAY_SQL),
    (wr.employee_monthly_utilization_job, wr.EMPLOYEE_MONTHLY_UTILIZATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_project_avg_hours_false_flag_selects_only_false_rows(spark):
    root = data_dir("odd")
    sql = """SELECT project_id, AVG(hours_worked) FROM fact_employee_activity
             WHERE project_id = 3 AND overtime = false GROUP BY project_id"""
    assert_same_rows(spark_rows(wr.project_avg_hours_job(spark, root, 3, False)), duck_rows(root, sql))


def test_named_query_rejects_wrong_type(spark):
    fact = spark.createDataFrame([(1, "Completed")], "activity_id long, status string")
    with pytest.raises(TypeError):
        wr.call_named_query(spark, "activities_by_status", fact=fact, status=1)


@pytest.mark.parametrize("strategy", ["shuffle_hash", "merge", "shuffle_replicate_nl", "broadcast"])
def test_join_strategies_give_same_rows(spark, strategy):
    root = data_dir("sf0.001")
    out = wr.activity_project_names_job(spark, root, strategy=strategy)
    plan = out._jdf.queryExecution().executedPlan().toString()
    expected_node = {
        "shuffle_hash": "ShuffledHashJoin",
        "merge": "SortMergeJoin",
        "shuffle_replicate_nl": "CartesianProduct",
        "broadcast": "BroadcastHashJoin",
    }[strategy]
    assert expected_node in plan
    assert_same_rows(spark_rows(out), duck_rows(root, wr.ACTIVITY_PROJECT_NAMES_SQL))


def test_approx_headcount_within_tolerance(spark):
    root = data_dir("sf0.01")
    approx = {(r[0], r[1], r[2]): r[3] for r in spark_rows(wr.approx_active_headcount_job(spark, root))}
    exact = {(r[0], r[1], r[2]): r[3] for r in duck_rows(root, wr.ACTIVE_HEADCOUNT_BY_DEPARTMENT_MONTH_SQL)}
    assert approx.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= math.ceil(0.05 * value)


def test_approx_median_rank_within_tolerance(spark):
    root = data_dir("odd")
    got = {r[0]: r[1] for r in spark_rows(wr.approx_hours_median_by_department_job(spark, root))}
    values = {}
    for dept, hours in duck_rows(root, "SELECT department_id, hours_worked FROM fact_employee_activity"):
        values.setdefault(dept, [])
        if hours is not None:
            values[dept].append(hours)
    assert got.keys() == values.keys()
    for dept, vals in values.items():
        if not vals:
            assert got[dept] is None
            continue
        vals.sort()
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[dept]]
        assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= math.ceil(0.01 * n)


def test_audit_sample_is_repeatable_and_sized(spark):
    root = data_dir("sf0.01")
    fact = wr.Tables(spark, root)("fact_employee_activity")
    a = wr.audit_sample_activities(fact)
    b = wr.audit_sample_activities(fact.repartition(13))
    ids_a = sorted(r[0] for r in a.select("activity_id").collect())
    ids_b = sorted(r[0] for r in b.select("activity_id").collect())
    assert ids_a == ids_b and len(ids_a) == len(set(ids_a))
    n = fact.select("activity_id").distinct().count()
    assert abs(len(ids_a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_named_query_binds_values_as_literals(spark):
    from workledger.plans.named_queries import call_named_query, register_named_query

    fact = spark.createDataFrame([(1, "Completed"), (2, "x' OR '1'='1")], "activity_id long, status string")
    register_named_query("ids_by_status", "SELECT activity_id FROM {fact} WHERE status = :status", {"status": str})
    # A made-up hostile value: pasted into the text it would change the query; bound, it matches only itself.
    hostile = call_named_query(spark, "ids_by_status", fact=fact, status="x' OR '1'='1")
    assert [r[0] for r in hostile.collect()] == [2]
    with pytest.raises(TypeError):
        call_named_query(spark, "ids_by_status", fact=fact)
