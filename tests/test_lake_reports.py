"""Lake reports against the same results stated in SQL and run by DuckDB."""

import pytest

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.plans import lake_reports as lr

CASES = [
    (lr.quarterly_department_hours_job, lr.QUARTERLY_DEPARTMENT_HOURS_SQL),
    (lr.quarterly_known_project_hours_job, lr.QUARTERLY_KNOWN_PROJECT_HOURS_SQL),
    (lr.department_project_avg_hours_job, lr.DEPARTMENT_PROJECT_AVG_HOURS_SQL),
    (lr.overloaded_days_job, lr.OVERLOADED_DAYS_SQL),
    (lr.shared_trailing_project_reports_job, lr.SHARED_PROJECT_REPORTS_SQL),
    (lr.monthly_activity_avg_hours_job, lr.MONTHLY_ACTIVITY_AVG_HOURS_SQL),
    (lr.enrich_month_wide_job, lr.ENRICH_MONTH_WIDE_SQL),
    (lr.enrich_month_narrow_job, lr.ENRICH_MONTH_NARROW_SQL),
    (lr.top_employees_by_department_job, lr.TOP_EMPLOYEES_BY_DEPARTMENT_SQL),
    (lr.monthly_department_hours_job, lr.MONTHLY_DEPARTMENT_HOURS_SQL),
    (lr.department_hours_share_job, lr.DEPARTMENT_HOURS_SHARE_SQL),
    (lr.daily_overload_total_job, lr.DAILY_OVERLOAD_TOTAL_SQL),
    (lr.activity_type_mix_by_month_job, lr.ACTIVITY_TYPE_MIX_BY_MONTH_SQL),
    (lr.project_hours_year_over_year_job, lr.PROJECT_HOURS_YEAR_OVER_YEAR_SQL),
    (lr.overload_streaks_job, lr.OVERLOAD_STREAKS_SQL),
    (lr.forecast_department_hours_job, lr.FORECAST_DEPARTMENT_HOURS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_forecast_extends_a_linear_trend(spark):
    """A department whose hours grow by 10 a quarter is forecast to keep growing."""
    import datetime as dt

    from workledger import schemas

    facts, days = [], []
    for i, (year, month) in enumerate([(2024, 1), (2024, 4), (2024, 7), (2024, 10), (2025, 1)]):
        facts.append((1, year * 10000 + month * 100 + 5, 100.0 + 10 * i, None, "Work", None, None, "WORK", year, month))
        d = dt.date(year, month, 5)
        days.append((year * 10000 + month * 100 + 5, d.isoformat(), year, month))
    fact = spark.createDataFrame(facts, schemas.LAKE_FACT)
    cal = spark.createDataFrame(days, schemas.LAKE_DIM_DATE)
    emp = spark.createDataFrame([(1, "Ops")], schemas.LAKE_DIM_EMPLOYEE)
    out = lr.forecast_department_hours(fact, cal, emp, as_of="2025-06-15").collect()
    assert [(r.department, r.year, r.quarter, r.history_quarters) for r in out] == [("Ops", 2025, 3, 5)]
    assert abs(out[0].forecast_hours - 160.0) < 1e-6 and out[0].last_quarter_hours == 140.0
