"""Physical plans: broadcasts, pruning, join order and shuffles, not only equal rows."""

import os
import shutil

from tests.helpers import assert_same_rows, data_dir, spark_rows
from workledger.plans import extracts as ex
from workledger.plans import lake_reports as lr
from workledger.plans import warehouse_reports as wr
from workledger.sources.tables import scan_month_range


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_report_broadcasts_small_dimensions_and_prunes_columns(spark):
    df = lr.quarterly_department_hours_job(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    scans = [line for line in plan.splitlines() if "hr_fact_table" in line and "ReadSchema" in line]
    assert scans and all("hours_worked" in s and "project_code" not in s and "activity_type" not in s for s in scans)


def test_window_predicate_reaches_the_calendar_scan(spark):
    df = lr.monthly_activity_avg_hours_job(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), EqualTo(year,2023), EqualTo(month,5)" in plan


def test_joins_keep_the_written_order(spark):
    df = wr.completed_activity_details_job(spark, data_dir("sf0.01"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    outer = optimized.find("Join Inner, (department_id")
    inner = optimized.find("Join Inner, (employee_id")
    # The department join wraps the employee join, which runs first.
    assert 0 <= outer < inner


def test_recent_extract_prunes_month_folders(spark, scratch):
    root = data_dir("sf0.01")
    lake = os.path.join(scratch, "lake")
    ex.ingest_lake_facts(spark, os.path.join(root, "hr_fact_table.parquet"), lake)
    facts = scan_month_range(spark, lake, (2023, 6), (2025, 6))
    scan = [line for line in _plan(facts).splitlines() if "FileScan parquet" in line][0]
    partition_filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in partition_filters and "month" in partition_filters
    assert facts.select("year", "month").distinct().count() == 25


def test_rollup_aggregates_before_expanding(spark):
    df = wr.department_hours_rollup_job(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    expand_at = plan.find("Expand")
    # The Expand that builds the subtotal levels sits above an aggregate of the facts.
    assert expand_at >= 0 and "Aggregate" in plan[expand_at:]


def test_reports_read_a_partitioned_lake_like_flat_files(spark, scratch):
    """The lake fact landed in month folders gives the same reports, and one-month reports prune folders."""
    root = data_dir("sf0.01")
    lake = os.path.join(scratch, "lake")
    os.makedirs(lake)
    for name in ("hr_dim_date", "hr_dim_employee", "hr_dim_time_type", "dim_project", "dim_department"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), os.path.join(lake, f"{name}.parquet"))
    ex.ingest_lake_facts(spark, os.path.join(root, "hr_fact_table.parquet"), lake)
    for job in (lr.quarterly_department_hours_job, lr.monthly_activity_avg_hours_job, lr.enrich_month_narrow_job):
        assert_same_rows(spark_rows(job(spark, lake)), spark_rows(job(spark, root)))
    month = lr.monthly_activity_avg_hours_job(spark, lake)
    scans = [line for line in _plan(month).splitlines() if "FileScan parquet" in line and "hr_fact_table" in line]
    assert scans and all("PartitionFilters: [isnotnull(year" in s for s in scans)
