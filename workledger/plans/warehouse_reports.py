"""Reports over the warehouse star schema (``fact_employee_activity`` and its ``dim_*`` tables).

Department reports use the department the fact is charged to, not the
employee's home department. Repeated copies of an activity count each time
unless a report says otherwise. Text is compared exactly: case and spaces
matter, and NULL is a group of its own.

Each report is a function over DataFrames plus a ``*_job(spark, root)`` that
reads the tables with the standard parameters. The ``*_SQL`` constants state
the same results in SQL for checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.functions.dates import as_of_date, wall_clock
from workledger.operators.aggregates import aggregate_with_lookups, exceeds, ratio
from workledger.operators.joins import join_dimension, sized_broadcast
from workledger.plans.named_queries import call_named_query
from workledger.sources.storage import checkpointed, staged
from workledger.sources.tables import Tables

#: Hours above which an activity counts as long.
LONG_HOURS = 10.0
#: Start of the recent period of the long-activity report.
RECENT_SINCE = dt.datetime(2024, 1, 1)


def activities_by_status(fact: DataFrame, status: str = "Completed") -> DataFrame:
    """Activities whose status equals ``status`` exactly, through the named query."""
    return call_named_query(fact.sparkSession, "activities_by_status", fact=fact, status=status)


def project_avg_hours(fact: DataFrame, project_id: int = 1, overtime: bool = True) -> DataFrame:
    """Mean hours of one project's activities with the given overtime flag, through the named query."""
    return call_named_query(
        fact.sparkSession, "project_avg_hours", fact=fact, project_id=project_id, overtime=overtime
    )


def long_completed_by_department(
    fact: DataFrame, dim_department: DataFrame, *, above: float = LONG_HOURS, status: str = "Completed"
) -> DataFrame:
    """Count and mean hours of long activities with ``status``, per charged department.

    The filtered facts are staged as a snapshot for the report and dropped
    afterwards; the small result is checkpointed so it outlives the snapshot.
    """
    long_facts = fact.filter((F.col("hours_worked") > F.lit(above)) & (F.col("status") == F.lit(status)))
    with staged(long_facts.select("department_id", "hours_worked"), "tmp_long_completed") as snap:
        joined = join_dimension(snap, dim_department.select("department_id", "department_name"), "department_id")
        result = joined.groupBy("department_id", "department_name").agg(
            F.count(F.lit(1)).alias("total_activities"), F.avg("hours_worked").alias("avg_hours")
        )
        return checkpointed(result)


def long_by_department_project(
    fact: DataFrame,
    dim_department: DataFrame,
    dim_project: DataFrame,
    *,
    above: float = LONG_HOURS,
    since: dt.datetime = RECENT_SINCE,
) -> DataFrame:
    """Count and mean hours of long, recent activities per department name and project name.

    Grouping is by names, so departments or projects sharing a name merge.
    """
    recent = fact.filter((F.col("hours_worked") > F.lit(above)) & (F.col("start_time") >= wall_clock(since)))
    with staged(recent.select("department_id", "project_id", "hours_worked"), "tmp_long_recent") as snap:
        result = aggregate_with_lookups(
            snap,
            [
                (dim_department.select("department_id", "department_name"), "department_id"),
                (dim_project.select("project_id", "project_name"), "project_id"),
            ],
            ["department_name", "project_name"],
            {"activity_count": ("rows", None), "avg_hours": ("avg", "hours_worked")},
        )
        return checkpointed(result)


def completed_activity_details(
    fact: DataFrame, dim_employee: DataFrame, dim_department: DataFrame, *, status: str = "Completed"
) -> DataFrame:
    """Activities with ``status``, with the employee's first name and the charged department's name.

    The joins run in the written order, employee first; a chain of keyed
    joins keeps its order unless cost-based reordering is switched on.
    """
    kept = fact.filter(F.col("status") == F.lit(status)).select("activity_id", "employee_id", "department_id")
    out = join_dimension(kept, dim_employee.select("employee_id", "first_name"), "employee_id")
    out = join_dimension(out, dim_department.select("department_id", "department_name"), "department_id")
    return out.select("activity_id", "first_name", "department_name")


def activity_project_names(fact: DataFrame, dim_project: DataFrame, *, strategy: str | None = None) -> DataFrame:
    """Each activity's employee with its project's name.

    ``strategy`` forces the join algorithm (``"shuffle_hash"``, ``"merge"``,
    ``"broadcast"`` or the quadratic ``"shuffle_replicate_nl"``); every
    strategy gives the same rows.
    """
    out = join_dimension(
        fact.select("employee_id", "project_id"),
        dim_project.select("project_id", "project_name"),
        "project_id",
        strategy=strategy,
    )
    return out.select("employee_id", "project_name")


def preview_activities(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` activities with the smallest identity; each task keeps its own top ``n`` first."""
    return fact.orderBy("activity_id").limit(n)


def overtime_rate_by_department(fact: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Share of activities flagged overtime per charged department, among those with a flag."""
    counts = aggregate_with_lookups(
        fact.select("department_id", F.when(F.col("overtime"), F.lit(1)).alias("_overtime"), "overtime"),
        [(dim_department.select("department_id", "department_name"), "department_id")],
        ["department_id", "department_name"],
        {
            "activities": ("rows", None),
            "overtime_activities": ("count", "_overtime"),
            "flagged_activities": ("count", "overtime"),
        },
    )
    return counts.withColumn("overtime_rate", ratio(F.col("overtime_activities"), F.col("flagged_activities")))


def status_mix_by_project(fact: DataFrame) -> DataFrame:
    """Activities per project by exact status label, with all other labels counted apart."""
    status = F.col("status")
    counted = fact.filter(F.col("project_id").isNotNull()).groupBy("project_id").agg(
        F.count_if(status == "Completed").alias("completed"),
        F.count_if(status == "In Progress").alias("in_progress"),
        F.count_if(status == "Cancelled").alias("cancelled"),
        F.count_if(~F.coalesce(status.isin("Completed", "In Progress", "Cancelled"), F.lit(False))).alias(
            "other_status"
        ),
    )
    return counted


def hours_by_location(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Activities and hours per country and city of the activity's location."""
    return aggregate_with_lookups(
        fact.select("location_id", "hours_worked"),
        [(dim_location.select("location_id", "country", "city"), "location_id")],
        ["country", "city"],
        {"activity_count": ("rows", None), "total_hours": ("sum", "hours_worked")},
    )


def weekly_employee_hours(fact: DataFrame, dim_date: DataFrame, *, limit_hours: float = 40.0) -> DataFrame:
    """Hours per employee and ISO week, flagging weeks above ``limit_hours``."""
    weeks = dim_date.select(
        "date_id",
        F.extract(F.lit("YEAROFWEEK"), F.col("full_date")).cast("int").alias("iso_year"),
        F.weekofyear("full_date").cast("int").alias("iso_week"),
    )
    totals = aggregate_with_lookups(
        fact.filter(F.col("employee_id").isNotNull()).select("employee_id", "date_id", "hours_worked"),
        [(weeks, "date_id")],
        ["employee_id", "iso_year", "iso_week"],
        {"total_hours": ("sum", "hours_worked")},
    )
    return totals.withColumn("over_40", F.coalesce(exceeds(F.col("total_hours"), limit_hours), F.lit(False)))


def _named_department_months(fact: DataFrame, dim_department: DataFrame, dim_date: DataFrame, parts: list[str]) -> DataFrame:
    of_date = {"year": F.year("full_date"), "quarter": F.quarter("full_date"), "month": F.month("full_date")}
    cal = dim_date.select("date_id", *[of_date[p].alias(p) for p in parts])
    return aggregate_with_lookups(
        fact.select("department_id", "date_id", "hours_worked"),
        [(dim_department.select("department_id", "department_name"), "department_id"), (cal, "date_id")],
        ["department_name", *parts],
        {"total_hours": ("sum", "hours_worked"), "activity_count": ("rows", None)},
    )


def department_hours_rollup(fact: DataFrame, dim_department: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Hours by department name, year and quarter with subtotals per department-year, department and overall.

    Facts are first summed at the finest level; the rollup then runs over
    those few rows, so the fact is never expanded fourfold.
    """
    base = _named_department_months(fact, dim_department, dim_date, ["year", "quarter"])
    rolled = base.rollup("department_name", "year", "quarter").agg(
        F.sum("total_hours").alias("total_hours"),
        F.sum("activity_count").cast("bigint").alias("activity_count"),
        (F.grouping("department_name") + F.grouping("year") + F.grouping("quarter")).cast("int").alias("grouping_level"),
    )
    return rolled.select("grouping_level", "department_name", "year", "quarter", "total_hours", "activity_count")


def _department_months(fact: DataFrame, dim_department: DataFrame, dim_date: DataFrame) -> DataFrame:
    return _named_department_months(fact, dim_department, dim_date, ["year", "month"]).select(
        "department_name", "year", "month", F.col("total_hours").alias("month_hours")
    )


def year_to_date_department_hours(fact: DataFrame, dim_department: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly hours per department name with a running total within each calendar year."""
    monthly = _department_months(fact, dim_department, dim_date)
    # At most twelve rows per department and year.
    ytd = Window.partitionBy("department_name", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_hours", F.sum("month_hours").over(ytd))


def department_hours_mom_change(fact: DataFrame, dim_department: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly hours per department name next to the previous calendar month's.

    The previous month is found by a range frame over the month index, so a
    month without activity leaves a gap instead of pairing with an earlier
    month; the window spans one department's months only.
    """
    monthly = _department_months(fact, dim_department, dim_date).withColumn(
        "_m", F.col("year") * 12 + F.col("month")
    )
    previous = Window.partitionBy("department_name").orderBy("_m").rangeBetween(-1, -1)
    with_prev = monthly.withColumn("prev_month_hours", F.sum("month_hours").over(previous))
    return with_prev.select(
        "department_name",
        "year",
        "month",
        "month_hours",
        "prev_month_hours",
        (F.col("month_hours") - F.col("prev_month_hours")).alias("change"),
    )


def hours_by_job(fact: DataFrame, dim_job: DataFrame) -> DataFrame:
    """Hours and distinct employees per job title of the activity."""
    joined = join_dimension(
        fact.select("job_id", "employee_id", "hours_worked"), dim_job.select("job_id", "job_title"), "job_id"
    )
    return joined.groupBy("job_title").agg(
        F.sum("hours_worked").alias("total_hours"), F.count_distinct("employee_id").alias("distinct_employees")
    )


def project_staffing_by_quarter(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct employees and hours per project and calendar quarter."""
    cal = dim_date.select("date_id", F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"))
    joined = join_dimension(
        fact.filter(F.col("project_id").isNotNull()).select("project_id", "date_id", "employee_id", "hours_worked"),
        cal,
        "date_id",
    )
    return joined.groupBy("project_id", "year", "quarter").agg(
        F.count_distinct("employee_id").alias("distinct_employees"), F.sum("hours_worked").alias("total_hours")
    )


def _department_month_employees(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = dim_date.select("date_id", F.year("full_date").alias("year"), F.month("full_date").alias("month"))
    return join_dimension(fact.select("department_id", "date_id", "employee_id"), cal, "date_id")


def active_headcount_by_department_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct active employees per charged department and month."""
    return _department_month_employees(fact, dim_date).groupBy("department_id", "year", "month").agg(
        F.count_distinct("employee_id").alias("active_employees")
    )


def approx_active_headcount(fact: DataFrame, dim_date: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active employees per charged department and month (HyperLogLog++).

    Sketches merge across tasks without shuffling employee ids, so the cost
    stays flat however many employees a group has.
    """
    return _department_month_employees(fact, dim_date).groupBy("department_id", "year", "month").agg(
        F.approx_count_distinct("employee_id", rsd).alias("approx_active_employees")
    )


def approx_hours_median_by_department(fact: DataFrame, *, accuracy: int = 10000) -> DataFrame:
    """Approximate median hours per activity for each charged department (rank error about 1/accuracy)."""
    return fact.groupBy("department_id").agg(
        F.percentile_approx("hours_worked", 0.5, accuracy).alias("approx_median_hours")
    )


def audit_sample_activities(fact: DataFrame, *, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable random sample of activities for manual audit.

    Whether an activity is chosen depends only on the seed and its identity
    (a hash of both), so copies are chosen together and any partitioning
    gives the same sample.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("activity_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return fact.filter(draw < F.lit(fraction)).dropDuplicates(["activity_id"])


def inactive_employees(
    dim_employee: DataFrame, fact: DataFrame, dim_date: DataFrame, *, as_of: str | dt.date | None = None, days: int = 90
) -> DataFrame:
    """Employees with no activity dated in the ``days`` days ending on as_of, with their latest activity date."""
    end = as_of_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    cal = dim_date.filter(F.col("full_date") <= F.lit(end)).select("date_id", "full_date")
    dated = join_dimension(fact.select("employee_id", "date_id"), cal, "date_id")
    latest = dated.groupBy("employee_id").agg(F.max("full_date").alias("last_activity_date"))
    people = dim_employee.select("employee_id", "first_name", "last_name")
    out = people.join(latest, "employee_id", "left")
    return out.filter(
        F.col("last_activity_date").isNull() | (F.col("last_activity_date") < F.lit(start))
    ).select("employee_id", "first_name", "last_name", "last_activity_date")


def cross_department_activity(fact: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Activities charged to another department than the employee's home, per pair of departments."""
    charged = fact.select("employee_id", F.col("department_id").alias("charged_department_id"), "hours_worked")
    homes = dim_employee.select("employee_id", F.col("department_id").alias("home_department_id"))
    return aggregate_with_lookups(
        charged.filter(F.col("charged_department_id").isNotNull()),
        [(homes.filter(F.col("home_department_id").isNotNull()), "employee_id")],
        ["home_department_id", "charged_department_id"],
        {"activity_count": ("rows", None), "total_hours": ("sum", "hours_worked")},
        where=F.col("home_department_id") != F.col("charged_department_id"),
    )


def hours_outliers(fact: DataFrame, *, min_count: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Activities whose hours lie more than ``sigmas`` sample deviations from the employee's mean.

    Per-employee statistics are computed with partial aggregation and stored
    once, then joined back to the facts: broadcast when their size check
    passes, else by a shuffle join that salts the hot employees.
    """
    valued = fact.filter(F.col("employee_id").isNotNull() & F.col("hours_worked").isNotNull())
    stats = valued.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("hours_worked").alias("mean_hours"),
        F.stddev_samp("hours_worked").alias("stddev_hours"),
    ).filter((F.col("_n") >= min_count) & (F.col("stddev_hours") > 0)).drop("_n")
    joined = join_dimension(
        valued.select("activity_id", "employee_id", "hours_worked"), checkpointed(stats), "employee_id"
    )
    outliers = joined.filter(F.abs(F.col("hours_worked") - F.col("mean_hours")) > F.lit(sigmas) * F.col("stddev_hours"))
    return outliers.dropDuplicates(["activity_id"]).select(
        "activity_id", "employee_id", "hours_worked", "mean_hours", "stddev_hours"
    )


def hours_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Activities and hours per charged department and ISO weekday (1 = Monday) of the activity's date."""
    days = dim_date.select("date_id", (F.weekday("full_date") + 1).cast("int").alias("weekday"))
    return aggregate_with_lookups(
        fact.select("department_id", "date_id", "hours_worked"),
        [(days, "date_id")],
        ["department_id", "weekday"],
        {"activity_count": ("rows", None), "total_hours": ("sum", "hours_worked")},
    )


def employee_monthly_utilization(
    fact: DataFrame, dim_date: DataFrame, *, hours_per_day: float = 8.0
) -> DataFrame:
    """Hours per employee and calendar month against the month's working time.

    Working time is the number of Monday-to-Friday days of the month found
    in the calendar, times ``hours_per_day``; utilization is NULL when the
    month has no working day or the employee no hours.
    """
    cal = dim_date.select("date_id", "year", "month", "full_date")
    workdays = cal.groupBy("year", "month").agg(
        F.count_if(F.weekday("full_date") < 5).alias("workdays")
    )
    hours = aggregate_with_lookups(
        fact.filter(F.col("employee_id").isNotNull()).select("employee_id", "date_id", "hours_worked"),
        [(cal.select("date_id", "year", "month"), "date_id")],
        ["employee_id", "year", "month"],
        {"total_hours": ("sum", "hours_worked")},
    )
    out = hours.join(sized_broadcast(workdays), ["year", "month"])
    return out.select(
        "employee_id",
        "year",
        "month",
        "total_hours",
        F.col("workdays").cast("bigint").alias("workdays"),
        ratio(F.col("total_hours"), F.col("workdays") * F.lit(hours_per_day)).alias("utilization"),
    )


# ---------------------------------------------------------------------------
# Standard runs over a storage root.


def activities_by_status_job(spark: SparkSession, root: str, status="Completed"):
    return activities_by_status(Tables(spark, root)("fact_employee_activity"), status)


def project_avg_hours_job(spark: SparkSession, root: str, project_id=1, overtime=True):
    return project_avg_hours(Tables(spark, root)("fact_employee_activity"), project_id, overtime)


def long_completed_by_department_job(spark: SparkSession, root: str, above=LONG_HOURS, status="Completed"):
    t = Tables(spark, root)
    return long_completed_by_department(t("fact_employee_activity"), t("dim_department"), above=above, status=status)


def long_by_department_project_job(spark: SparkSession, root: str, above=LONG_HOURS, since=RECENT_SINCE):
    t = Tables(spark, root)
    return long_by_department_project(
        t("fact_employee_activity"), t("dim_department"), t("dim_project"), above=above, since=since
    )


def completed_activity_details_job(spark: SparkSession, root: str, status="Completed"):
    t = Tables(spark, root)
    return completed_activity_details(t("fact_employee_activity"), t("dim_employee"), t("dim_department"), status=status)


def activity_project_names_job(spark: SparkSession, root: str, strategy=None):
    t = Tables(spark, root)
    return activity_project_names(t("fact_employee_activity"), t("dim_project"), strategy=strategy)


def preview_activities_job(spark: SparkSession, root: str, n=20):
    return preview_activities(Tables(spark, root)("fact_employee_activity"), n)


def overtime_rate_by_department_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return overtime_rate_by_department(t("fact_employee_activity"), t("dim_department"))


def status_mix_by_project_job(spark: SparkSession, root: str):
    return status_mix_by_project(Tables(spark, root)("fact_employee_activity"))


def hours_by_location_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return hours_by_location(t("fact_employee_activity"), t("dim_location"))


def weekly_employee_hours_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return weekly_employee_hours(t("fact_employee_activity"), t("dim_date"))


def department_hours_rollup_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return department_hours_rollup(t("fact_employee_activity"), t("dim_department"), t("dim_date"))


def year_to_date_department_hours_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return year_to_date_department_hours(t("fact_employee_activity"), t("dim_department"), t("dim_date"))


def department_hours_mom_change_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return department_hours_mom_change(t("fact_employee_activity"), t("dim_department"), t("dim_date"))


def hours_by_job_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return hours_by_job(t("fact_employee_activity"), t("dim_job"))


def project_staffing_by_quarter_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return project_staffing_by_quarter(t("fact_employee_activity"), t("dim_date"))


def active_headcount_by_department_month_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return active_headcount_by_department_month(t("fact_employee_activity"), t("dim_date"))


def approx_active_headcount_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return approx_active_headcount(t("fact_employee_activity"), t("dim_date"))


def approx_hours_median_by_department_job(spark: SparkSession, root: str):
    return approx_hours_median_by_department(Tables(spark, root)("fact_employee_activity"))


def audit_sample_activities_job(spark: SparkSession, root: str, fraction=0.01, seed=7):
    return audit_sample_activities(Tables(spark, root)("fact_employee_activity"), fraction=fraction, seed=seed)


def inactive_employees_job(spark: SparkSession, root: str, as_of="2025-09-30", days=90):
    t = Tables(spark, root)
    return inactive_employees(t("dim_employee"), t("fact_employee_activity"), t("dim_date"), as_of=as_of, days=days)


def cross_department_activity_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return cross_department_activity(t("fact_employee_activity"), t("dim_employee"))


def hours_by_weekday_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return hours_by_weekday(t("fact_employee_activity"), t("dim_date"))


def employee_monthly_utilization_job(spark: SparkSession, root: str, hours_per_day=8.0):
    t = Tables(spark, root)
    return employee_monthly_utilization(t("fact_employee_activity"), t("dim_date"), hours_per_day=hours_per_day)


def hours_outliers_job(spark: SparkSession, root: str):
    return hours_outliers(Tables(spark, root)("fact_employee_activity"))


# ---------------------------------------------------------------------------
# The same results in SQL.

ACTIVITIES_BY_STATUS_SQL = """
SELECT activity_id, employee_id, project_id, status, hours_worked
FROM fact_employee_activity WHERE status = 'Completed'
"""

PROJECT_AVG_HOURS_SQL = """
SELECT project_id, AVG(hours_worked) AS avg_hours
FROM fact_employee_activity WHERE project_id = 1 AND overtime = true
GROUP BY project_id
"""

LONG_COMPLETED_BY_DEPARTMENT_SQL = """
SELECT f.department_id, d.department_name, COUNT(*) AS total_activities, AVG(f.hours_worked) AS avg_hours
FROM fact_employee_activity f JOIN dim_department d ON f.department_id = d.department_id
WHERE f.hours_worked > 10 AND f.status = 'Completed'
GROUP BY 1, 2
"""

LONG_BY_DEPARTMENT_PROJECT_SQL = """
SELECT d.department_name, p.project_name, COUNT(*) AS activity_count, AVG(f.hours_worked) AS avg_hours
FROM fact_employee_activity f
JOIN dim_department d ON f.department_id = d.department_id
JOIN dim_project p ON f.project_id = p.project_id
WHERE f.hours_worked > 10 AND f.start_time >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2
"""

COMPLETED_ACTIVITY_DETAILS_SQL = """
SELECT f.activity_id, e.first_name, d.department_name
FROM fact_employee_activity f
JOIN dim_employee e ON f.employee_id = e.employee_id
JOIN dim_department d ON f.department_id = d.department_id
WHERE f.status = 'Completed'
"""

ACTIVITY_PROJECT_NAMES_SQL = """
SELECT f.employee_id, p.project_name
FROM fact_employee_activity f JOIN dim_project p ON f.project_id = p.project_id
"""

PREVIEW_ACTIVITIES_SQL = """
SELECT * FROM fact_employee_activity ORDER BY activity_id LIMIT 20
"""

OVERTIME_RATE_BY_DEPARTMENT_SQL = """
SELECT f.department_id, d.department_name, COUNT(*) AS activities,
       COUNT(*) FILTER (WHERE f.overtime) AS overtime_activities,
       COUNT(f.overtime) AS flagged_activities,
       (COUNT(*) FILTER (WHERE f.overtime)) / NULLIF(COUNT(f.overtime), 0) AS overtime_rate
FROM fact_employee_activity f JOIN dim_department d ON f.department_id = d.department_id
GROUP BY 1, 2
"""

STATUS_MIX_BY_PROJECT_SQL = """
SELECT project_id,
       COUNT(*) FILTER (WHERE status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE status = 'In Progress') AS in_progress,
       COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Completed', 'In Progress', 'Cancelled')) AS other_status
FROM fact_employee_activity WHERE project_id IS NOT NULL
GROUP BY project_id
"""

HOURS_BY_LOCATION_SQL = """
SELECT l.country, l.city, COUNT(*) AS activity_count, SUM(f.hours_worked) AS total_hours
FROM fact_employee_activity f JOIN dim_location l ON f.location_id = l.location_id
GROUP BY 1, 2
"""

WEEKLY_EMPLOYEE_HOURS_SQL = """
SELECT f.employee_id, CAST(isoyear(d.full_date) AS INTEGER) AS iso_year, CAST(week(d.full_date) AS INTEGER) AS iso_week,
       SUM(f.hours_worked) AS total_hours, COALESCE(round(SUM(f.hours_worked), 6) > 40, false) AS over_40
FROM fact_employee_activity f JOIN dim_date d ON f.date_id = d.date_id
WHERE f.employee_id IS NOT NULL
GROUP BY 1, 2, 3
"""

DEPARTMENT_HOURS_ROLLUP_SQL = """
SELECT CAST(GROUPING(d.department_name) + GROUPING(c.year) + GROUPING(quarter(c.full_date)) AS INTEGER) AS grouping_level,
       d.department_name, c.year, CAST(quarter(c.full_date) AS INTEGER) AS quarter,
       SUM(f.hours_worked) AS total_hours, COUNT(*) AS activity_count
FROM fact_employee_activity f
JOIN dim_department d ON f.department_id = d.department_id
JOIN dim_date c ON f.date_id = c.date_id
GROUP BY ROLLUP (d.department_name, c.year, quarter(c.full_date))
"""

_DEPARTMENT_MONTHS_SQL = """
SELECT d.department_name, c.year, c.month, SUM(f.hours_worked) AS month_hours
FROM fact_employee_activity f
JOIN dim_department d ON f.department_id = d.department_id
JOIN dim_date c ON f.date_id = c.date_id
GROUP BY 1, 2, 3
"""

YEAR_TO_DATE_DEPARTMENT_HOURS_SQL = f"""
WITH m AS ({_DEPARTMENT_MONTHS_SQL})
SELECT *, SUM(month_hours) OVER (PARTITION BY department_name, year ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_hours
FROM m
"""

DEPARTMENT_HOURS_MOM_CHANGE_SQL = f"""
WITH m AS ({_DEPARTMENT_MONTHS_SQL})
SELECT a.department_name, a.year, a.month, a.month_hours, b.month_hours AS prev_month_hours,
       a.month_hours - b.month_hours AS change
FROM m a LEFT JOIN m b
  ON a.department_name IS NOT DISTINCT FROM b.department_name AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

HOURS_BY_JOB_SQL = """
SELECT j.job_title, SUM(f.hours_worked) AS total_hours, COUNT(DISTINCT f.employee_id) AS distinct_employees
FROM fact_employee_activity f JOIN dim_job j ON f.job_id = j.job_id
GROUP BY 1
"""

PROJECT_STAFFING_BY_QUARTER_SQL = """
SELECT f.project_id, c.year, CAST(quarter(c.full_date) AS INTEGER) AS quarter,
       COUNT(DISTINCT f.employee_id) AS distinct_employees, SUM(f.hours_worked) AS total_hours
FROM fact_employee_activity f JOIN dim_date c ON f.date_id = c.date_id
WHERE f.project_id IS NOT NULL
GROUP BY 1, 2, 3
"""

ACTIVE_HEADCOUNT_BY_DEPARTMENT_MONTH_SQL = """
SELECT f.department_id, c.year, c.month, COUNT(DISTINCT f.employee_id) AS active_employees
FROM fact_employee_activity f JOIN dim_date c ON f.date_id = c.date_id
GROUP BY 1, 2, 3
"""

INACTIVE_EMPLOYEES_SQL = """
WITH latest AS (
  SELECT f.employee_id, MAX(c.full_date) AS last_activity_date
  FROM fact_employee_activity f JOIN dim_date c ON f.date_id = c.date_id
  WHERE c.full_date <= DATE '2025-09-30'
  GROUP BY 1
)
SELECT e.employee_id, e.first_name, e.last_name, l.last_activity_date
FROM dim_employee e LEFT JOIN latest l ON e.employee_id = l.employee_id
WHERE l.last_activity_date IS NULL OR l.last_activity_date < DATE '2025-07-03'
"""

CROSS_DEPARTMENT_ACTIVITY_SQL = """
SELECT e.department_id AS home_department_id, f.department_id AS charged_department_id,
       COUNT(*) AS activity_count, SUM(f.hours_worked) AS total_hours
FROM fact_employee_activity f JOIN dim_employee e ON f.employee_id = e.employee_id
WHERE f.department_id IS NOT NULL AND e.department_id IS NOT NULL AND f.department_id <> e.department_id
GROUP BY 1, 2
"""

HOURS_OUTLIERS_SQL = """
WITH v AS (
  SELECT * FROM fact_employee_activity WHERE employee_id IS NOT NULL AND hours_worked IS NOT NULL
), s AS (
  SELECT employee_id, COUNT(*) AS n, AVG(hours_worked) AS mean_hours, STDDEV_SAMP(hours_worked) AS stddev_hours
  FROM v GROUP BY 1
)
SELECT DISTINCT v.activity_id, v.employee_id, v.hours_worked, s.mean_hours, s.stddev_hours
FROM v JOIN s ON v.employee_id = s.employee_id
WHERE s.n >= 30 AND s.stddev_hours > 0 AND abs(v.hours_worked - s.mean_hours) > 3 * s.stddev_hours
"""

HOURS_BY_WEEKDAY_SQL = """
SELECT f.department_id, CAST(isodow(c.full_date) AS INTEGER) AS weekday, COUNT(*) AS activity_count,
       SUM(f.hours_worked) AS total_hours
FROM fact_employee_activity f JOIN dim_date c ON f.date_id = c.date_id
GROUP BY 1, 2
"""

EMPLOYEE_MONTHLY_UTILIZATION_SQL = """
WITH w AS (
  SELECT year, month, COUNT(*) FILTER (WHERE isodow(full_date) <= 5) AS workdays FROM dim_date GROUP BY 1, 2
), h AS (
  SELECT f.employee_id, c.year, c.month, SUM(f.hours_worked) AS total_hours
  FROM fact_employee_activity f JOIN dim_date c ON f.date_id = c.date_id
  WHERE f.employee_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT h.employee_id, h.year, h.month, h.total_hours, w.workdays,
       h.total_hours / NULLIF(w.workdays * 8.0, 0) AS utilization
FROM h JOIN w ON h.year = w.year AND h.month = w.month
"""
