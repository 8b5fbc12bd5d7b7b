"""Reports over the raw lake layer: hours by department, project, period and employee.

All trailing-window reports share one matching rule: a fact joins the
calendar rows with its ``date_id`` whose date falls in the window, and the
employee rows with its ``employee_id``. Matching is inner, repeated
dimension rows multiply facts, and repeated facts count each time. The
department is the employee's raw department text; NULL is a group of its own.

Each report is a function over DataFrames, plus a ``*_job(spark, root)``
that reads the tables from a storage root with the standard parameters.
The ``*_SQL`` constants state the same results in plain SQL over the tables;
the tests run them in DuckDB to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.functions.dates import (
    as_of_date,
    date_from_key,
    key_month,
    key_year,
    month_end,
    parse_date,
    window_start,
)
from workledger.operators.aggregates import aggregate, aggregate_with_lookups, exceeds, ratio, settled
from workledger.operators.joins import join_star
from workledger.operators.ranking import consecutive_day_runs, top_k_with_ties
from workledger.sources.storage import refuse_overlap, scratch_path
from workledger.sources.tables import Tables, dated_within, filed_in_month, filed_in_months

#: Reporting date of the standard runs over the shipped tables.
STANDARD_AS_OF = "2025-06-15"
#: Length of the trailing window, in months before the as-of month.
TRAILING_MONTHS = 24
#: Month folder examined by the one-month reports.
SAMPLE_YEAR, SAMPLE_MONTH = 2023, 5
#: Daily hours above which an employee day counts as overloaded.
OVERLOAD_HOURS = 10.0


def lake_calendar(dim_date: DataFrame, *, lenient: bool = True) -> DataFrame:
    """The lake calendar with its text date parsed: ``date_id, date, year, month``."""
    return dim_date.select("date_id", parse_date("date", lenient).alias("date"), "year", "month")


def window_calendar(
    dim_date: DataFrame, as_of: str | dt.date | None, months: int, *, closed: bool = False, lenient: bool = True
) -> DataFrame:
    """Calendar days from the start of the trailing window on; with ``closed``, up to as_of's month end."""
    start = window_start(as_of, months)
    cal = lake_calendar(dim_date, lenient=lenient).filter(F.col("date") >= F.lit(start))
    if closed:
        cal = cal.filter(F.col("date") <= F.lit(month_end(as_of_date(as_of))))
    return cal


def recent_facts(
    fact: DataFrame, as_of: str | dt.date | None, months: int, trust_folders: bool = False
) -> DataFrame:
    """The facts a trailing window can use.

    By default every folder is read, because a fact's folder says nothing
    certain about its date. With ``trust_folders`` the caller asserts that
    no fact is filed in a month folder before its date's month (late rows
    only ever land in later folders); folders older than the window start
    are then never read.
    """
    if not trust_folders:
        return fact
    start = window_start(as_of, months)
    return fact.filter(filed_in_months((start.year, start.month), (9999, 12)))


def _employees(dim_employee: DataFrame) -> DataFrame:
    return dim_employee.select("employee_id", "department")


def quarterly_department_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Total hours per department, year and quarter since the window start (no upper bound)."""
    cal = window_calendar(dim_date, as_of, months).select(
        "date_id", F.year("date").alias("year"), F.quarter("date").alias("quarter")
    )
    return aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked"),
        [(cal, "date_id"), (_employees(dim_employee), "employee_id")],
        ["department", "year", "quarter"],
        {"total_hours_worked": ("sum", "hours_worked")},
    )


def quarterly_known_project_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Quarterly department hours of facts whose project code names a known project.

    A code held by several projects counts once per project, as a join does.
    """
    cal = window_calendar(dim_date, as_of, months).select(
        "date_id", F.year("date").alias("year"), F.quarter("date").alias("quarter")
    )
    return aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked", "project_code"),
        [(cal, "date_id"), (_employees(dim_employee), "employee_id"), (dim_project.select("project_code"), "project_code")],
        ["department", "year", "quarter"],
        {"total_hours_worked": ("sum", "hours_worked")},
    )


def department_project_avg_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Mean hours per activity for each department and project name; equal names merge."""
    cal = window_calendar(dim_date, as_of, months).select("date_id")
    return aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked", "project_code"),
        [
            (cal, "date_id"),
            (_employees(dim_employee), "employee_id"),
            (dim_project.select("project_code", "project_name"), "project_code"),
        ],
        ["department", "project_name"],
        {"avg_hours_worked": ("avg", "hours_worked")},
    )


def overloaded_days(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
    above: float = OVERLOAD_HOURS,
) -> DataFrame:
    """Employee days whose hours on one project name exceed ``above``.

    The threshold applies per project name: a day split across two names is
    compared with the threshold name by name.
    """
    cal = window_calendar(dim_date, as_of, months).select("date_id", "date")
    totals = aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked", "project_code"),
        [
            (cal, "date_id"),
            (_employees(dim_employee), "employee_id"),
            (dim_project.select("project_code", "project_name"), "project_code"),
        ],
        ["employee_id", "department", "project_name", "date"],
        {"daily_hours": ("sum", "hours_worked")},
    )
    return totals.filter(exceeds(F.col("daily_hours"), above))


def monthly_activity_avg_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    year: int = SAMPLE_YEAR,
    month: int = SAMPLE_MONTH,
) -> DataFrame:
    """Mean hours per department and activity type for the facts filed in one month folder.

    Facts dated in another month than their folder drop out, because the
    calendar is cut to the same month.
    """
    month_days = dim_date.filter(filed_in_month(year, month)).select("date_id")
    filed = fact.filter(filed_in_month(year, month)).select("employee_id", "date_id", "activity_type", "hours_worked")
    return aggregate_with_lookups(
        filed,
        [(month_days, "date_id"), (_employees(dim_employee), "employee_id")],
        ["department", "activity_type"],
        {"avg_hours_worked": ("avg", "hours_worked")},
    )


_FACT_COLUMNS = [
    "employee_id",
    "date_id",
    "hours_worked",
    "project_code",
    "activity_type",
    "project_id",
    "department_id",
    "time_type",
]


def enrich_month_wide(
    fact: DataFrame,
    dim_time_type: DataFrame,
    dim_project: DataFrame,
    dim_department: DataFrame,
    *,
    year: int = SAMPLE_YEAR,
    month: int = SAMPLE_MONTH,
    time_type_keys: tuple[str, str] = ("activity_type", "time_type"),
) -> DataFrame:
    """One month folder of facts with every time-type, project and department attribute.

    ``time_type_keys`` pairs a fact column with a time-type column; the
    default matches the activity type to the label text, exactly.
    """
    filed = fact.filter(filed_in_month(year, month)).select(*_FACT_COLUMNS)
    out = join_star(
        filed,
        [
            ("dim_time_type", dim_time_type.select("time_type_id", "time_type"), time_type_keys),
            ("dim_project", dim_project.select("project_id", "project_code", "project_name"), "project_id"),
            ("dim_department", dim_department.select("department_id", "department_name", "description"), "department_id"),
        ],
    )
    return out.select(
        *_FACT_COLUMNS,
        "time_type_id",
        "dim_time_type_time_type",
        "dim_project_project_code",
        "project_name",
        "department_name",
        "description",
    )


def enrich_month_narrow(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_project: DataFrame,
    dim_employee: DataFrame,
    dim_department: DataFrame,
    dim_time_type: DataFrame,
    *,
    year: int = SAMPLE_YEAR,
    month: int = SAMPLE_MONTH,
) -> DataFrame:
    """One month of facts labelled with calendar month, project name and department name.

    Facts must also find their employee and time type; every repeated match
    multiplies rows, as the joins do.
    """
    filed = fact.filter(filed_in_month(year, month)).select(*_FACT_COLUMNS)
    month_days = dim_date.filter(filed_in_month(year, month)).select("date_id", "month")
    out = join_star(
        filed,
        [
            ("hr_dim_date", month_days, "date_id"),
            ("dim_project", dim_project.select("project_code", "project_name"), "project_code"),
            ("hr_dim_employee", dim_employee.select("employee_id"), "employee_id"),
            ("dim_department", dim_department.select("department_id", "department_name"), "department_id"),
            ("hr_dim_time_type", dim_time_type.select("time_type"), "time_type"),
        ],
    )
    return out.select(*_FACT_COLUMNS, "month", "project_name", "department_name")


def top_employees_by_department(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
    k: int = 5,
) -> DataFrame:
    """The ``k`` employees with most hours per department over the trailing window, ties included."""
    cal = window_calendar(dim_date, as_of, months).select("date_id")
    totals = aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked"),
        [(cal, "date_id"), (_employees(dim_employee), "employee_id")],
        ["department", "employee_id"],
        {"total_hours": ("sum", "hours_worked")},
    ).filter(F.col("total_hours").isNotNull())
    ranked = top_k_with_ties(
        totals.withColumn("_settled", settled(F.col("total_hours"))),
        ["department"], "_settled", k, tie_break_cols=["employee_id"],
    )
    return ranked.select("department", "employee_id", "total_hours", "rank")


def monthly_department_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Hours and activities per department and month over the closed window ending with as_of's month."""
    cal = window_calendar(dim_date, as_of, months, closed=True).select(
        "date_id", F.year("date").alias("year"), F.month("date").alias("month")
    )
    return aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select("employee_id", "date_id", "hours_worked"),
        [(cal, "date_id"), (_employees(dim_employee), "employee_id")],
        ["department", "year", "month"],
        {"total_hours_worked": ("sum", "hours_worked"), "activity_count": ("rows", None)},
    )


def department_hours_share(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Each department's share of its quarter's hours over the trailing window."""
    quarterly = quarterly_department_hours(
        fact, dim_date, dim_employee, as_of=as_of, months=months, trust_folders=trust_folders
    )
    # One row per department and quarter: the window spans a quarter's departments only.
    quarter_total = F.sum("total_hours_worked").over(Window.partitionBy("year", "quarter"))
    return quarterly.withColumn("share", ratio(F.col("total_hours_worked"), quarter_total))


def daily_overload_total(fact: DataFrame, *, above: float = OVERLOAD_HOURS) -> DataFrame:
    """Employee days whose hours across all projects exceed ``above``."""
    days = fact.filter(F.col("employee_id").isNotNull() & F.col("date_id").isNotNull())
    totals = aggregate(days, ["employee_id", "date_id"], {"daily_hours": ("sum", "hours_worked")})
    return totals.filter(exceeds(F.col("daily_hours"), above))


def activity_type_mix_by_month(fact: DataFrame) -> DataFrame:
    """Rows and hours per month of the activity's date and raw activity type."""
    dated = fact.filter(F.col("date_id").isNotNull()).select(
        key_year("date_id").alias("year"), key_month("date_id").alias("month"), "activity_type", "hours_worked"
    )
    return aggregate(
        dated,
        ["year", "month", "activity_type"],
        {"row_count": ("rows", None), "total_hours": ("sum", "hours_worked")},
    )


def project_hours_year_over_year(fact: DataFrame) -> DataFrame:
    """Hours per project code and year, with the change from the year before."""
    dated = fact.filter(F.col("project_code").isNotNull() & F.col("date_id").isNotNull()).select(
        "project_code", key_year("date_id").alias("year"), "hours_worked"
    )
    yearly = aggregate(dated, ["project_code", "year"], {"total_hours": ("sum", "hours_worked")})
    # Exactly the year before: a range frame over the year, within one code's years.
    prior_year = Window.partitionBy("project_code").orderBy("year").rangeBetween(-1, -1)
    out = yearly.withColumn("prior_year_hours", F.sum("total_hours").over(prior_year))
    change = ratio(F.col("total_hours") - F.col("prior_year_hours"), F.col("prior_year_hours"))
    return out.select("project_code", "year", "total_hours", "prior_year_hours", change.alias("change_ratio"))


def overload_streaks(fact: DataFrame, *, above: float = OVERLOAD_HOURS, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive overloaded days per employee."""
    days = daily_overload_total(fact, above=above).select(
        "employee_id", date_from_key("date_id").alias("day"), "daily_hours"
    ).filter(F.col("day").isNotNull())
    runs = consecutive_day_runs(days, ["employee_id"], "day")
    streaks = runs.groupBy("employee_id", "_run").agg(
        F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("daily_hours").alias("total_hours"),
    )
    return streaks.filter(F.col("days") >= min_days).drop("_run")


def partition_profile(df: DataFrame, n: int = 8) -> DataFrame:
    """Rows per partition after spreading ``df`` evenly over ``n`` partitions, empty ones included."""
    spread = df.repartition(n)
    counts = spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))
    slots = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return slots.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def forecast_department_hours(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    history_quarters: int = 8,
) -> DataFrame:
    """Forecast the hours of the quarter after as_of's quarter, per department.

    The history is each department's totals for the ``history_quarters``
    complete quarters before as_of's quarter. A least-squares trend over the
    quarter index is extended to the target quarter; with one quarter of
    history the forecast is that quarter's total. Forecasts are not negative.
    """
    day = as_of_date(as_of)
    current = day.year * 4 + (day.month - 1) // 3
    first = current - history_quarters
    target = current + 1
    cal = lake_calendar(dim_date).select(
        "date_id", (F.year("date") * 4 + F.quarter("date") - 1).alias("quarter_index")
    ).filter(F.col("quarter_index").between(first, current - 1))
    history = aggregate_with_lookups(
        dated_within(fact, cal).select("employee_id", "date_id", "hours_worked"),
        [(cal, "date_id"), (_employees(dim_employee), "employee_id")],
        ["department", "quarter_index"],
        {"hours": ("sum", "hours_worked")},
    ).filter(F.col("hours").isNotNull())
    fit = history.groupBy("department").agg(
        F.count(F.lit(1)).alias("history_quarters"),
        F.regr_slope("hours", "quarter_index").alias("slope"),
        F.regr_intercept("hours", "quarter_index").alias("intercept"),
        F.avg("hours").alias("mean_hours"),
        F.max_by("hours", "quarter_index").alias("last_quarter_hours"),
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.lit(target), F.col("mean_hours"))
    return fit.select(
        "department",
        F.lit(target // 4).cast("int").alias("year"),
        F.lit(target % 4 + 1).cast("int").alias("quarter"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_hours"),
        F.col("history_quarters").cast("int").alias("history_quarters"),
        "last_quarter_hours",
    )


def employee_project_days(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    trust_folders: bool = False,
) -> DataFrame:
    """Hours per (employee, department, project name, date) over the trailing window, with row and hour counts.

    This is the common grain of the known-project reports: each of them is
    a small aggregation of these rows. ``fact`` may hold partial sums of
    hours; its column ``valued`` then tells how many hours each row adds up.
    """
    cal = window_calendar(dim_date, as_of, months).select("date_id", "date")
    summed = ["valued"] if "valued" in fact.columns else []
    return aggregate_with_lookups(
        dated_within(recent_facts(fact, as_of, months, trust_folders), cal).select(
            "employee_id", "date_id", "hours_worked", "project_code", *summed
        ),
        [
            (cal, "date_id"),
            (_employees(dim_employee), "employee_id"),
            (dim_project.select("project_code", "project_name"), "project_code"),
        ],
        ["employee_id", "department", "project_name", "date"],
        {"hours": ("sum", "hours_worked"), "valued": ("sum", "valued") if summed else ("count", "hours_worked")},
    )


def trailing_project_reports(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    dest_root: str,
    *,
    as_of: str | dt.date | None = None,
    months: int = TRAILING_MONTHS,
    above: float = OVERLOAD_HOURS,
    sources: list[str],
) -> dict[str, DataFrame]:
    """Write the three known-project reports from one shared, cached aggregate.

    The facts are joined and reduced once to employee-project-day totals,
    kept in memory and on disk while the quarterly totals, the
    department-project averages and the overloaded days are derived from
    them, and released afterwards. Returns each report as read back from
    ``<dest_root>/<report>``. A destination that overlaps one of ``sources``
    is refused before anything is written.
    """
    spark = fact.sparkSession
    refuse_overlap(spark, dest_root, sources)
    days = employee_project_days(fact, dim_date, dim_employee, dim_project, as_of=as_of, months=months)
    shared = days.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports = {
            "quarterly_known_project_hours": shared.groupBy(
                "department", F.year("date").alias("year"), F.quarter("date").alias("quarter")
            ).agg(F.sum("hours").alias("total_hours_worked")),
            "department_project_avg_hours": shared.groupBy("department", "project_name").agg(
                ratio(F.sum("hours"), F.sum("valued")).alias("avg_hours_worked")
            ),
            "overloaded_days": shared.filter(exceeds(F.col("hours"), above)).select(
                "employee_id", "department", "project_name", "date", F.col("hours").alias("daily_hours")
            ),
        }
        for name, report in reports.items():
            report.write.mode("overwrite").parquet(f"{dest_root.rstrip('/')}/{name}")
    finally:
        shared.unpersist()
    return {name: spark.read.parquet(f"{dest_root.rstrip('/')}/{name}") for name in reports}


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """The rows of all project reports in one table, named in ``report``; columns a report lacks are NULL."""
    hours = ("total_hours_worked", "avg_hours_worked", "daily_hours")
    parts = [
        rows.withColumnsRenamed({name: "hours" for name in hours}).withColumn("report", F.lit(report))
        for report, rows in reports.items()
    ]
    stacked = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select("report", "employee_id", "department", "project_name", "date", "year", "quarter", "hours")


# ---------------------------------------------------------------------------
# Standard runs over a storage root.


def _lake(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def quarterly_department_hours_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS):
    t = _lake(spark, root)
    return quarterly_department_hours(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), as_of=as_of, months=months
    )


def quarterly_known_project_hours_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS):
    t = _lake(spark, root)
    return quarterly_known_project_hours(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), t("dim_project"), as_of=as_of, months=months
    )


def department_project_avg_hours_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS):
    t = _lake(spark, root)
    return department_project_avg_hours(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), t("dim_project"), as_of=as_of, months=months
    )


def shared_trailing_project_reports_job(
    spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS, above=OVERLOAD_HOURS, dest=None
):
    t = _lake(spark, root)
    names = ("hr_fact_table", "hr_dim_date", "hr_dim_employee", "dim_project")
    return stack_reports(
        trailing_project_reports(
            *map(t, names), dest or scratch_path(spark, "project_reports"),
            as_of=as_of, months=months, above=above, sources=list(map(t.path, names)),
        )
    )


def overloaded_days_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS, above=OVERLOAD_HOURS):
    t = _lake(spark, root)
    return overloaded_days(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), t("dim_project"),
        as_of=as_of, months=months, above=above,
    )


def monthly_activity_avg_hours_job(spark: SparkSession, root: str, year=SAMPLE_YEAR, month=SAMPLE_MONTH):
    t = _lake(spark, root)
    return monthly_activity_avg_hours(t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), year=year, month=month)


def enrich_month_wide_job(spark: SparkSession, root: str, year=SAMPLE_YEAR, month=SAMPLE_MONTH):
    t = _lake(spark, root)
    return enrich_month_wide(
        t("hr_fact_table"), t("hr_dim_time_type"), t("dim_project"), t("dim_department"), year=year, month=month
    )


def enrich_month_narrow_job(spark: SparkSession, root: str, year=SAMPLE_YEAR, month=SAMPLE_MONTH):
    t = _lake(spark, root)
    return enrich_month_narrow(
        t("hr_fact_table"), t("hr_dim_date"), t("dim_project"), t("hr_dim_employee"), t("dim_department"),
        t("hr_dim_time_type"), year=year, month=month,
    )


def top_employees_by_department_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS, k=5):
    t = _lake(spark, root)
    return top_employees_by_department(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), as_of=as_of, months=months, k=k
    )


def monthly_department_hours_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS):
    t = _lake(spark, root)
    return monthly_department_hours(t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), as_of=as_of, months=months)


def department_hours_share_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, months=TRAILING_MONTHS):
    t = _lake(spark, root)
    return department_hours_share(t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), as_of=as_of, months=months)


def daily_overload_total_job(spark: SparkSession, root: str, above=OVERLOAD_HOURS):
    return daily_overload_total(_lake(spark, root)("hr_fact_table"), above=above)


def activity_type_mix_by_month_job(spark: SparkSession, root: str):
    return activity_type_mix_by_month(_lake(spark, root)("hr_fact_table"))


def project_hours_year_over_year_job(spark: SparkSession, root: str):
    return project_hours_year_over_year(_lake(spark, root)("hr_fact_table"))


def overload_streaks_job(spark: SparkSession, root: str, above=OVERLOAD_HOURS, min_days=3):
    return overload_streaks(_lake(spark, root)("hr_fact_table"), above=above, min_days=min_days)


def partition_profile_job(spark: SparkSession, root: str, n=8):
    return partition_profile(monthly_activity_avg_hours_job(spark, root), n)


def forecast_department_hours_job(spark: SparkSession, root: str, as_of=STANDARD_AS_OF, history_quarters=8):
    t = _lake(spark, root)
    return forecast_department_hours(
        t("hr_fact_table"), t("hr_dim_date"), t("hr_dim_employee"), as_of=as_of, history_quarters=history_quarters
    )


# ---------------------------------------------------------------------------
# The same results in SQL, for checking the plans above.

_LAKE_CAL = "(SELECT date_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM hr_dim_date)"

QUARTERLY_DEPARTMENT_HOURS_SQL = f"""
SELECT e.department, CAST(year(c.d) AS INTEGER) AS year, CAST(quarter(c.d) AS INTEGER) AS quarter,
       SUM(f.hours_worked) AS total_hours_worked
FROM hr_fact_table f
JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
WHERE c.d >= DATE '2023-06-01'
GROUP BY 1, 2, 3
"""

QUARTERLY_KNOWN_PROJECT_HOURS_SQL = f"""
SELECT e.department, CAST(year(c.d) AS INTEGER) AS year, CAST(quarter(c.d) AS INTEGER) AS quarter,
       SUM(f.hours_worked) AS total_hours_worked
FROM hr_fact_table f
JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
JOIN dim_project p ON f.project_code = p.project_code
WHERE c.d >= DATE '2023-06-01'
GROUP BY 1, 2, 3
"""

DEPARTMENT_PROJECT_AVG_HOURS_SQL = f"""
SELECT e.department, p.project_name, AVG(f.hours_worked) AS avg_hours_worked
FROM hr_fact_table f
JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
JOIN dim_project p ON f.project_code = p.project_code
WHERE c.d >= DATE '2023-06-01'
GROUP BY 1, 2
"""

OVERLOADED_DAYS_SQL = f"""
SELECT f.employee_id, e.department, p.project_name, c.d AS date, SUM(f.hours_worked) AS daily_hours
FROM hr_fact_table f
JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
JOIN dim_project p ON f.project_code = p.project_code
WHERE c.d >= DATE '2023-06-01'
GROUP BY 1, 2, 3, 4
HAVING round(SUM(f.hours_worked), 6) > 10
"""

SHARED_PROJECT_REPORTS_SQL = f"""
SELECT 'quarterly_known_project_hours' AS report, CAST(NULL AS BIGINT) AS employee_id, department,
       CAST(NULL AS VARCHAR) AS project_name, CAST(NULL AS DATE) AS date, year, quarter, total_hours_worked AS hours
FROM ({QUARTERLY_KNOWN_PROJECT_HOURS_SQL})
UNION ALL
SELECT 'department_project_avg_hours', NULL, department, project_name, NULL, NULL, NULL, avg_hours_worked
FROM ({DEPARTMENT_PROJECT_AVG_HOURS_SQL})
UNION ALL
SELECT 'overloaded_days', employee_id, department, project_name, date, NULL, NULL, daily_hours
FROM ({OVERLOADED_DAYS_SQL})
"""

MONTHLY_ACTIVITY_AVG_HOURS_SQL = """
SELECT e.department, f.activity_type, AVG(f.hours_worked) AS avg_hours_worked
FROM hr_fact_table f
JOIN (SELECT date_id FROM hr_dim_date WHERE year = 2023 AND month = 5) c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
WHERE f.year = 2023 AND f.month = 5
GROUP BY 1, 2
"""

ENRICH_MONTH_WIDE_SQL = """
SELECT f.employee_id, f.date_id, f.hours_worked, f.project_code, f.activity_type, f.project_id, f.department_id,
       f.time_type, t.time_type_id, t.time_type AS dim_time_type_time_type,
       p.project_code AS dim_project_project_code, p.project_name, d.department_name, d.description
FROM hr_fact_table f
JOIN hr_dim_time_type t ON f.activity_type = t.time_type
JOIN dim_project p ON f.project_id = p.project_id
JOIN dim_department d ON f.department_id = d.department_id
WHERE f.year = 2023 AND f.month = 5
"""

ENRICH_MONTH_NARROW_SQL = """
SELECT f.employee_id, f.date_id, f.hours_worked, f.project_code, f.activity_type, f.project_id, f.department_id,
       f.time_type, c.month, p.project_name, d.department_name
FROM hr_fact_table f
JOIN (SELECT date_id, month FROM hr_dim_date WHERE year = 2023 AND month = 5) c ON f.date_id = c.date_id
JOIN dim_project p ON f.project_code = p.project_code
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
JOIN dim_department d ON f.department_id = d.department_id
JOIN hr_dim_time_type t ON f.time_type = t.time_type
WHERE f.year = 2023 AND f.month = 5
"""

TOP_EMPLOYEES_BY_DEPARTMENT_SQL = f"""
WITH totals AS (
  SELECT e.department, f.employee_id, SUM(f.hours_worked) AS total_hours
  FROM hr_fact_table f
  JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
  JOIN hr_dim_employee e ON f.employee_id = e.employee_id
  WHERE c.d >= DATE '2023-06-01'
  GROUP BY 1, 2
  HAVING SUM(f.hours_worked) IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY department ORDER BY round(total_hours, 6) DESC) AS INTEGER) AS rank FROM totals
)
SELECT department, employee_id, total_hours, rank FROM ranked WHERE rank <= 5
"""

MONTHLY_DEPARTMENT_HOURS_SQL = f"""
SELECT e.department, CAST(year(c.d) AS INTEGER) AS year, CAST(month(c.d) AS INTEGER) AS month,
       SUM(f.hours_worked) AS total_hours_worked, COUNT(*) AS activity_count
FROM hr_fact_table f
JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
JOIN hr_dim_employee e ON f.employee_id = e.employee_id
WHERE c.d BETWEEN DATE '2023-06-01' AND DATE '2025-06-30'
GROUP BY 1, 2, 3
"""

DEPARTMENT_HOURS_SHARE_SQL = f"""
WITH q AS ({QUARTERLY_DEPARTMENT_HOURS_SQL})
SELECT department, year, quarter, total_hours_worked,
       total_hours_worked / NULLIF(SUM(total_hours_worked) OVER (PARTITION BY year, quarter), 0) AS share
FROM q
"""

DAILY_OVERLOAD_TOTAL_SQL = """
SELECT employee_id, date_id, SUM(hours_worked) AS daily_hours
FROM hr_fact_table
WHERE employee_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY 1, 2
HAVING round(SUM(hours_worked), 6) > 10
"""

ACTIVITY_TYPE_MIX_BY_MONTH_SQL = """
SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month, activity_type,
       COUNT(*) AS row_count, SUM(hours_worked) AS total_hours
FROM hr_fact_table
WHERE date_id IS NOT NULL
GROUP BY 1, 2, 3
"""

PROJECT_HOURS_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT project_code, CAST(date_id // 10000 AS INTEGER) AS year, SUM(hours_worked) AS total_hours
  FROM hr_fact_table
  WHERE project_code IS NOT NULL AND date_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.project_code, a.year, a.total_hours, b.total_hours AS prior_year_hours,
       (a.total_hours - b.total_hours) / NULLIF(b.total_hours, 0) AS change_ratio
FROM y a LEFT JOIN y b ON a.project_code = b.project_code AND b.year = a.year - 1
"""

OVERLOAD_STREAKS_SQL = """
WITH days AS (
  SELECT employee_id, CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day, SUM(hours_worked) AS h
  FROM hr_fact_table
  WHERE employee_id IS NOT NULL AND date_id IS NOT NULL
  GROUP BY employee_id, date_id
  HAVING round(SUM(hours_worked), 6) > 10
), valid AS (
  SELECT * FROM days WHERE day IS NOT NULL
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER) AS grp FROM valid
)
SELECT employee_id, MIN(day) AS streak_start, MAX(day) AS streak_end, CAST(COUNT(*) AS INTEGER) AS days,
       SUM(h) AS total_hours
FROM runs
GROUP BY employee_id, grp
HAVING COUNT(*) >= 3
"""

FORECAST_DEPARTMENT_HOURS_SQL = f"""
WITH history AS (
  SELECT e.department, CAST(year(c.d) * 4 + quarter(c.d) - 1 AS BIGINT) AS qi, SUM(f.hours_worked) AS hours
  FROM hr_fact_table f
  JOIN {_LAKE_CAL} c ON f.date_id = c.date_id
  JOIN hr_dim_employee e ON f.employee_id = e.employee_id
  WHERE year(c.d) * 4 + quarter(c.d) - 1 BETWEEN 2025 * 4 + 1 - 8 AND 2025 * 4 + 1 - 1
  GROUP BY 1, 2
  HAVING SUM(f.hours_worked) IS NOT NULL
), fit AS (
  SELECT department, COUNT(*) AS n, regr_slope(hours, qi) AS slope, regr_intercept(hours, qi) AS intercept,
         AVG(hours) AS mean_hours, arg_max(hours, qi) AS last_quarter_hours
  FROM history GROUP BY department
)
SELECT department, 2025 AS year, 3 AS quarter,
       greatest(COALESCE(intercept + slope * (2025 * 4 + 2), mean_hours), 0.0) AS forecast_hours,
       CAST(n AS INTEGER) AS history_quarters, last_quarter_hours
FROM fit
"""
