"""Data checks: keys, labels, calendars, timing and filing of activities.

Parquet tables enforce no primary or foreign keys, so these jobs report the
rows that break them instead. Each check scans its inputs once, aggregates
partially before any shuffle, and returns only the offending keys or rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger import schemas
from workledger.functions.dates import (
    as_of_date,
    date_from_key,
    date_key,
    key_month,
    key_year,
    parse_date,
    parse_date_strict_text,
)
from workledger.operators.joins import HOT_KEY_SHARE, hot_keys, salted_join, sized_broadcast
from workledger.sources.storage import checkpointed
from workledger.sources.tables import Tables, filed_in_months, month_keys

#: Days an activity may be dated before already loaded ones without counting as backdated.
BACKDATE_GRACE_DAYS = 31


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary-key values of each table (its first column), with their row counts.

    The key columns of all tables are stacked into one (table, key) column
    pair and counted in a single aggregation, with partial counts per task.
    """
    keys = _union_all(
        [
            df.select(
                F.lit(name).alias("table_name"),
                F.col(schemas.PRIMARY_KEYS.get(name, df.columns[0])).cast("bigint").alias("key_value"),
            )
            for name, df in tables.items()
        ]
    )
    counts = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | F.col("key_value").isNull())


def check_foreign_keys(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    relationships: list[tuple[str, str, str, str]] | None = None,
) -> DataFrame:
    """Non-NULL key values absent from their dimension, per relationship, with row counts.

    A relationship is (constraint, column, dimension, dimension column). The
    column is the fact's, or that of a dimension if written as
    ``dimension.column``. Each table is read once: its keys are unpivoted
    into one (constraint, value) column pair, counted per distinct value, and
    only those distinct values are matched against the dimension keys.
    """
    rels = relationships if relationships is not None else schemas.FOREIGN_KEYS
    keys: dict[str, list[str]] = {}
    for name, column, _, _ in rels:
        table, _, own = column.rpartition(".")
        keys.setdefault(table, []).append(f"'{name}', CAST(`{own}` AS BIGINT)")
    unpivoted = _union_all(
        [
            (dims[table] if table else fact).selectExpr(f"stack({len(own)}, {', '.join(own)}) AS (constraint_name, key_value)")
            for table, own in keys.items()
        ]
    )
    values = unpivoted.filter(F.col("key_value").isNotNull()).groupBy("constraint_name", "key_value").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    known = _union_all(
        [
            dims[dim].select(F.lit(name).alias("constraint_name"), F.col(dim_col).cast("bigint").alias("key_value"))
            for name, _, dim, dim_col in rels
        ]
    ).filter(F.col("key_value").isNotNull())
    return values.join(sized_broadcast(known.distinct()), ["constraint_name", "key_value"], "left_anti")


def _rule_values(table: str, rows: DataFrame, foreign_keys: list[tuple[str, str, str]]) -> DataFrame:
    """For each row of ``table`` and each of its rules, the value that decides: a key, or 1 for text that is too long."""
    key = schemas.PRIMARY_KEYS[table]
    rules = [f"'primary_key', '{key}', CAST(`{key}` AS BIGINT)"]
    rules += [f"'foreign_key', '{col}', CAST(`{col}` AS BIGINT)" for own, col, _ in foreign_keys if own == table]
    rules += [
        f"'text_limit', '{col}', CAST(COALESCE(length(`{col}`) > {limit}, false) AS BIGINT)"
        for col, limit in schemas.TEXT_LIMITS[table].items()
    ]
    stacked = rows.selectExpr(f"stack({len(rules)}, {', '.join(rules)}) AS (rule, column_name, value)")
    return stacked.withColumn("table_name", F.lit(table))


def warehouse_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and failed for every declared key and text limit of the warehouse ``tables``.

    The employees' home department counts as a foreign key, too. Every table
    is read once for all its rules: their values are stacked and counted, and
    the distinct primary keys found that way are what foreign keys are
    matched against.
    """
    foreign = [("fact_employee_activity", col, dim) for _, col, dim, _ in schemas.FOREIGN_KEYS]
    foreign.append(("dim_employee", "department_id", "dim_department"))
    by_rule = ["rule", "table_name", "column_name"]
    values = _union_all([_rule_values(name, rows, foreign) for name, rows in tables.items()])
    counts = checkpointed(values.groupBy(*by_rule, "value").agg(F.count(F.lit(1)).alias("n")))
    names = {(table, col): dim for table, col, dim in foreign}
    # Keys of the dimensions, named for each relationship that refers to them.
    referred = F.create_map(*[F.lit(x) for (table, col), dim in names.items() for x in (f"{table}.{col}", dim)])
    dimension = F.try_element_at(referred, F.concat_ws(".", "table_name", "column_name"))
    keys = counts.filter((F.col("rule") == "primary_key") & F.col("value").isNotNull() & (F.col("table_name") != "fact_employee_activity"))
    keys = keys.select(F.col("table_name").alias("_dim"), "value", F.lit(True).alias("_known"))
    matched = counts.withColumn("_dim", F.when(F.col("rule") == "foreign_key", dimension)).join(
        sized_broadcast(keys), ["_dim", "value"], "left"
    )
    failed = (
        F.when(F.col("rule") == "primary_key", F.col("value").isNull() | (F.col("n") > 1))
        .when(F.col("rule") == "foreign_key", F.col("value").isNotNull() & F.col("_known").isNull())
        .otherwise(F.col("value") == 1)
    )
    found = matched.groupBy(*by_rule).agg(F.sum("n").alias("row_count"), F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed_count"))
    # An empty table has no values to count, but its rules are reported all the same.
    rules = [("primary_key", name, schemas.PRIMARY_KEYS[name]) for name in tables]
    rules += [("foreign_key", table, col) for table, col, _ in foreign if table in tables]
    rules += [("text_limit", name, col) for name in tables for col in schemas.TEXT_LIMITS[name]]
    every = counts.sparkSession.createDataFrame(rules, ", ".join(f"{c} string" for c in by_rule))
    zero = F.lit(0).cast("bigint")
    return every.join(F.broadcast(found), by_rule, "left").select(  # one row for each rule
        *by_rule, F.coalesce("row_count", zero).alias("row_count"), F.coalesce("failed_count", zero).alias("failed_count")
    )


def invalid_activity_times(fact: DataFrame) -> DataFrame:
    """Activities whose shift ends at or before it starts; copies count once."""
    bad = fact.filter(F.col("end_time") <= F.col("start_time"))
    return bad.select("activity_id", "employee_id", "start_time", "end_time").dropDuplicates(["activity_id"])


def _label_map(labels: tuple[str, ...]):
    return F.create_map(*[x for label in labels for x in (F.lit(label.lower()), F.lit(label))])


def status_label_variants(fact: DataFrame) -> DataFrame:
    """Each distinct raw status and activity-type label with its official label and row count.

    A raw label maps to the official one it equals after trimming
    surrounding spaces and ignoring case; inner spaces count.
    """
    stacked = fact.selectExpr("stack(2, 'status', status, 'activity_type', activity_type) AS (column_name, raw_value)")
    counts = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    folded = F.lower(F.trim(F.col("raw_value")))
    canonical = F.when(
        F.col("column_name") == "status", F.try_element_at(_label_map(schemas.STATUS_LABELS), folded)
    ).otherwise(F.try_element_at(_label_map(schemas.ACTIVITY_TYPE_LABELS), folded))
    return counts.select("column_name", "raw_value", canonical.alias("canonical_value"), "row_count")


def _missing_days(days: DataFrame) -> DataFrame:
    """Days between the first and last of ``days`` that it lacks.

    The span of a calendar is bounded by its dates, not by its row count;
    the full run of days is generated as a range and matched by anti join.
    """
    present = days.filter(F.col("day").isNotNull()).distinct()
    bounds = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every_day = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return every_day.join(present, "day", "left_anti")


def calendar_gaps(dim_date: DataFrame, hr_dim_date: DataFrame) -> DataFrame:
    """Days missing from either calendar between its earliest and latest date."""
    warehouse = _missing_days(dim_date.select(F.col("full_date").alias("day")))
    lake = _missing_days(hr_dim_date.select(parse_date("date", lenient=True).alias("day")))
    return warehouse.select(F.lit("dim_date").alias("table_name"), F.col("day").alias("missing_date")).unionByName(
        lake.select(F.lit("hr_dim_date").alias("table_name"), F.col("day").alias("missing_date"))
    )


#: Bounds on the identities per chunk of the backdated check (square-root split of the identity span).
MIN_CHUNK, MAX_CHUNK = 10_000, 1_000_000


def _chunk_size(fact: DataFrame) -> int:
    """Identities per chunk: about the square root of the identity span, within the bounds.

    A square-root split keeps both the rows of one chunk and the number of
    chunk summaries near the square root of the span.
    """
    lo, hi = fact.agg(F.min("activity_id"), F.max("activity_id")).first()
    if lo is None:
        return MIN_CHUNK
    return int(min(MAX_CHUNK, max(MIN_CHUNK, math.isqrt(int(hi) - int(lo) + 1))))


def backdated_activities(
    fact: DataFrame, *, grace_days: int = BACKDATE_GRACE_DAYS, chunk_size: int | None = None
) -> DataFrame:
    """Activities dated more than ``grace_days`` before the latest date among activities loaded earlier.

    Load order is ascending ``activity_id``. The running maximum is computed
    without a global window over the facts: identities are cut into chunks
    of ``chunk_size`` consecutive values (distinct identities bound a chunk to
    that many rows), each chunk contributes one maximum, the maxima of earlier
    chunks are combined over the small table of chunk summaries, and the
    running maximum inside a chunk comes from a window over that chunk only.
    By default the chunk size follows the identity span (see ``_chunk_size``).
    """
    chunk_size = chunk_size or _chunk_size(fact)
    activities = (
        fact.select("activity_id", date_from_key("date_id").alias("day"))
        .filter(F.col("activity_id").isNotNull() & F.col("day").isNotNull())
        .dropDuplicates(["activity_id"])
        .withColumn("_chunk", F.floor(F.col("activity_id") / F.lit(chunk_size)))
    )
    chunk_max = activities.groupBy("_chunk").agg(F.max("day").alias("_chunk_max"))
    # One row per chunk of identities: (max identity - min identity) / chunk_size rows in all.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier).alias("_before_chunk"))
    in_chunk = Window.partitionBy("_chunk").orderBy("activity_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = activities.withColumn("_before_in_chunk", F.max("day").over(in_chunk)).join(
        sized_broadcast(before_chunk, materialize=True), "_chunk"
    )
    prior = F.greatest(F.col("_before_in_chunk"), F.col("_before_chunk"))
    out = ranked.withColumn("_prior", prior).filter(F.col("_prior").isNotNull())
    out = out.withColumn("days_late", F.datediff(F.col("_prior"), F.col("day")).cast("int"))
    return out.filter(F.col("days_late") > grace_days).select(
        "activity_id", date_key("day").alias("date_id"), date_key("_prior").alias("prior_max_date_id"), "days_late"
    )


#: Most points of a timeline that are shipped whole to every task, where each takes some 200 bytes.
BROADCAST_MAX_POINTS = 100_000
#: Shifts per task while those of an employee are ranked, which bounds the memory of a task.
SHIFTS_PER_TASK = 250_000


def _shift_points(shifts: DataFrame) -> DataFrame:
    """A start point and an end point of each shift.

    At one time, ends (prio 0) order before starts (prio 1): "ends at or before
    a start" counts up to (start, 1) and "starts strictly before an end" counts
    up to (end, 0). The same two points are the shift's probes, with the sign
    they add with.
    """

    def point(t: str, prio: int, is_start: int, is_end: int, sign: int):
        return F.struct(
            F.col(t).alias("t"), F.lit(prio).alias("prio"), F.lit(is_start).alias("is_start"),
            F.lit(is_end).alias("is_end"), F.lit(sign).alias("sign"),
        )

    return shifts.select(
        "activity_id",
        "employee_id",
        F.explode(F.array(point("start_time", 1, 1, 0, -1), point("end_time", 0, 0, 1, 1))).alias("p"),
    ).select("activity_id", "employee_id", "p.*")


def _count_overlaps(probes: DataFrame) -> DataFrame:
    """Overlaps of each shift from its two points and the ``_starts_upto`` and ``_ends_upto`` them."""
    count = F.when(F.col("sign") == 1, F.col("_starts_upto")).otherwise(-F.col("_ends_upto"))
    return probes.groupBy("activity_id", "employee_id").agg((F.sum(count) - 1).cast("bigint").alias("overlap_count"))


def overlapping_activities(
    fact: DataFrame, *, bucket: str = "hour", max_broadcast_rows: int = BROADCAST_MAX_POINTS
) -> DataFrame:
    """Activities whose shift overlaps another shift of the same employee, with the number of overlaps.

    For a shift a, the shifts b overlapping it number
    ``#{b.start < a.end} - #{b.end <= a.start} - 1``, so no pairs are formed.
    Both counts are ranks in one employee's timeline of starts and ends.

    The shifts of an employee are brought together once, and all the rest is
    done where they are. Only employees with too many shifts for one task, such
    as a pool account, have their timelines cut into time buckets instead (see
    ``_overlaps_of_hot_employees``).
    """
    # Stored once: the search for hot employees and both ways of counting read these rows.
    shifts = checkpointed(
        fact.filter(
            F.col("employee_id").isNotNull()
            & F.col("start_time").isNotNull()
            & F.col("end_time").isNotNull()
            & (F.col("end_time") > F.col("start_time"))
        )
        .select("activity_id", "employee_id", "start_time", "end_time")
        .dropDuplicates(["activity_id"])
    )
    tasks = max(1, math.ceil(shifts.count() / SHIFTS_PER_TASK))
    hot = F.broadcast(hot_keys(shifts, "employee_id", share=min(HOT_KEY_SHARE, 1 / tasks)))
    # Dealt by employee before each shift becomes two points. The number of tasks is given,
    # as tasks merged by size in bytes would hold millions of these short rows.
    points = _shift_points(shifts.join(hot, "employee_id", "left_anti").repartition(tasks, "employee_id"))
    timeline = Window.partitionBy("employee_id").orderBy("t", "prio")  # up to and including equal points
    ranked = points.withColumns(
        {"_starts_upto": F.sum("is_start").over(timeline), "_ends_upto": F.sum("is_end").over(timeline)}
    )
    of_hot = _overlaps_of_hot_employees(shifts.join(hot, "employee_id", "left_semi"), bucket, max_broadcast_rows)
    return _count_overlaps(ranked).unionByName(of_hot).filter(F.col("overlap_count") >= 1)


def _overlaps_of_hot_employees(shifts: DataFrame, bucket: str, max_broadcast_rows: int) -> DataFrame:
    """Overlaps of each shift, with the timeline of one employee shared among tasks.

    * The timeline is first collapsed to a histogram of (employee, time)
      points, with map-side partial aggregation, so equal times (and a pool
      account logging many shifts at once) become one row;
    * running totals are taken inside (employee, time bucket) groups, plus a
      running total over the employee's buckets, which the time span bounds;
    * each shift then looks up two points of that histogram through a
      shuffle join that salts hot points.
    """
    # Stored once: both the histogram and the probes read these rows.
    points = checkpointed(_shift_points(shifts))

    histogram = points.groupBy("employee_id", "t", "prio").agg(
        F.sum("is_start").alias("_starts"), F.sum("is_end").alias("_ends")
    ).withColumn("_bucket", F.date_trunc(bucket, "t"))
    ordered = Window.partitionBy("employee_id", "_bucket").orderBy("t", "prio")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = histogram.select(
        "employee_id", "_bucket", "t", "prio",
        F.sum("_starts").over(running).alias("_starts_in"),
        F.sum("_ends").over(running).alias("_ends_in"),
        F.sum("_starts").over(whole).alias("_bucket_starts"),
        F.sum("_ends").over(whole).alias("_bucket_ends"),
        F.row_number().over(ordered).alias("_nth"),
    )
    # One row per employee bucket; the running total over buckets spans one
    # employee's timeline, bounded by its span in buckets.
    earlier = Window.partitionBy("employee_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = within.filter(F.col("_nth") == 1).select(
        "employee_id",
        "_bucket",
        F.coalesce(F.sum("_bucket_starts").over(earlier), F.lit(0)).alias("_starts_before"),
        F.coalesce(F.sum("_bucket_ends").over(earlier), F.lit(0)).alias("_ends_before"),
    )
    ranks = within.join(before, ["employee_id", "_bucket"]).select(
        F.struct("employee_id", "t", "prio").alias("_point"),
        (F.col("_starts_before") + F.col("_starts_in")).alias("_starts_upto"),
        (F.col("_ends_before") + F.col("_ends_in")).alias("_ends_upto"),
    )
    probes = points.select("activity_id", "employee_id", "sign", F.struct("employee_id", "t", "prio").alias("_point"))
    # The histogram has at most as many rows as the stored points, whose count is cheap.
    if points.count() <= max_broadcast_rows:
        looked_up = probes.join(F.broadcast(ranks), "_point")
    else:
        looked_up = salted_join(probes, ranks, "_point", hot=hot_keys(probes, "_point"))
    return _count_overlaps(looked_up)


def late_arrival_profile(fact: DataFrame, *, grace_days: int = BACKDATE_GRACE_DAYS) -> DataFrame:
    """Backdated activities per month of their own date: how many, and how late on average and at most.

    A trend of the backdated check for monitoring how stale late deliveries
    are; the months are those of the late activities' dates.
    """
    late = backdated_activities(fact, grace_days=grace_days)
    return late.groupBy(key_year("date_id").alias("year"), key_month("date_id").alias("month")).agg(
        F.count(F.lit(1)).alias("late_activities"),
        F.avg("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
    )


def employee_department_conflicts(dim_employee: DataFrame) -> DataFrame:
    """Lake employees listed under two or more distinct department texts."""
    listed = dim_employee.filter(F.col("department").isNotNull())
    grouped = listed.groupBy("employee_id").agg(F.array_sort(F.collect_set("department")).alias("departments"))
    return grouped.select(
        "employee_id", F.size("departments").cast("bigint").alias("department_count"), "departments"
    ).filter(F.col("department_count") >= 2)


def _misfiled(df: DataFrame):
    return F.col("date_id").isNotNull() & (
        (key_year("date_id") != F.col("year")) | (key_month("date_id") != F.col("month"))
    )


def misfiled_lake_rows(fact: DataFrame) -> DataFrame:
    """Lake fact rows filed in a month folder other than the month of their date."""
    return fact.filter(_misfiled(fact))


def unknown_project_codes(fact: DataFrame, dim_project: DataFrame) -> DataFrame:
    """Project codes of the lake facts that match no project exactly, with the rows and hours a join would drop."""
    coded = fact.filter(F.col("project_code").isNotNull()).groupBy("project_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("hours_worked").alias("total_hours")
    )
    known = dim_project.select("project_code").filter(F.col("project_code").isNotNull()).distinct()
    return coded.join(sized_broadcast(known), "project_code", "left_anti")


def month_folder_coverage(fact: DataFrame, *, as_of: str | dt.date | None = None, months: int = 24) -> DataFrame:
    """Rows and misfiled rows in each month folder of the extract window, empty months included."""
    day = as_of_date(as_of)
    last = (day.year, day.month)
    index = day.year * 12 + day.month - 1 - months
    first = (index // 12, index % 12 + 1)
    filed = fact.filter(filed_in_months(first, last))
    counts = filed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(_misfiled(filed)).alias("misfiled_count")
    )
    spark = fact.sparkSession
    window = spark.createDataFrame(month_keys(first, last), "year int, month int")
    return window.join(counts, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("misfiled_count", F.lit(0)).cast("bigint").alias("misfiled_count"),
    )


def invalid_calendar_dates(hr_dim_date: DataFrame) -> DataFrame:
    """Lake calendar rows whose date text does not parse strictly or disagrees with the key, year or month."""
    parsed = hr_dim_date.withColumn("parsed_date", parse_date_strict_text("date"))
    p = F.col("parsed_date")
    agrees = (
        F.year(p).eqNullSafe(F.col("year"))
        & F.month(p).eqNullSafe(F.col("month"))
        & date_key(p).eqNullSafe(F.col("date_id"))
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("date_id").isNotNull()
    )
    return parsed.filter(p.isNull() | ~agrees).select("date_id", "date", "year", "month", "parsed_date")


# ---------------------------------------------------------------------------
# Standard runs over a storage root.


def check_primary_keys_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return check_primary_keys({name: t(name) for name in schemas.WAREHOUSE})


def check_foreign_keys_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    dims = {dim: t(dim) for _, _, dim, _ in schemas.FOREIGN_KEYS}
    return check_foreign_keys(t("fact_employee_activity"), dims)


def warehouse_quality_report_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return warehouse_quality_report({name: t(name) for name in schemas.WAREHOUSE})


def invalid_activity_times_job(spark: SparkSession, root: str):
    return invalid_activity_times(Tables(spark, root)("fact_employee_activity"))


def status_label_variants_job(spark: SparkSession, root: str):
    return status_label_variants(Tables(spark, root)("fact_employee_activity"))


def calendar_gaps_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return calendar_gaps(t("dim_date"), t("hr_dim_date"))


def backdated_activities_job(spark: SparkSession, root: str):
    return backdated_activities(Tables(spark, root)("fact_employee_activity"))


def overlapping_activities_job(spark: SparkSession, root: str):
    return overlapping_activities(Tables(spark, root)("fact_employee_activity"))


def late_arrival_profile_job(spark: SparkSession, root: str):
    return late_arrival_profile(Tables(spark, root)("fact_employee_activity"))


def employee_department_conflicts_job(spark: SparkSession, root: str):
    return employee_department_conflicts(Tables(spark, root)("hr_dim_employee"))


def misfiled_lake_rows_job(spark: SparkSession, root: str):
    return misfiled_lake_rows(Tables(spark, root)("hr_fact_table"))


def unknown_project_codes_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return unknown_project_codes(t("hr_fact_table"), t("dim_project"))


def month_folder_coverage_job(spark: SparkSession, root: str, as_of="2025-06-15", months=24):
    return month_folder_coverage(Tables(spark, root)("hr_fact_table"), as_of=as_of, months=months)


def invalid_calendar_dates_job(spark: SparkSession, root: str):
    return invalid_calendar_dates(Tables(spark, root)("hr_dim_date"))


# ---------------------------------------------------------------------------
# The same results in SQL.

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST({key} AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM {name} GROUP BY {key} HAVING COUNT(*) > 1 OR {key} IS NULL"""
    for name, key in schemas.PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS constraint_name, CAST(f.{col} AS BIGINT) AS key_value, COUNT(*) AS row_count
FROM fact_employee_activity f
WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{dim_col} = f.{col})
GROUP BY f.{col}"""
    for name, col, dim, dim_col in schemas.FOREIGN_KEYS
)

INVALID_ACTIVITY_TIMES_SQL = """
SELECT DISTINCT activity_id, employee_id, start_time, end_time
FROM fact_employee_activity WHERE end_time <= start_time
"""

STATUS_LABEL_VARIANTS_SQL = """
WITH s AS (
  SELECT 'status' AS column_name, status AS raw_value FROM fact_employee_activity
  UNION ALL
  SELECT 'activity_type', activity_type FROM fact_employee_activity
), official(column_name, label) AS (
  VALUES ('status', 'Completed'), ('status', 'In Progress'), ('status', 'Cancelled'),
         ('activity_type', 'Work'), ('activity_type', 'Training'), ('activity_type', 'Meeting'),
         ('activity_type', 'Leave')
)
SELECT s.column_name, s.raw_value, o.label AS canonical_value, COUNT(*) AS row_count
FROM s LEFT JOIN official o ON o.column_name = s.column_name AND lower(trim(s.raw_value)) = lower(o.label)
GROUP BY 1, 2, 3
"""

CALENDAR_GAPS_SQL = """
WITH w AS (SELECT full_date AS d FROM dim_date WHERE full_date IS NOT NULL),
l AS (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM hr_dim_date),
lv AS (SELECT d FROM l WHERE d IS NOT NULL)
SELECT 'dim_date' AS table_name, CAST(g.d AS DATE) AS missing_date
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM w) g
WHERE CAST(g.d AS DATE) NOT IN (SELECT d FROM w)
UNION ALL
SELECT 'hr_dim_date', CAST(g.d AS DATE)
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM lv) g
WHERE CAST(g.d AS DATE) NOT IN (SELECT d FROM lv)
"""

BACKDATED_ACTIVITIES_SQL = """
WITH a AS (
  SELECT DISTINCT activity_id, CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_employee_activity
  WHERE date_id BETWEEN 10000101 AND 99991231
), v AS (
  SELECT * FROM a WHERE d IS NOT NULL
), p AS (
  SELECT *, MAX(d) OVER (ORDER BY activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v
)
SELECT activity_id, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id,
       CAST(strftime(prior, '%Y%m%d') AS BIGINT) AS prior_max_date_id, CAST(prior - d AS INTEGER) AS days_late
FROM p WHERE prior - d > 31
"""

OVERLAPPING_ACTIVITIES_SQL = """
WITH s AS (
  SELECT DISTINCT activity_id, employee_id, start_time, end_time FROM fact_employee_activity
  WHERE employee_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
)
SELECT a.activity_id, a.employee_id, COUNT(*) AS overlap_count
FROM s a JOIN s b
  ON a.employee_id = b.employee_id AND a.activity_id <> b.activity_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY 1, 2
"""

EMPLOYEE_DEPARTMENT_CONFLICTS_SQL = """
SELECT employee_id, COUNT(DISTINCT department) AS department_count, list_sort(list(DISTINCT department)) AS departments
FROM hr_dim_employee WHERE department IS NOT NULL
GROUP BY employee_id HAVING COUNT(DISTINCT department) >= 2
"""

MISFILED_LAKE_ROWS_SQL = """
SELECT * FROM hr_fact_table
WHERE date_id IS NOT NULL AND (date_id // 10000 <> year OR (date_id // 100) % 100 <> month)
"""

UNKNOWN_PROJECT_CODES_SQL = """
SELECT project_code, COUNT(*) AS row_count, SUM(hours_worked) AS total_hours
FROM hr_fact_table f
WHERE project_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_project p WHERE p.project_code = f.project_code)
GROUP BY project_code
"""

MONTH_FOLDER_COVERAGE_SQL = """
WITH months AS (
  SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(DATE '2023-06-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS m)
)
SELECT m.year, m.month, COUNT(f.year) AS row_count,
       COUNT(*) FILTER (WHERE f.date_id IS NOT NULL AND (f.date_id // 10000 <> f.year OR (f.date_id // 100) % 100 <> f.month)) AS misfiled_count
FROM months m LEFT JOIN hr_fact_table f ON f.year = m.year AND f.month = m.month
GROUP BY 1, 2
"""

INVALID_CALENDAR_DATES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM hr_dim_date
)
SELECT date_id, date, year, month, parsed_date FROM p
WHERE parsed_date IS NULL
   OR year(parsed_date) IS DISTINCT FROM year OR month(parsed_date) IS DISTINCT FROM month
   OR year(parsed_date) * 10000 + month(parsed_date) * 100 + day(parsed_date) IS DISTINCT FROM date_id
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH late AS ({BACKDATED_ACTIVITIES_SQL})
SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST((date_id // 100) % 100 AS INTEGER) AS month,
       COUNT(*) AS late_activities, AVG(days_late) AS avg_days_late, MAX(days_late) AS max_days_late
FROM late GROUP BY 1, 2
"""


def _quality_sql(table: str) -> str:
    key = schemas.PRIMARY_KEYS[table]
    rules = [
        f"""SELECT 'primary_key' AS rule, '{table}' AS table_name, '{key}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {key} IS NULL OR n > 1) AS failed_count
FROM (SELECT {key}, COUNT(*) OVER (PARTITION BY {key}) AS n FROM {table})"""
    ]
    foreign = [(c, d, k) for _, c, d, k in schemas.FOREIGN_KEYS] if table == "fact_employee_activity" else []
    foreign += [("department_id", "dim_department", "department_id")] if table == "dim_employee" else []
    rules += [
        f"""SELECT 'foreign_key', '{table}', '{c}', COUNT(*),
       COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)) FROM {table}"""
        for c, d, k in foreign
    ]
    rules += [
        f"SELECT 'text_limit', '{table}', '{c}', COUNT(*), COUNT(*) FILTER (WHERE length({c}) > {n}) FROM {table}"
        for c, n in schemas.TEXT_LIMITS[table].items()
    ]
    return "\nUNION ALL\n".join(rules)


WAREHOUSE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(map(_quality_sql, schemas.WAREHOUSE))
