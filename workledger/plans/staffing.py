"""How many employees are on shift at once, per location and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.sources.tables import Tables


#: Activities per task while shifts are put in order, which bounds the memory of a task.
ROWS_PER_TASK = 500_000
PLACE = ["location_id", "activity_date"]


def presence(fact: DataFrame) -> DataFrame:
    """When each employee is at each location, as stretches within one day that never overlap.

    Shifts are cut at midnight. In order of their starts, each adds only what
    the employee's earlier ones there leave uncovered, so re-delivered copies
    and shifts at the same moment add nothing.
    """
    shifts = fact.filter(
        F.col("employee_id").isNotNull() & F.col("location_id").isNotNull() & (F.col("end_time") > F.col("start_time"))
    )
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_time")))
    days = shifts.withColumn("activity_date", F.explode(F.sequence(F.to_date("start_time"), last_day)))
    midnight = F.col("activity_date").cast("timestamp_ntz")
    stays = days.select(
        *PLACE, "employee_id",
        F.greatest("start_time", midnight).alias("begin"),
        F.least("end_time", F.timestamp_add("DAY", F.lit(1), midnight)).alias("end"),
    )
    # Their number is given, as tasks merged by size in bytes would hold millions of these short rows.
    tasks = max(1, math.ceil(fact.count() / ROWS_PER_TASK))
    own = Window.partitionBy(*PLACE, "employee_id").orderBy("begin")
    so_far = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    added = stays.repartition(tasks, *PLACE, "employee_id").withColumn("begin", F.greatest("begin", so_far))
    return added.filter(F.col("begin") < F.col("end"))


def peak_staffing_by_location(fact: DataFrame) -> DataFrame:
    """The most employees present at one moment of each location's day, and the earliest such moment.

    Arrivals and departures are summed per moment and added up over the day.
    A shift includes its start, not its end.
    """
    moves = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    moments = presence(fact).select(*PLACE, F.explode(moves).alias("m")).groupBy(*PLACE, F.col("m.at").alias("at")).agg(F.sum("m.change").alias("change"))
    # One row per moment of a day at which somebody comes or goes.
    present = F.sum("change").over(Window.partitionBy(*PLACE).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    busiest = moments.withColumn("present", present).groupBy(*PLACE).agg(F.min(F.struct((-F.col("present")).alias("fewer"), "at")).alias("peak"))
    return busiest.select(*PLACE, (-F.col("peak.fewer")).alias("peak_employees"), F.col("peak.at").alias("peak_start"))


def peak_staffing_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_staffing_by_location(Tables(spark, root)("fact_employee_activity"))


PEAK_STAFFING_BY_LOCATION_SQL = """
WITH shifts AS (
  SELECT DISTINCT location_id, employee_id, start_time, end_time FROM fact_employee_activity
  WHERE employee_id IS NOT NULL AND location_id IS NOT NULL AND end_time > start_time),
days AS (
  SELECT location_id, employee_id, CAST(day AS DATE) AS activity_date, greatest(start_time, day) AS a, least(end_time, day + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_time), date_trunc('day', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
        FROM shifts)),
moments AS (
  SELECT m.location_id, m.activity_date, m.a AS moment, COUNT(DISTINCT d.employee_id) AS n
  FROM (SELECT DISTINCT location_id, activity_date, a FROM days) m
  JOIN days d ON d.location_id = m.location_id AND d.activity_date = m.activity_date AND d.a <= m.a AND d.b > m.a
  GROUP BY ALL)
SELECT location_id, activity_date, n AS peak_employees, moment AS peak_start FROM moments
QUALIFY ROW_NUMBER() OVER (PARTITION BY location_id, activity_date ORDER BY n DESC, moment) = 1
"""
