"""Structured Streaming jobs over arriving activity files.

Each job reads new Parquet files of the activity fact as they land, keeps its
progress and state in a checkpoint folder on shared storage, and can be
stopped and restarted at any point without losing or repeating rows.

Re-delivered copies are dropped with a streaming deduplication on
``activity_id`` and no watermark, because copies may arrive arbitrarily far
apart. Its state holds every identity seen, spread over the shuffle
partitions; at scale run it with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk, not in executor memory.

``run_*`` functions process everything available and stop (a scheduled
incremental run); ``start_*`` functions keep running on a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workledger import schemas
from workledger.operators.aggregates import exceeds
from workledger.operators.identity import without_held
from workledger.sources.storage import path_exists, scratch_path
from workledger.sources.tables import table_path

#: Daily hours above which an employee day raises an alert.
ALERT_HOURS = 10.0


def _stream_path(spark: SparkSession, source: str) -> str:
    """The streaming source for ``source``: a folder as is, a single file as a glob matching only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = source.rstrip("/")
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return source


def read_activity_stream(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving activity files, read with the declared fact schema."""
    reader = spark.readStream.schema(schemas.FACT_ACTIVITY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, source))


def unique_activities(stream: DataFrame) -> DataFrame:
    """The stream without re-delivered copies, however far apart they arrive."""
    return stream.dropDuplicates(["activity_id"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_activity_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each arriving activity once to the fact table at ``table``.

    The table is the one that batch jobs write, too. Every micro-batch drops
    the activities that the table already holds, so copies that arrive later
    and a micro-batch that is repeated after a restart add nothing, and no
    state has to remember the identities seen.
    """

    def append(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        fresh = unique_activities(batch)
        if path_exists(session, table):
            fresh = without_held(fresh, session.read.schema(schemas.FACT_ACTIVITY).parquet(table))
        fresh.write.mode("append").parquet(table)

    stream = read_activity_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def run_activity_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest every file available now, then return the fact table."""
    _run(
        start_activity_ingest(
            spark, source, table, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=max_files_per_trigger
        )
    )
    return spark.read.schema(schemas.FACT_ACTIVITY).parquet(table)


def daily_department_hours(stream: DataFrame) -> DataFrame:
    """Hours and distinct activities per charged department and day of shift start, as a streaming aggregate.

    No watermark: late rows, even months late, still update their day.
    The state holds one row per department and day.
    """
    started = unique_activities(stream.filter(F.col("start_time").isNotNull()))
    grouped = started.groupBy("department_id", F.window("start_time", "1 day").alias("day")).agg(
        F.sum("hours_worked").alias("total_hours"), F.count(F.lit(1)).alias("activity_count")
    )
    return grouped.select(
        "department_id",
        F.col("day.start").alias("window_start"),
        F.col("day.end").alias("window_end"),
        "total_hours",
        "activity_count",
    )


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_daily_department_hours(
    spark: SparkSession, source: str, result: str, checkpoint: str, *, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the daily department hours at ``result`` up to date as files arrive.

    Each micro-batch rewrites the whole (small) result in complete mode, so
    a replayed batch writes the same table again.
    """
    totals = daily_department_hours(read_activity_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_replace_table(result))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def run_daily_department_hours(
    spark: SparkSession, source: str, result: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the daily department hours up to date with every file available now, then return them."""
    _run(
        start_daily_department_hours(
            spark, source, result, checkpoint, trigger={"availableNow": True}, max_files_per_trigger=max_files_per_trigger
        )
    )
    return spark.read.parquet(result)


def employee_day_totals(stream: DataFrame) -> DataFrame:
    """Running total of hours per employee and calendar day of shift start, as a streaming aggregate."""
    kept = stream.filter(F.col("employee_id").isNotNull() & F.col("start_time").isNotNull())
    return unique_activities(kept).groupBy(
        "employee_id", F.to_date("start_time").alias("activity_date")
    ).agg(F.sum("hours_worked").alias("daily_hours"))


def _record_alerts(updates_path: str, alerts_path: str, above: float) -> Callable[[DataFrame, int], None]:
    def record(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each batch's changed totals go to their own folder: a replayed batch replaces it.
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")
        over = spark.read.parquet(f"{updates_path}/batch_id={batch_id}").filter(exceeds(F.col("daily_hours"), above))
        if path_exists(spark, alerts_path):
            earlier = spark.read.parquet(alerts_path).filter(F.col("batch_id") < F.lit(batch_id))
            over = over.join(earlier.select("employee_id", "activity_date"), ["employee_id", "activity_date"], "left_anti")
        over.write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    return record


def latest_totals(updates: DataFrame) -> DataFrame:
    """The last recorded total of each employee day."""
    return updates.groupBy("employee_id", "activity_date").agg(
        F.max_by("daily_hours", "batch_id").alias("daily_hours")
    )


def start_overload_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    above: float = ALERT_HOURS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Raise one alert per employee day when its hours first exceed ``above``, as files arrive.

    Every micro-batch records, under ``<output>/updates``, the employee days
    whose totals changed, then records under ``<output>/alerts`` those now
    over the threshold that no earlier batch alerted. Both are written per
    batch, so a replayed batch replaces its own output.
    """
    updates_path, alerts_path = f"{output.rstrip('/')}/updates", f"{output.rstrip('/')}/alerts"
    totals = employee_day_totals(read_activity_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(_record_alerts(updates_path, alerts_path, above))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def read_overload_alerts(spark: SparkSession, output: str, *, above: float = ALERT_HOURS) -> tuple[DataFrame, DataFrame]:
    """(alerts, over-threshold employee days with their latest totals) recorded under ``output``."""
    updates_path, alerts_path = f"{output.rstrip('/')}/updates", f"{output.rstrip('/')}/alerts"
    schema = "employee_id bigint, activity_date date, daily_hours double, batch_id bigint"

    def load(path: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    final = latest_totals(load(updates_path)).filter(exceeds(F.col("daily_hours"), above))
    return load(alerts_path), final


def run_overload_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    above: float = ALERT_HOURS,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process every file available now, then return (alerts, over-threshold days with final totals)."""
    _run(
        start_overload_alerts(
            spark, source, output, checkpoint, above=above, trigger={"availableNow": True},
            max_files_per_trigger=max_files_per_trigger,
        )
    )
    return read_overload_alerts(spark, output, above=above)


# ---------------------------------------------------------------------------
# Standard runs over a storage root, with state in fresh folders of the shared scratch space.


def stream_ingest_activities_job(spark: SparkSession, root: str):
    base = scratch_path(spark, "stream_ingest")
    return run_activity_ingest(spark, table_path(root, "fact_employee_activity"), f"{base}/table", f"{base}/checkpoint")


def stream_daily_department_hours_job(spark: SparkSession, root: str):
    base = scratch_path(spark, "stream_daily_hours")
    return run_daily_department_hours(
        spark, table_path(root, "fact_employee_activity"), f"{base}/result", f"{base}/checkpoint"
    )


def stream_overload_alerts_job(spark: SparkSession, root: str, above=ALERT_HOURS):
    base = scratch_path(spark, "stream_alerts")
    _, final = run_overload_alerts(
        spark, table_path(root, "fact_employee_activity"), f"{base}/output", f"{base}/checkpoint", above=above
    )
    return final


# ---------------------------------------------------------------------------
# The same results in SQL.

STREAM_INGEST_ACTIVITIES_SQL = "SELECT DISTINCT * FROM fact_employee_activity"

STREAM_DAILY_DEPARTMENT_HOURS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fact_employee_activity WHERE start_time IS NOT NULL)
SELECT department_id, date_trunc('day', start_time) AS window_start,
       date_trunc('day', start_time) + INTERVAL 1 DAY AS window_end,
       SUM(hours_worked) AS total_hours, COUNT(*) AS activity_count
FROM a GROUP BY 1, 2, 3
"""

STREAM_OVERLOAD_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fact_employee_activity WHERE employee_id IS NOT NULL AND start_time IS NOT NULL)
SELECT employee_id, CAST(start_time AS DATE) AS activity_date, SUM(hours_worked) AS daily_hours
FROM a GROUP BY 1, 2 HAVING round(SUM(hours_worked), 6) > 10
"""
