"""Typed warehouse tables: creation, dimension loads and guarded fact ingestion.

Tables are created in the session catalog with ``VARCHAR(n)`` text columns,
so Spark itself rejects over-long text on write. Primary and foreign keys are
not enforced by Parquet tables; the loaders enforce them instead, keep the
rows that pass, and quarantine the rest with a reason.
"""

from __future__ import annotations

import functools
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.operators.joins import join_dimension, sized_broadcast
from workledger.plans.checks import check_foreign_keys
from workledger.sources.storage import checkpointed, path_exists, scratch_path
from workledger.sources.tables import Tables

_VARCHAR = re.compile(r"^varchar\((\d+)\)$")


def _column_sql(table: str, field: T.StructField) -> str:
    limit = schemas.TEXT_LIMITS.get(table, {}).get(field.name)
    if limit is not None and isinstance(field.dataType, T.StringType):
        return f"`{field.name}` VARCHAR({limit})"
    return f"`{field.name}` {field.dataType.simpleString().upper()}"


def create_star_schema(
    spark: SparkSession, warehouse_root: str, database: str, table_schemas: dict[str, T.StructType]
) -> DataFrame:
    """Create one empty, typed table per schema and describe the created columns.

    Text columns with a declared limit become ``VARCHAR(n)``. Each table's
    location must be new, so that the tables start empty. The description
    lists position, Spark SQL type, whether the column may be NULL (only
    the first column, the primary key, may not) and the text limit.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for table, schema in table_schemas.items():
        location = f"{warehouse_root.rstrip('/')}/{table}"
        if path_exists(spark, location):
            raise ValueError(f"table location {location} already exists; tables must start empty")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        columns = ", ".join(_column_sql(table, f) for f in schema.fields)
        spark.sql(f"CREATE TABLE `{database}`.`{table}` ({columns}) USING parquet LOCATION '{location}'")
        described = spark.sql(f"DESCRIBE TABLE `{database}`.`{table}`").collect()
        position = 0
        for entry in described:
            if not entry.col_name or entry.col_name.startswith("#"):
                break
            position += 1
            match = _VARCHAR.match(entry.data_type)
            data_type = "string" if match else entry.data_type
            max_length = int(match.group(1)) if match else None
            rows.append((table, entry.col_name, position, data_type, position != 1, max_length))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, position int, data_type string, nullable boolean, max_length int",
    )


def insert_select(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append a query result to a catalog table, matching columns by name.

    ``insertInto`` matches by position, so the rows are first put in the
    table's column order; missing columns are an error.
    """
    rows.select(*spark.table(table).columns).write.insertInto(table)


def insert_values(spark: SparkSession, table: str, values: list[tuple], columns: list[str]) -> None:
    """Append literal rows, given for ``columns``, to a catalog table; other columns are NULL."""
    target = spark.table(table)
    given = spark.createDataFrame(values, T.StructType([target.schema[c] for c in columns]))
    insert_select(
        spark, table, given.select(*[F.col(c) if c in columns else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    )


def _text_violations(table: str, df: DataFrame) -> list[tuple[Column, str]]:
    return [
        (F.length(F.col(col)) > F.lit(limit), f"{col} longer than {limit}")
        for col, limit in schemas.TEXT_LIMITS.get(table, {}).items()
        if col in df.columns
    ]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def label_dimension_rows(table: str, dim: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """The dimension's rows with a ``reject_reason``; NULL when loadable.

    Rejected are a NULL key, a repeated key, a key that ``loaded`` (the rows
    of the target table) holds already, and over-long text.
    """
    key = schemas.PRIMARY_KEYS.get(table, dim.columns[0])
    # Rows per key value, counted with partial aggregation and joined back, so
    # even a key repeated on a large share of the rows is split across tasks.
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    with_counts = join_dimension(dim, counts, key, "left")
    checks = [(F.col(key).isNull(), "null key"), (F.col("_key_rows") > 1, "repeated key")]
    if loaded is not None:
        present = loaded.select(key).distinct().withColumn("_loaded", F.lit(True))
        with_counts = join_dimension(with_counts, present, key, "left")
        checks.append((F.col("_loaded"), "key already loaded"))
    checks += _text_violations(table, dim)
    return with_counts.withColumn("reject_reason", _first_reason(checks)).drop("_key_rows", "_loaded")


def load_dimension_tables(
    spark: SparkSession, dims: dict[str, DataFrame], database: str, quarantine_root: str, *, parallel: int = 4
) -> DataFrame:
    """Append each dimension's loadable rows to its typed table and quarantine the rest.

    Loading the same rows again rejects them all, as their keys are there already.
    Returns one row per dimension: rows read, loaded and rejected. Each
    labelled dimension is checkpointed once, so the load, the quarantine and
    the counts read the same rows.
    """

    def load(table: str, dim: DataFrame) -> DataFrame:
        labelled = checkpointed(label_dimension_rows(table, dim, spark.table(f"`{database}`.`{table}`")))
        ok = labelled.filter(F.col("reject_reason").isNull()).select(*dim.columns)
        insert_select(spark, f"`{database}`.`{table}`", ok)
        labelled.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_root.rstrip('/')}/{table}"
        )
        return labelled.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reject_reason").isNull()).alias("rows_loaded"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        ).select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")

    # Dimensions are independent: their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(dims)))) as pool:
        summaries = [f.result() for f in [pool.submit(load, table, dim) for table, dim in dims.items()]]
    return functools.reduce(lambda a, b: a.unionByName(b), summaries)


def unique_fact_rows(fact: DataFrame) -> DataFrame:
    """One row per activity identity, and all rows without one."""
    unique = fact.filter(F.col("activity_id").isNotNull()).dropDuplicates(["activity_id"])
    return unique.unionByName(fact.filter(F.col("activity_id").isNull()))


def label_fact_rows(unique: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``unique_fact_rows`` with a ``reject_reason``: NULL identity, orphan key or over-long text.

    Orphan keys are found on distinct key values first (a small set), and
    only that set is joined back to the facts. That reads the rows twice; a
    caller that has them stored saves the second search for copies.
    """
    identified = unique.filter(F.col("activity_id").isNotNull())
    # Orphan values are few; store them once so each relationship's check reads the stored set.
    orphans = checkpointed(check_foreign_keys(identified, dims).select("constraint_name", "key_value"))
    flagged = unique
    checks: list[tuple[Column, str]] = [(F.col("activity_id").isNull(), "null key")]
    for name, col, _, _ in schemas.FOREIGN_KEYS:
        flag = f"_orphan_{col}"
        values = orphans.filter(F.col("constraint_name") == name).select(
            F.col("key_value").alias(col), F.lit(True).alias(flag)
        )
        flagged = flagged.join(sized_broadcast(values), col, "left")
        checks.append((F.col(flag), f"orphan {col}"))
    checks += _text_violations("fact_employee_activity", unique)
    return flagged.withColumn("reject_reason", _first_reason(checks)).select(*unique.columns, "reject_reason")


def ingest_activity_facts(
    spark: SparkSession, fact: DataFrame, dims: dict[str, DataFrame], database: str, quarantine_root: str
) -> DataFrame:
    """Load raw activities into the typed fact table, quarantining rejected rows with their reason.

    Both outputs are replaced on each run, so a rerun after a stop gives
    the same tables. Returns the accepted rows as read from the table.
    """
    # Labelled once and kept for the two writes; a lost block is recomputed
    # from the (deterministic) labelling, and nothing returned depends on it.
    labelled = label_fact_rows(unique_fact_rows(fact), dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table = f"`{database}`.`fact_employee_activity`"
        accepted = labelled.filter(F.col("reject_reason").isNull()).select(*schemas.FACT_ACTIVITY.names)
        accepted.write.insertInto(table, overwrite=True)
        labelled.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_root.rstrip('/')}/fact_employee_activity"
        )
    finally:
        labelled.unpersist()
    return spark.table(table)


# ---------------------------------------------------------------------------
# Standard runs over a storage root, into a fresh warehouse in the shared scratch space.


def _fresh_warehouse(spark: SparkSession, root: str) -> tuple[Tables, str, str, str]:
    t = Tables(spark, root)
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    base = scratch_path(spark, "warehouse")
    return t, database, f"{base}/tables", f"{base}/quarantine"


def create_star_schema_job(spark: SparkSession, root: str):
    t, database, tables, _ = _fresh_warehouse(spark, root)
    return create_star_schema(spark, tables, database, {name: t(name).schema for name in schemas.WAREHOUSE})


def load_dimension_tables_job(spark: SparkSession, root: str):
    t, database, tables, quarantine = _fresh_warehouse(spark, root)
    dims = {name: t(name) for name in schemas.WAREHOUSE if name != "fact_employee_activity"}
    create_star_schema(spark, tables, database, {name: df.schema for name, df in dims.items()})
    return load_dimension_tables(spark, dims, database, quarantine)


def ingest_activity_facts_job(spark: SparkSession, root: str):
    t, database, tables, quarantine = _fresh_warehouse(spark, root)
    create_star_schema(spark, tables, database, {name: t(name).schema for name in schemas.WAREHOUSE})
    dims = {name: t(name) for name in schemas.WAREHOUSE if name != "fact_employee_activity"}
    load_dimension_tables(spark, dims, database, quarantine)
    return ingest_activity_facts(spark, t("fact_employee_activity"), dims, database, quarantine)


# ---------------------------------------------------------------------------
# The same results in SQL.


def _dimension_load_sql(table: str) -> str:
    key = schemas.PRIMARY_KEYS[table]
    too_long = " OR ".join(
        f"length({col}) > {limit}" for col, limit in schemas.TEXT_LIMITS.get(table, {}).items()
    ) or "false"
    return f"""SELECT '{table}' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE NOT bad) AS rows_loaded, COUNT(*) FILTER (WHERE bad) AS rows_rejected
FROM (SELECT {key} IS NULL OR COUNT(*) OVER (PARTITION BY {key}) > 1 OR COALESCE({too_long}, false) AS bad FROM {table})"""


LOAD_DIMENSION_TABLES_SQL = "\nUNION ALL\n".join(
    _dimension_load_sql(name) for name in schemas.WAREHOUSE if name != "fact_employee_activity"
)

INGEST_ACTIVITY_FACTS_SQL = """
SELECT DISTINCT f.* FROM fact_employee_activity f
WHERE f.activity_id IS NOT NULL
  AND (f.employee_id IS NULL OR f.employee_id IN (SELECT employee_id FROM dim_employee))
  AND (f.date_id IS NULL OR f.date_id IN (SELECT date_id FROM dim_date))
  AND (f.project_id IS NULL OR f.project_id IN (SELECT project_id FROM dim_project))
  AND (f.job_id IS NULL OR f.job_id IN (SELECT job_id FROM dim_job))
  AND (f.department_id IS NULL OR f.department_id IN (SELECT department_id FROM dim_department))
  AND (f.location_id IS NULL OR f.location_id IN (SELECT location_id FROM dim_location))
  AND (f.time_type_id IS NULL OR f.time_type_id IN (SELECT time_type_id FROM dim_time_type))
  AND COALESCE(length(f.activity_type) <= 50, true)
  AND COALESCE(length(f.status) <= 50, true)
  AND COALESCE(length(f.comment) <= 200, true)
"""
