"""Maintenance of the warehouse activity fact stored as Parquet.

Parquet files are immutable, so every change (an update, an upsert, a
deduplication or a re-clustering) writes a new copy of the table that the
caller then adopts. A job never writes where it reads, so a failed run leaves
the source untouched and a rerun starts from the same input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger import schemas
from workledger.operators.identity import assign_dense_ids
from workledger.operators.ranges import partition_by_range
from workledger.sources.storage import checkpointed, path_exists, refuse_overlap, scratch_path, write_overwrite
from workledger.sources.tables import Tables

FACT_COLUMNS = schemas.FACT_ACTIVITY.names

def _read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_ACTIVITY).parquet(path)


def update_where(df: DataFrame, predicate: Column | str, assignments: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` with ``assignments`` applied where ``predicate`` is true.

    Every assignment sees the old row. Rows where the predicate is false or
    NULL are unchanged.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()})


def update_activity_status(
    fact: DataFrame, dest: str, *, predicate: Column | str, status: str, sources: list[str]
) -> DataFrame:
    """Write a copy of the fact with ``status`` set on the rows matching ``predicate``."""
    updated = update_where(fact, predicate, {"status": F.lit(status)})
    write_overwrite(updated, dest, sources=sources)
    return _read_fact(fact.sparkSession, dest)


def dedupe_activities(fact: DataFrame) -> DataFrame:
    """One row per activity identity; copies are equal, so any copy may stay."""
    return fact.dropDuplicates(["activity_id"])


def dedupe_activity_facts(fact: DataFrame, dest: str, *, sources: list[str]) -> DataFrame:
    """Write the fact without re-delivered copies as a new table."""
    write_overwrite(dedupe_activities(fact), dest, sources=sources)
    return _read_fact(fact.sparkSession, dest)


def merge_by_key(
    target: DataFrame, batch: DataFrame, key: str = "activity_id", *, unique_keys: bool = False
) -> DataFrame:
    """Upsert: batch rows replace target rows with the same key whole; other batch rows are added.

    With ``unique_keys``, neither side repeats a key. A single join then does
    it, which computes the batch once instead of twice.
    """
    if unique_keys:
        both = target.join(batch.select(key, F.struct(*target.columns).alias("_new")), key, "full_outer")
        newest = [F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in target.columns]
        return both.select(*newest)
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_activity_updates(target: DataFrame, batch: DataFrame, dest: str, *, sources: list[str]) -> DataFrame:
    """Write the target merged with ``batch`` on ``activity_id`` as a new version of the table.

    Re-delivered copies in either input count once. Applying the same batch
    to the new version gives the same table again.
    """
    merged = merge_by_key(dedupe_activities(target), dedupe_activities(batch), unique_keys=True)
    write_overwrite(merged, dest, sources=sources)
    return _read_fact(target.sparkSession, dest)


def review_changes(current: DataFrame, new: DataFrame, key: str = "activity_id") -> DataFrame:
    """What adopting ``new`` in place of ``current`` would change: one row per key that differs.

    ``change`` is ``added``, ``removed`` or ``changed``, with the names of the
    differing columns in the latter case. Both versions hold each key once.
    Two NULLs are equal; texts are compared exactly.
    """
    others = [c for c in current.columns if c != key]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.struct(*others).alias(name))

    both = packed(current, "old").join(packed(new, "new"), key, "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in others])
    )
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(key, kind.alias("change"), differing.alias("changed_columns"))
    found = found.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))


def append_with_new_ids(fact: DataFrame, batch: DataFrame, table_path: str) -> DataFrame:
    """Number the batch after the highest identity so far and append it to ``table_path`` by column name.

    Identities of ``fact`` and those that the table holds by now both count,
    so appends that follow one another share none. Returns the appended rows
    as read back from the table.
    """
    spark = fact.sparkSession
    held = fact.select("activity_id")
    if path_exists(spark, table_path):
        held = held.unionByName(_read_fact(spark, table_path).select("activity_id"))
    highest = held.agg(F.max("activity_id")).first()[0] or 0
    # Stored once, as numbering reads the batch more than once and must see the same rows.
    # Numbered in date order; the calendar bounds the distinct dates.
    numbered = assign_dense_ids(
        checkpointed(batch.select(*[c for c in FACT_COLUMNS if c != "activity_id"])),
        [F.col("date_id")],
        start=highest + 1,
        id_col="activity_id",
    ).select(*FACT_COLUMNS)
    numbered.write.mode("append").parquet(table_path)
    return _read_fact(fact.sparkSession, table_path).filter(F.col("activity_id") > F.lit(highest))


#: Files of a clustered copy, as long as each holds a sensible number of rows.
CLUSTERED_FILES = 32
LEAST_ROWS_PER_FILE, MOST_ROWS_PER_FILE = 1_000, 2_000_000


def write_clustered(
    fact: DataFrame,
    dest: str,
    keys: list[str],
    *,
    sources: list[str],
    rows_per_file: int | None = None,
    bloom_filter_columns: tuple[str, ...] = ("employee_id",),
) -> DataFrame:
    """Rewrite the fact so that reads selective on ``keys`` touch few files.

    Rows are range-partitioned on the keys and sorted within each file, so
    files hold disjoint, ordered key ranges and Parquet min/max statistics
    skip the rest. A hot key (the pool account) is split by the next key, and
    finally by the identity, into several files. Bloom filters on ``bloom_filter_columns`` skip row groups
    for point lookups. Each index order of the original schema gets its own
    copy: (employee_id, date_id), project_id, status, start_time or
    department_id.
    """
    refuse_overlap(fact.sparkSession, dest, sources)
    rows = fact.count()
    if rows_per_file is None:
        rows_per_file = min(MOST_ROWS_PER_FILE, max(LEAST_ROWS_PER_FILE, rows // CLUSTERED_FILES))
    files = max(1, math.ceil(rows / rows_per_file))
    # The identity breaks ties, so even one key value holding a large share
    # of the rows is split over several files.
    order = list(keys) + (["activity_id"] if "activity_id" in fact.columns and "activity_id" not in keys else [])
    clustered = partition_by_range(fact, files, order, rows=rows).sortWithinPartitions(*order)
    writer = clustered.write.mode("overwrite")
    for col in bloom_filter_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(dest)
    return _read_fact(fact.sparkSession, dest)


# ---------------------------------------------------------------------------
# Standard runs over a storage root, writing into fresh folders of the shared scratch space.


def update_activity_status_job(spark: SparkSession, root: str, status="BlockedTest", dest=None):
    t = Tables(spark, root)
    fact = t("fact_employee_activity")
    smallest = fact.agg(F.min("activity_id")).first()[0]
    return update_activity_status(
        fact,
        dest or scratch_path(spark, "fact_updated"),
        predicate=F.col("activity_id") == F.lit(smallest),
        status=status,
        sources=[t.path("fact_employee_activity")],
    )


def dedupe_activity_facts_job(spark: SparkSession, root: str, dest=None):
    t = Tables(spark, root)
    return dedupe_activity_facts(
        t("fact_employee_activity"), dest or scratch_path(spark, "fact_deduped"), sources=[t.path("fact_employee_activity")]
    )


def write_clustered_activity_job(spark: SparkSession, root: str, keys=("employee_id", "date_id"), dest=None):
    t = Tables(spark, root)
    return write_clustered(
        t("fact_employee_activity"), dest or scratch_path(spark, "fact_clustered"), list(keys),
        sources=[t.path("fact_employee_activity")],
    )


# ---------------------------------------------------------------------------
# The same results in SQL.

UPDATE_ACTIVITY_STATUS_SQL = """
SELECT activity_id, employee_id, date_id, project_id, job_id, department_id, location_id, time_type_id,
       hours_worked, activity_type,
       CASE WHEN activity_id = (SELECT MIN(activity_id) FROM fact_employee_activity) THEN 'BlockedTest' ELSE status END
         AS status,
       overtime, start_time, end_time, comment
FROM fact_employee_activity
"""

DEDUPE_ACTIVITY_FACTS_SQL = "SELECT DISTINCT * FROM fact_employee_activity"

WRITE_CLUSTERED_ACTIVITY_SQL = "SELECT * FROM fact_employee_activity"
