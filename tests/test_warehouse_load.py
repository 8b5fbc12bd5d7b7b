"""Several writers on one fact table: no repeated identities, no lost rows, kept rejections."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from workledger import schemas
from workledger.plans import warehouse_load, warehouse_tables
from workledger.plans.warehouse_tables import create_star_schema, insert_select
from workledger.sources.storage import checkpointed

DIMENSIONS = [d for _, _, d, _ in schemas.FOREIGN_KEYS]


def activities(spark, rows):
    """Facts from (activity_id, employee_id, comment); other columns are NULL."""
    given = spark.createDataFrame(rows, "activity_id long, employee_id long, comment string")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT_ACTIVITY])


@pytest.fixture()
def loader(spark, scratch):
    database = f"wl_{uuid.uuid4().hex[:8]}"
    create_star_schema(spark, os.path.join(scratch, "tables"), database, schemas.WAREHOUSE)
    one = spark.range(1, 3)
    for name in DIMENSIONS:
        schema = schemas.WAREHOUSE[name]
        insert_select(spark, f"{database}.{name}", one.select(*[
            F.col("id").alias(f.name) if i == 0 else F.lit(None).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)
        ]))
    return warehouse_load.FactLoader(database, os.path.join(scratch, "quarantine"))


def held(loader, spark):
    return sorted((r.activity_id, r.comment) for r in loader.facts(spark).collect())


def test_writers_share_one_table_without_repeating_identities(spark, loader, scratch, monkeypatch):
    monkeypatch.setattr(warehouse_load, "IDS_PER_CHUNK", 2)
    first = activities(spark, [(1, 1, "a"), (1, 1, "a"), (7, None, "b"), (3, 9, "orphan"), (None, 1, "no id")])
    for _ in range(2):  # the second time stands for a repeat after a stop
        loader.append(first, "first")
    assert held(loader, spark) == [(1, "a"), (7, "b")]

    inbox, checkpoint = os.path.join(scratch, "inbox"), os.path.join(scratch, "checkpoint")
    activities(spark, [(1, 1, "changed later"), (8, 2, "c")]).write.parquet(f"{inbox}/one")
    loader.run_stream(spark, f"{inbox}/*", checkpoint)
    activities(spark, [(8, 2, "c"), (5, 2, "d"), (6, 1, "x" * 201)]).write.parquet(f"{inbox}/two")
    loader.run_stream(spark, f"{inbox}/*", checkpoint, max_files_per_trigger=1)
    assert held(loader, spark) == [(1, "a"), (5, "d"), (7, "b"), (8, "c")]

    for load in ("batch-1", "batch-2"):
        loader.append_numbered(activities(spark, [(5, 2, "new d"), (1, 1, "new a"), (8, 2, "new c"), (2, 9, "orphan")]), load)
    assert held(loader, spark)[4:] == [(9, "new a"), (10, "new d"), (11, "new c"), (12, "new a"), (13, "new d"), (14, "new c")]

    reasons = {(r["load"].split("-")[0], r.activity_id, r.reject_reason) for r in loader.rejected(spark).collect()}
    assert reasons == {
        ("first", 3, "orphan employee_id"), ("first", None, "null key"),
        ("stream", 6, "comment longer than 200"), ("batch", 2, "orphan employee_id"),
    }


def test_a_load_shuffles_its_rows_once(spark, loader, monkeypatch):
    shuffles = []

    def counted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(activity_id"))
        return checkpointed(df)

    for module in (warehouse_load, warehouse_tables):
        monkeypatch.setattr(module, "checkpointed", counted)
    loader.append(activities(spark, [(1, 1, "a"), (1, 1, "a"), (2, 9, "orphan")]), "first")
    assert sum(shuffles) == 1 and held(loader, spark) == [(1, "a")]


def test_an_empty_load_changes_nothing(spark, loader):
    loader.append(activities(spark, []), "empty")
    loader.append_numbered(activities(spark, []), "empty-batch")
    assert held(loader, spark) == []
