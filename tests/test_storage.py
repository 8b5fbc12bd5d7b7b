"""Sinks and scratch storage: overlap refusal, partition overwrite modes and staged snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from workledger.sources import storage


def test_overlap_detection(spark, scratch):
    a = os.path.join(scratch, "data")
    assert storage.overlaps(spark, a, os.path.join(a, "part"))
    assert storage.overlaps(spark, os.path.join(a, "part"), a)
    assert not storage.overlaps(spark, a, os.path.join(scratch, "database"))
    with pytest.raises(ValueError):
        storage.refuse_overlap(spark, os.path.join(a, "x"), [a])


def test_static_and_dynamic_partition_overwrite(spark, scratch):
    path = os.path.join(scratch, "by_month")
    first = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)], "v int, year int, month int")
    storage.write_partitioned(first, path, ["year", "month"], sources=[])
    january = spark.createDataFrame([(3, 2024, 1)], "v int, year int, month int")
    storage.write_partitioned(january, path, ["year", "month"], dynamic=True, sources=[])
    assert sorted(spark_rows(spark.read.parquet(path))) == [(2, 2024, 2), (3, 2024, 1)]
    storage.write_partitioned(january, path, ["year", "month"], sources=[])
    assert sorted(spark_rows(spark.read.parquet(path))) == [(3, 2024, 1)]


def test_staged_snapshot_outlives_source_changes_and_is_removed(spark, scratch):
    source = os.path.join(scratch, "source")
    spark.createDataFrame([(1,), (2,)], "v int").write.parquet(source)
    with storage.staged(spark.read.parquet(source), "snapshot_under_test") as snap:
        spark.createDataFrame([(9,)], "v int").write.mode("overwrite").parquet(source)
        assert sorted(r.v for r in spark.table("snapshot_under_test").collect()) == [1, 2]
        assert sorted(r.v for r in snap.collect()) == [1, 2]
    assert not spark.catalog.tableExists("snapshot_under_test")


def test_markers_and_scratch_paths(spark):
    first, second = storage.scratch_path(spark, "t"), storage.scratch_path(spark, "t")
    assert first != second and first.startswith(storage.shared_dir(spark))
    marker = first + "/_done"
    assert not storage.path_exists(spark, marker)
    storage.mark_done(spark, marker)
    assert storage.path_exists(spark, marker)


def test_failed_overwrite_keeps_the_old_dataset(spark, scratch):
    path = f"{scratch}/kept"
    storage.write_overwrite(spark.range(5), path, sources=[])
    with pytest.raises(Exception, match="made to fail"):
        storage.write_overwrite(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path, sources=[])
    assert spark.read.parquet(path).count() == 5


def test_failed_replacement_leaves_the_new_rows_whole(spark, scratch, monkeypatch):
    path, kept = f"{scratch}/replaced", f"{scratch}/computed"
    storage.write_overwrite(spark.range(5), path, sources=[])
    monkeypatch.setattr(storage, "scratch_path", lambda *_: kept)
    reader = type(spark.read)
    monkeypatch.setattr(reader, "parquet", lambda self, *_: spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    with pytest.raises(Exception, match="made to fail") as failed:
        storage.write_overwrite(spark.range(3), path, sources=[])
    monkeypatch.undo()
    assert spark.read.parquet(kept).count() == 3 and any(kept in note for note in failed.value.__notes__)
