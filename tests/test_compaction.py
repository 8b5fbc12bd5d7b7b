"""Small files joined while others arrive."""

import glob

import pytest

from tests.helpers import assert_same_rows, spark_rows
from workledger.sources import compaction
from workledger.sources.compaction import (
    adopt_joined_files,
    compact_month_folders,
    join_small_files,
    read_month_folders,
    replaced_files,
)

COLUMNS = "employee_id long, date_id long, hours_worked double, year int, month int"


@pytest.fixture()
def lake(spark, scratch):
    """A dataset, and a function that delivers rows to it in a file of their own."""
    schema = spark.createDataFrame([], COLUMNS).schema

    def deliver(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.partitionBy("year", "month").mode("append").parquet(f"{scratch}/lake")

    for day in (None, 20240101, 20240102, 20240102):
        deliver((1, day, 2.5, 2024, 1), (None, day, None, 2024, 2))
    deliver((7, 20240301, 1.0, 2024, 3))
    return f"{scratch}/lake", schema, deliver


def read(spark, lake):
    return spark_rows(read_month_folders(spark, lake[0], lake[1]))


def test_rows_stay_while_files_are_joined(spark, lake):
    path, schema, deliver = lake
    before = read(spark, lake)
    assert len(before) == 9
    run = join_small_files(spark, path, schema)
    assert_same_rows(read(spark, lake), before)  # as a stopped run leaves it
    deliver((9, 20240103, 4.0, 2024, 1))
    adopt_joined_files(spark, path, run)
    after = before + [(9, 20240103, 4.0, 2024, 1)]
    assert_same_rows(read(spark, lake), after)
    assert_same_rows(spark_rows(spark.read.schema(schema).parquet(path)), after)
    assert len(read_month_folders(spark, path, schema).inputFiles()) == 4  # one per folder, and the late delivery
    compact_month_folders(spark, path, schema)  # joins the late file with an already joined one
    assert len(read_month_folders(spark, path, schema).inputFiles()) == 3
    assert_same_rows(read(spark, lake), after)
    assert join_small_files(spark, path, schema) is None


def test_of_two_compactions_at_once_one_counts(spark, lake):
    path, schema, deliver = lake
    first = join_small_files(spark, path, schema)
    deliver((9, 20240103, 4.0, 2024, 1))
    second = join_small_files(spark, path, schema)
    before = read(spark, lake)
    for run in (second, first):
        adopt_joined_files(spark, path, run)
        assert_same_rows(read(spark, lake), before)


def test_replaced_files_are_no_longer_read(spark, lake):
    path, schema, _ = lake
    compact_month_folders(spark, path, schema)
    gone = set(replaced_files(spark, path))
    delivered = {f[len(path) + 1 :] for f in glob.glob(f"{path}/year=*/month=*/*.parquet")}
    assert len(gone) == 8 and gone < delivered
    assert not any(f.endswith(tuple(gone)) for f in read_month_folders(spark, path, schema).inputFiles())


def test_large_folders_keep_several_files(spark, lake):
    path, schema, deliver = lake
    for part in range(4):
        deliver(*[(n, 20240401, float(n * part), 2024, 4) for n in range(5_000)])
    before = read(spark, lake)
    size = max(compaction._sizes(spark, path).values())
    compact_month_folders(spark, path, schema, target_bytes=int(size * 2.1))
    assert_same_rows(read(spark, lake), before)
    assert 1 <= sum("month=4" in f for f in read_month_folders(spark, path, schema).inputFiles()) <= 2


def test_nothing_to_join(spark, scratch):
    assert join_small_files(spark, f"{scratch}/none") is None
    assert read_month_folders(spark, f"{scratch}/none").count() == 0
