"""Maintenance jobs: new copies of the fact, checked against SQL and by their laws."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.plans import maintenance as mt
from workledger.sources.tables import Tables

CASES = [
    (mt.update_activity_status_job, mt.UPDATE_ACTIVITY_STATUS_SQL),
    (mt.dedupe_activity_facts_job, mt.DEDUPE_ACTIVITY_FACTS_SQL),
    (mt.write_clustered_activity_job, mt.WRITE_CLUSTERED_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


def test_update_sees_old_row_and_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 0)], "id long, s string, flag int")
    out = mt.update_where(df, "flag = 1", {"s": F.concat(F.col("s"), F.lit("!")), "flag": F.lit(9)})
    assert sorted(spark_rows(out)) == [(1, "a!", 9), (2, "b", None), (3, "c", 0)]


def test_update_refuses_its_own_source(spark):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    with pytest.raises(ValueError):
        mt.update_activity_status(
            t("fact_employee_activity"), root, predicate="activity_id = 1", status="X",
            sources=[t.path("fact_employee_activity")],
        )


def _fact(spark, rows):
    import datetime as dt

    from workledger import schemas

    base = dict(
        activity_id=1, employee_id=1, date_id=20250905, project_id=1, job_id=1, department_id=1, location_id=1,
        time_type_id=1, hours_worked=8.0, activity_type="Work", status="In Progress", overtime=False,
        start_time=dt.datetime(2025, 9, 5, 8), end_time=None, comment=None,
    )
    return spark.createDataFrame(
        [tuple({**base, **r}[c] for c in schemas.FACT_ACTIVITY.names) for r in rows], schemas.FACT_ACTIVITY
    )


def test_merge_replaces_whole_rows_inserts_new_ones_and_is_idempotent(spark, scratch):
    target = _fact(spark, [{"activity_id": 1}, {"activity_id": 1}, {"activity_id": 2, "status": "Cancelled"}])
    batch = _fact(spark, [{"activity_id": 1, "status": "Completed", "hours_worked": 9.0}, {"activity_id": 7}])
    once = mt.merge_activity_updates(target, batch, os.path.join(scratch, "v1"), sources=[])
    got = sorted((r.activity_id, r.status, r.hours_worked) for r in once.collect())
    assert got == [(1, "Completed", 9.0), (2, "Cancelled", 8.0), (7, "In Progress", 8.0)]
    twice = mt.merge_activity_updates(once, batch, os.path.join(scratch, "v2"), sources=[os.path.join(scratch, "v1")])
    assert_same_rows(spark_rows(once), spark_rows(twice))


def test_merge_computes_its_batch_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Rows without an identity match nothing, and repeated ones count once.
    target = _fact(spark, [{"activity_id": i} for i in (None, 1, 1, 2)])
    batch = _fact(spark, [{"activity_id": i, "status": None} for i in (None, 2, 2, 3)])
    merged = mt.merge_activity_updates(target, batch.mapInArrow(counted, batch.schema), os.path.join(scratch, "v1"), sources=[])
    expected = [(None, "In Progress"), (1, "In Progress"), (None, None), (2, None), (3, None)]
    assert_same_rows(spark_rows(merged.select("activity_id", "status")), expected)
    assert read.value == 4


def test_append_numbers_after_highest_identity(spark, scratch):
    fact = _fact(spark, [{"activity_id": 5}, {"activity_id": 41}, {"activity_id": 41}])
    # A batch of repeated rows made up for the test: both copies get their own identity.
    batch = _fact(spark, [{"date_id": 20250902}, {"date_id": 20250901}, {"date_id": 20250901}]).drop("activity_id")
    out = mt.append_with_new_ids(fact, batch, os.path.join(scratch, "table"))
    assert sorted(r.activity_id for r in out.collect()) == [42, 43, 44]
    assert_same_rows(spark_rows(out.drop("activity_id")), spark_rows(batch))


def test_clustered_files_hold_disjoint_key_ranges(spark, scratch):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    dest = os.path.join(scratch, "clustered")
    mt.write_clustered(t("fact_employee_activity"), dest, ["employee_id", "date_id"],
                       sources=[t.path("fact_employee_activity")], rows_per_file=3000)
    files = spark.read.parquet(dest).groupBy(F.input_file_name().alias("f")).agg(
        F.min(F.struct("employee_id", "date_id")).alias("lo"), F.max(F.struct("employee_id", "date_id")).alias("hi")
    ).collect()
    ranges = sorted((tuple(r.lo), tuple(r.hi)) for r in files if r.lo.employee_id is not None)
    assert len(ranges) > 5
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    one = spark.read.parquet(dest).filter("employee_id = 42").select(F.input_file_name()).distinct().count()
    assert one <= 2
