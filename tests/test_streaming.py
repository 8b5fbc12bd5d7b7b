"""Streaming jobs: results over the whole table, and restarts as files keep arriving."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.plans.maintenance import append_with_new_ids
from workledger.streaming import activities as st

CASES = [
    (st.stream_ingest_activities_job, st.STREAM_INGEST_ACTIVITIES_SQL),
    (st.stream_daily_department_hours_job, st.STREAM_DAILY_DEPARTMENT_HOURS_SQL),
    (st.stream_overload_alerts_job, st.STREAM_OVERLOAD_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(spark_rows(job(spark, root)), duck_rows(root, sql))


@pytest.fixture()
def arrivals(spark, scratch):
    """The odd table split into three deliveries; copies of one activity may land in different ones."""
    fact = spark.read.parquet(os.path.join(data_dir("odd"), "fact_employee_activity.parquet"))
    staged = fact.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns], F.monotonically_increasing_id()), F.lit(3)))
    staged = staged.checkpoint()
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    return fact, staged, inbox


def _deliver(staged, inbox, part):
    staged.filter(F.col("_bucket") == part).drop("_bucket").write.parquet(os.path.join(inbox, f"delivery{part}"))


def _flat(inbox):
    return os.path.join(inbox, "*")


def test_ingest_resumes_exactly_once(spark, scratch, arrivals):
    fact, staged, inbox = arrivals
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for part in range(3):
        _deliver(staged, inbox, part)
        out = st.run_activity_ingest(spark, _flat(inbox), table, ckpt, max_files_per_trigger=2)
    expected = fact.dropDuplicates(["activity_id"])
    assert out.count() == expected.count() == out.select("activity_id").distinct().count()
    assert_same_rows(spark_rows(out), spark_rows(expected))
    again = st.run_activity_ingest(spark, _flat(inbox), table, ckpt)
    assert again.count() == expected.count()


def test_daily_hours_and_alerts_survive_restarts(spark, scratch, arrivals):
    fact, staged, inbox = arrivals
    result, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt_daily")
    out_alerts, ckpt_alerts = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt_alerts")
    for part in range(3):
        _deliver(staged, inbox, part)
        daily = st.run_daily_department_hours(spark, _flat(inbox), result, ckpt)
        alerts, final = st.run_overload_alerts(spark, _flat(inbox), out_alerts, ckpt_alerts)
    root = data_dir("odd")
    assert_same_rows(spark_rows(daily), duck_rows(root, st.STREAM_DAILY_DEPARTMENT_HOURS_SQL))
    assert_same_rows(spark_rows(final), duck_rows(root, st.STREAM_OVERLOAD_ALERTS_SQL))
    keys = [(r.employee_id, r.activity_date) for r in alerts.collect()]
    assert len(keys) == len(set(keys))
    over_once = {(r[0], r[1]) for r in duck_rows(root, st.STREAM_OVERLOAD_ALERTS_SQL)}
    assert over_once <= set(keys)


def test_stream_and_batches_share_one_table(spark, scratch):
    fact = spark.read.parquet(os.path.join(data_dir("sf0.01"), "fact_employee_activity.parquet")).dropDuplicates(["activity_id"])
    ids = [r[0] for r in fact.select("activity_id").orderBy("activity_id").limit(1110).collect()]
    table, inbox = os.path.join(scratch, "fact"), os.path.join(scratch, "inbox")
    fact.filter(F.col("activity_id") <= ids[999]).write.parquet(table)
    fact.filter(F.col("activity_id").between(ids[990], ids[1099])).write.parquet(inbox)
    assert st.run_activity_ingest(spark, inbox, table, os.path.join(scratch, "first")).count() == 1100
    # Without its progress folder the same delivery is processed again.
    assert st.run_activity_ingest(spark, inbox, table, os.path.join(scratch, "second")).count() == 1100
    batch = fact.filter(F.col("activity_id") > ids[1099]).limit(10).drop("activity_id")
    for total in (1110, 1120):
        append_with_new_ids(fact.limit(0), batch, table)
        rows = spark.read.parquet(table)
        assert rows.count() == rows.select("activity_id").distinct().count() == total
