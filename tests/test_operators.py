"""Building blocks on small rows built here, including the odd cases: NULLs, repeats, boundaries."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from workledger.functions import dates
from workledger.operators.aggregates import aggregate_with_lookups
from workledger.operators.filters import as_flag, filter_equals, filter_threshold
from workledger.operators.ranges import partition_by_range
from workledger.operators.ranking import top_k_with_ties
from workledger.plans import lake_reports as lr
from workledger.plans import warehouse_tables as wt
from workledger.sources.tables import Tables, scan_month_range


def test_filter_equals_exact_and_collated(spark):
    df = spark.createDataFrame([("Completed",), ("completed",), ("Completed ",), (None,)], "status string")
    assert filter_equals(df, status="Completed").count() == 1
    assert filter_equals(df, collation="UTF8_LCASE_RTRIM", status="Completed").count() == 3


def test_threshold_is_strict_for_hours_and_inclusive_for_time(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(10.0, t0), (10.01, t0), (None, t0), (11.0, t0 - dt.timedelta(microseconds=1))],
        "hours_worked double, start_time timestamp_ntz",
    )
    out = filter_threshold(df, hours_above=10, since=t0).collect()
    assert [r.hours_worked for r in out] == [10.01]


def test_flags_accept_bits():
    assert as_flag(1) is True and as_flag(0) is False and as_flag(True) is True
    with pytest.raises(ValueError):
        as_flag(2)


def test_window_start_and_month_end():
    assert dates.window_start("2024-02-29", 24) == dt.date(2022, 2, 1)
    assert dates.window_start("2025-06-15", 24) == dt.date(2023, 6, 1)
    assert dates.month_end(dt.date(2024, 2, 10)) == dt.date(2024, 2, 29)


def test_strict_and_lenient_date_parsing(spark):
    df = spark.createDataFrame([("2024-01-05",), ("x",), ("2020-1-5",), (None,)], "d string")
    lenient = [r[0] for r in df.select(dates.parse_date("d", lenient=True)).collect()]
    assert lenient[0] == dt.date(2024, 1, 5) and lenient[1] is None and lenient[3] is None
    strict_text = [r[0] for r in df.select(dates.parse_date_strict_text("d")).collect()]
    assert strict_text == [dt.date(2024, 1, 5), None, None, None]
    with pytest.raises(Exception):
        df.filter("d = 'x'").select(dates.parse_date("d")).collect()


def test_lookup_aggregation_same_with_and_without_broadcast(spark):
    fact = spark.createDataFrame(
        [(1, 10, 2.0), (1, 10, None), (2, 10, 3.0), (3, 10, 1.0), (None, 10, 5.0), (1, 11, None)],
        "employee_id long, day long, hours double",
    )
    # Employee 1 is listed twice, so its facts count twice; employee 3 has no row.
    emp = spark.createDataFrame([(1, "A"), (1, "A"), (2, None)], "employee_id long, department string")
    measures = {"total": ("sum", "hours"), "mean": ("avg", "hours"), "n": ("rows", None)}
    broadcast = aggregate_with_lookups(fact, [(emp, "employee_id")], ["department", "day"], measures)
    shuffled = aggregate_with_lookups(fact, [(emp, "employee_id")], ["department", "day"], measures, max_rows=1)
    expected = [("A", 10, 4.0, 2.0, 4), ("A", 11, None, None, 2), (None, 10, 3.0, 3.0, 1)]
    assert_same_rows(spark_rows(broadcast), expected)
    assert_same_rows(spark_rows(shuffled), expected)
    # Over the bound, facts are reduced to the employee grain before the join.
    assert "_total_s" in shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert "_total_s" not in broadcast._jdf.queryExecution().optimizedPlan().toString()


def test_top_k_keeps_ties_across_slices(spark):
    rows = [("d", i, float(v)) for i, v in enumerate([9, 9, 8, 8, 8, 7, 7, 1, 0, 9])]
    df = spark.createDataFrame(rows, "dept string, emp long, total double")
    out = top_k_with_ties(df, ["dept"], "total", 5, tie_break_cols=["emp"], buckets=4)
    assert sorted((r.total, r.rank) for r in out.collect()) == sorted(
        [(9.0, 1)] * 3 + [(8.0, 4)] * 3
    )


def test_month_range_strict_and_lenient(spark, scratch):
    lake = os.path.join(scratch, "lake")
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "hr_fact_table.parquet"))
    src.write.partitionBy("year", "month").parquet(os.path.join(lake, "hr_fact_table.parquet"))
    rows = scan_month_range(spark, lake, (2025, 8), (2025, 10))
    assert {(r.year, r.month) for r in rows.select("year", "month").distinct().collect()} == {(2025, 8), (2025, 9)}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    with pytest.raises(FileNotFoundError):
        scan_month_range(spark, lake, (2025, 8), (2025, 10), strict=True)


def test_shared_project_reports_agree_with_separate_runs(spark, scratch):
    root = data_dir("odd")
    t = Tables(spark, root)
    names = ("hr_fact_table", "hr_dim_date", "hr_dim_employee", "dim_project")
    sources = [t.path(name) for name in names]
    with pytest.raises(ValueError):
        lr.trailing_project_reports(*map(t, names), sources[0], as_of="2025-06-15", sources=sources)
    out = lr.trailing_project_reports(*map(t, names), scratch, as_of="2025-06-15", sources=sources)
    assert_same_rows(spark_rows(out["quarterly_known_project_hours"]), duck_rows(root, lr.QUARTERLY_KNOWN_PROJECT_HOURS_SQL))
    assert_same_rows(spark_rows(out["department_project_avg_hours"]), duck_rows(root, lr.DEPARTMENT_PROJECT_AVG_HOURS_SQL))
    assert_same_rows(spark_rows(out["overloaded_days"]), duck_rows(root, lr.OVERLOADED_DAYS_SQL))


def test_insert_helpers_match_columns_by_name(spark, scratch):
    schema = spark.createDataFrame([], "department_id long, department_name string, description string").schema
    wt.create_star_schema(spark, os.path.join(scratch, "wh"), "wh_insert", {"dim_department": schema})
    wt.insert_values(spark, "wh_insert.dim_department", [("Łączność", 7)], ["department_name", "department_id"])
    reordered = spark.createDataFrame([("d", "n", 8)], "description string, department_name string, department_id long")
    wt.insert_select(spark, "wh_insert.dim_department", reordered)
    assert sorted(spark_rows(spark.table("wh_insert.dim_department"))) == [(7, "Łączność", None), (8, "n", "d")]


def test_partition_profile_includes_empty_partitions(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    out = lr.partition_profile(df, 8).collect()
    assert [r.partition_id for r in out] == list(range(8)) or sorted(r.partition_id for r in out) == list(range(8))
    assert sum(r.row_count for r in out) == 3


def test_salted_join_spreads_a_hot_key_and_keeps_every_row(spark):
    from workledger.operators.joins import hot_keys, join_dimension, salted_join

    rows = [(i, 1 if i % 2 == 0 else 4 + i % 499, float(i)) for i in range(4000)] + [(5000, None, 1.0)]
    fact = spark.createDataFrame(rows, "activity_id long, employee_id long, hours double")
    # Employee 1 (half of all facts) is listed twice; employee 3 has no row.
    dim = spark.createDataFrame(
        [(1, "A"), (1, "A2"), (2, "B")] + [(k, f"E{k}") for k in range(4, 400)], "employee_id long, name string"
    )
    hot = hot_keys(fact, "employee_id", fraction=0.5)
    assert [r[0] for r in hot.collect()] == [1]
    for how in ("inner", "left"):
        plain = fact.join(dim, "employee_id", how)
        salted = salted_join(fact, dim, "employee_id", how, hot=hot, salts=8)
        assert_same_rows(spark_rows(salted.select(*plain.columns)), spark_rows(plain))
        forced = join_dimension(fact, dim, "employee_id", how, max_rows=0)
        assert_same_rows(spark_rows(forced.select(*plain.columns)), spark_rows(plain))
    joined = salted_join(fact, dim, "employee_id", hot=hot, salts=8)
    assert "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_cluster_settings_scale_with_input():
    from workledger.session import cluster_settings

    small = cluster_settings(10 * 1024**3, 64)
    large = cluster_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 20_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_tables_follow_a_layout_and_named_locations(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "hr_dim_date.parquet")
    spark.read.parquet(src).write.parquet(os.path.join(scratch, "hr_dim_table", "dim_date"))
    spark.read.parquet(src).write.parquet(os.path.join(scratch, "hr_dim_date"))
    by_layout = Tables(spark, scratch, layout="{root}/{name}")
    by_location = Tables(spark, scratch, locations={"hr_dim_date": os.path.join(scratch, "hr_dim_table", "dim_date")})
    assert by_layout("hr_dim_date").count() == by_location("hr_dim_date").count() == 1461
    assert by_location("hr_dim_date").schema == by_layout("hr_dim_date").schema



def test_salted_join_on_a_struct_key(spark):
    from pyspark.sql import functions as F

    from workledger.operators.joins import hot_keys, salted_join

    fact = spark.createDataFrame([(i, 1 if i % 2 else i) for i in range(2000)], "id long, k long").select(
        "id", F.struct("k", F.lit(0).alias("p")).alias("point")
    )
    dim = spark.createDataFrame([(k, k * 10) for k in range(2000)], "k long, v long").select(
        F.struct("k", F.lit(0).alias("p")).alias("point"), "v"
    )
    hot = hot_keys(fact, "point", fraction=0.5)
    assert hot.count() == 1
    assert_same_rows(spark_rows(salted_join(fact, dim, "point", hot=hot, salts=4)), spark_rows(fact.join(dim, "point")))


def test_lookup_filter_applies_before_or_after_pre_aggregation(spark):
    fact = spark.createDataFrame(
        [(1, 10, 2.0), (1, 20, 3.0), (2, 10, 4.0)], "employee_id long, project_id long, hours double"
    )
    emp = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "employee_id long, department string")
    projects = spark.createDataFrame([(10, "X"), (20, "Y")], "project_id long, project string")
    measures = {"total": ("sum", "hours")}
    # The project name comes from a broadcast dimension, the department from one joined after pre-aggregation.
    on_small = aggregate_with_lookups(
        fact, [(projects, "project_id"), (emp, "employee_id")], ["department"], measures,
        where=F.col("project") == "X", max_rows=2,
    )
    on_large = aggregate_with_lookups(
        fact, [(projects, "project_id"), (emp, "employee_id")], ["department"], measures,
        where=F.col("department") == "A", max_rows=2,
    )
    assert sorted(spark_rows(on_small)) == [("A", 2.0), ("B", 4.0)]
    assert sorted(spark_rows(on_large)) == [("A", 5.0)]
    # Employees (three rows) exceed the bound of two, so they were joined after pre-aggregation.
    assert "_total_s" in on_large._jdf.queryExecution().optimizedPlan().toString()


def test_ranges_are_disjoint_and_keep_all_rows(spark):
    name = "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 2 = 0 THEN 'often' ELSE element_at(array('', 'é', 'Z', 'a', '\U0001F600', '\uFFFD'), int(id % 6) + 1) END"
    some = spark.range(4_000).selectExpr(f"{name} AS name", "nullif(id % 900, 7) AS id", "timestamp_seconds(id) AS at", "array(id, NULL) AS more")
    rows = some.unionByName(some.limit(300))  # repeats
    ranged = partition_by_range(rows, 6, ["name", "id"], rows=4_300, packed_bytes=5_000)
    assert ranged.schema == rows.schema
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")  # each task packs several times
    try:
        assert_same_rows(spark_rows(ranged.withColumn("more", F.to_json("more"))), spark_rows(rows.withColumn("more", F.to_json("more"))))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = F.struct("name", "id")
    found = ranged.groupBy(F.spark_partition_id().alias("n")).agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("size"))
    assert found.count() == 6 and found.agg(F.max("size")).first()[0] < 1_100
    assert found.alias("a").join(found.alias("b"), F.expr("a.n < b.n AND a.last >= b.first")).count() == 0
    assert partition_by_range(rows.limit(0), 3, ["id"], rows=0).count() == 0


def test_ranges_move_under_half_the_bytes_of_single_rows(spark):
    def moved(df):
        df.collect()
        nodes, found = [df._jdf.queryExecution().executedPlan()], 0
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            written = node.metrics().get("shuffleBytesWritten")
            found += written.get().value() if written.isDefined() else 0
        return found

    fact = Tables(spark, data_dir("sf0.01"))("fact_employee_activity")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        single = moved(fact.repartitionByRange(4, "project_id", "activity_id"))
        assert 0 < moved(partition_by_range(fact, 4, ["project_id", "activity_id"], rows=fact.count())) < single / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
