"""Run counts against the jobs they summarise, and the shape of the main plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerank import jobs, schemas
from dinerank.operators import cdc
from dinerank.plans import corrections


def test_run_summary_counts(spark, small):
    summary = {r["crawl_id"]: r for r in jobs.run_summary(spark, small).collect()}
    flat = jobs.flatten_places(spark, small).groupBy("crawl_id").count().collect()
    snap = jobs.crawl_snapshots(spark, small)
    events = jobs.replay_changes(spark, small)
    for r in flat:
        assert summary[r["crawl_id"]]["hits"] == r["count"]
    for r in snap.groupBy("crawl_id").agg(F.count("*").alias("n"), F.count_if(F.col("photo_url") != "").alias("p")).collect():
        s = summary[r["crawl_id"]]
        assert (s["places"], s["photo_places"], s["state_rows"]) == (r["n"], r["p"], r["n"])
    for r in events.groupBy("crawl_id", "change_type").count().collect():
        assert summary[r["crawl_id"]]["inserts" if r["change_type"] == "INSERT" else "updates"] == r["count"]
    failed_ranks = (
        jobs.failed_responses(spark, small).select("crawl_id", "query_rank").distinct()
        .join(jobs.scan_responses(spark, small).select("crawl_id", "query_rank").distinct(), ["crawl_id", "query_rank"], "left_anti")
        .groupBy("crawl_id").count().collect()
    )
    assert sum(s["failed_requests"] for s in summary.values()) == sum(r["count"] for r in failed_ranks)


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_restaurant_scores", "recommendations", "weekly_scores_history", "replay_changes"])
def test_no_python_in_the_hot_path(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_taken_per_partition(spark, small):
    assert "TakeOrderedAndProject" in _plan(jobs.recommendations(spark, small))


def test_group_leaders_limit_before_the_shuffle(spark, small):
    plan = _plan(jobs.neighborhood_top_places(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.neighborhood_baselines(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "photo_url" not in scan and "hours" not in scan


def test_search_plan_without_broadcast_gives_the_same_rows(spark, small):
    """Above the broadcast threshold the area x type product is a partitioned join; the rows must not change."""
    broadcast_rows = sorted(jobs.search_plan(spark, small).collect())
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = jobs.search_plan(spark, small)
        partitioned_rows = sorted(plan.collect())
    finally:
        spark.conf.set(key, before)
    assert partitioned_rows == broadcast_rows
    assert [r["plan_rank"] for r in sorted(partitioned_rows, key=lambda r: r["plan_rank"])] == list(range(len(partitioned_rows)))


def _written_row(spark, path, schema, **values):
    """A table of one row in a file, whose size Spark knows."""
    spark.createDataFrame([tuple(values.get(f) for f in schema.fieldNames())], schema).write.parquet(str(path))
    return spark.read.schema(schema).parquet(str(path))


def _broadcasts(df):
    return df._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin")


def test_change_capture_broadcasts_run_times_only(spark, tmp_path):
    """The stored state is wide and covers every place, so it must not pass through the driver for each crawl."""
    state = _written_row(spark, tmp_path / "state", schemas.TABLES["change_state"], place_id="a")
    fields = [*schemas.RESTAURANT_CURRENT.fields, T.StructField("crawl_id", T.IntegerType())]
    snapshot = _written_row(spark, tmp_path / "snapshot", T.StructType(fields), place_id="a", crawl_id=1)
    run_times = spark.createDataFrame([(1, None)], "crawl_id int, run_ts timestamp_ntz")
    assert _broadcasts(cdc.detect_changes(snapshot, state, run_times)) == 1


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_corrections_do_not_gather_places_in_the_driver(spark, tmp_path, how):
    table = _written_row(spark, tmp_path / "photos", schemas.TABLES["place_photos"], place_id="a")
    assert _broadcasts(corrections.by_place(table, table.select("place_id"), how)) == 0
