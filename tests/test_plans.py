"""Physical plans: pushed filters, pruned scans, broadcast joins, no Python in the core jobs."""

from __future__ import annotations

from playback.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plays_reads_only_the_text(spark, small_tables):
    plan = plan_of(jobs.clean_plays(spark, small_tables))
    assert "ReadSchema: struct<value:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_genre_ranking_plan(spark, small_tables):
    df = jobs.top10_genres(spark, small_tables)
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan  # map-side pre-aggregation before the shuffle
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_binge_plan_has_no_window_over_user_alone(spark, small_tables):
    plan = jobs.top_binge_watchers(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "bucket" in plan
    assert "PythonUDF" not in plan


def test_catalog_scan_is_pruned(spark, small_tables):
    plan = plan_of(jobs.clean_catalog(spark, small_tables))
    assert "ReadSchema: struct<record_id:bigint,catalog_file:string,value:string>" in plan


def test_catalog_is_broadcast_by_its_bytes_only(spark, small_tables):
    join = lambda: plan_of(jobs.enrich_plays(spark, small_tables))
    assert "BroadcastHashJoin" in join()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in join()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
