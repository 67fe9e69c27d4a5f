"""Plan-shape checks: the properties the jobs rely on to scale."""

import os
import re

from pyspark.sql import functions as F

import compare
from cinegrid.plans import feeds, history, reports


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_merge_run_without_python_or_whole_day_windows(spark):
    plan = _plan(feeds.merged_frame(feeds.FeedInputs.load(spark, compare.data_root("sf0.001"))))
    assert "EvalPython" not in plan and "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_reports_limit_groups_below_the_shuffle(spark):
    root = compare.data_root("sf0.001")
    for job in (reports.top_per_genre, reports.top_per_language, reports.top_popular):
        assert "WindowGroupLimit" in _plan(job(spark, root))


def test_one_day_history_read_prunes_partitions(spark, scratch):
    root = compare.data_root("sf0.001")
    history.load_catalog_history(spark, root, out=scratch)
    day = F.col("processed_date") == F.lit("2025-03-01").cast("date")
    df = history.read_history(spark, os.path.join(scratch, "history"), day)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(processed_date" in plan
    assert df.select("processed_date").distinct().count() <= 1
