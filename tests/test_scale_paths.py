"""Results do not depend on file layout, on extra columns or on what an earlier run left behind."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cinegrid.operators.components import connected_components
from cinegrid.plans import feeds, history
from cinegrid.streaming import jobs
from compare import data_root

TABLES = ("feed_responses", "imdb_titles", "tmdb_titles")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables again, each as a folder of several part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in TABLES:
        spark.read.parquet(os.path.join(data_root("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", [
    jobs.stream_ingest_responses_job, jobs.stream_daily_feed_counts_job, jobs.stream_title_upsert_job,
    jobs.stream_hourly_trending_job,
])
def test_streams_read_files_and_folders_alike(spark, folders, job):
    one = sorted(map(str, job(spark, data_root("sf0.001")).collect()))
    assert one and sorted(map(str, job(spark, folders).collect())) == one


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(1000, 1600)]
    edges = spark.createDataFrame(chain + [(7, i) for i in range(8, 300)] + [(5, 5), (7, 7), (8, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {5: 5} | {i: 7 for i in range(7, 300)} | {i: 1000 for i in range(1000, 1601)}


def test_history_load_after_a_stopped_first_copy(spark, scratch):
    root = data_root("sf0.001")
    whole = history.load_catalog_history(spark, root).select("processed_date").distinct().count()
    os.makedirs(os.path.join(scratch, "history"))  # what a stopped first write leaves
    assert history.load_catalog_history(spark, root, scratch).select("processed_date").distinct().count() == whole


def test_a_day_that_becomes_empty_fails_the_gate(spark, tmp_path):
    root, out, day = data_root("sf0.01"), str(tmp_path / "out"), dt.date(2025, 3, 1)
    one = F.col("processed_date") == F.lit(day)
    assert feeds.run_daily(spark, root, out, one).count() > 0
    again = str(tmp_path / "again")
    for name in ("imdb_titles", "tmdb_titles", "id_links", "genre_codes"):
        table = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        for title in {"title", "primaryTitle"} & set(table.columns):
            table = table.filter(one).withColumn(title, F.lit(None).cast("string"))
        table.write.parquet(os.path.join(again, f"{name}.parquet"))
    assert feeds.run_daily(spark, again, out, one).count() == 0
    assert feeds.stage_gate(spark, out, one).first()["row_count"] == 0
