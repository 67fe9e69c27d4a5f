"""Replacing days: by new rows, by nothing, and for several tables at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import compare
from cinegrid.plans import feeds
from cinegrid.schemas import  struct

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]
KIND = struct("processed_date date, n bigint")


def table(spark, *rows):
    return spark.createDataFrame([(DAYS[d], n) for d, n in rows], "processed_date date, n long")


def held(store, name="t"):
    return sorted((DAYS.index(r[0]), r[1]) for r in store.read(name, KIND).collect())


def without_day(spark, root, day, target, blank):
    """The feed tables with no record for ``day``, or with records that have no title."""
    for name in ("imdb_titles", "tmdb_titles", "id_links", "genre_codes", "catalog_history"):
        rows = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        same = F.col("processed_date") == F.lit(day) if name.endswith("titles") else F.lit(False)
        if blank:
            for title in {"title", "primaryTitle"} & set(rows.columns if name.endswith("titles") else ()):
                rows = rows.withColumn(title, F.when(~same, F.col(title)))
        else:
            rows = rows.filter(~same)
        rows.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_a_page_that_becomes_empty_leaves_no_records(spark, tmp_path):
    kind = "response_id long, feed string, processed_date date, page int, requested_at timestamp, status int, body string"
    out, at = str(tmp_path / "out"), dt.datetime(2025, 1, 1, 12)
    for n, (body, want) in enumerate((('[{"id": "tt1"}, {"id": "tt2", "id": "tt3"}]', ["tt1", "tt3"]), ("[]", []))):
        root = str(tmp_path / f"in{n}")
        spark.createDataFrame([(n, "IMDB", DAYS[0], 1, at, 200, body)], kind).write.parquet(f"{root}/feed_responses.parquet")
        assert sorted(r["id"] for r in feeds.ingest_imdb_responses(spark, root, out).collect()) == want
