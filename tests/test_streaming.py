"""Streaming jobs over landing folders the tests fill batch by batch."""

import datetime as dt
import os

from cinegrid.streaming import jobs

D0 = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1, 6)


def _land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _tmdb_row(seq, day, landed, mid, title="T", votes=1, pop=1.0):
    return (seq, day, landed, 1, mid, title, "movie", False, "2020-01-01", "en", [28], 7.0, votes, pop)


def test_title_upsert_resumes_and_keeps_newest(spark, scratch):
    src, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    _land(spark, src, [_tmdb_row(2, D0 + dt.timedelta(1), T0, 7, " new ", 5, 2.0)], jobs.TMDB_LANDED, "b1")
    first = {r["id"]: r for r in jobs.stream_title_upsert(spark, src, out).collect()}
    assert first[7]["title"] == "new"
    # A late row of an older day lands after a restart; it must not win.
    _land(spark, src, [_tmdb_row(1, D0, T0 + dt.timedelta(days=3), 7, "old", 9, 9.0),
                       _tmdb_row(3, D0, T0, 8, "other")], jobs.TMDB_LANDED, "b2")
    again = {r["id"]: r for r in jobs.stream_title_upsert(spark, src, out).collect()}
    assert (again[7]["title"], again[7]["vote_count"], again[7]["last_date"]) == ("new", 5, D0 + dt.timedelta(1))
    assert set(again) == {7, 8}
    # Restarting with nothing new changes nothing.
    assert sorted(jobs.stream_title_upsert(spark, src, out).collect()) == sorted(again.values())


def test_daily_counts_drop_late_records_and_copies(spark, scratch):
    imdb_src, tmdb_src = os.path.join(scratch, "imdb"), os.path.join(scratch, "tmdb")
    out = os.path.join(scratch, "out")
    _land(spark, imdb_src, [], jobs.IMDB_LANDED, "b0")
    rows = [
        _tmdb_row(1, D0, T0, 7), _tmdb_row(1, D0, T0, 7),                     # a copy
        _tmdb_row(2, D0, T0 + dt.timedelta(days=2, hours=17), 8),             # late but within bound
        _tmdb_row(3, D0, dt.datetime(2025, 1, 4), 9),                         # at the bound: dropped
    ]
    _land(spark, tmdb_src, rows, jobs.TMDB_LANDED, "b1")
    got = jobs.stream_daily_feed_counts(spark, imdb_src, tmdb_src, out).collect()
    assert [(r["feed"], r["processed_date"], r["records"], r["movies"]) for r in got] == [("TMDB", D0, 2, 2)]
    _land(spark, tmdb_src, [_tmdb_row(4, D0, T0, 7)], jobs.TMDB_LANDED, "b2")
    got = jobs.stream_daily_feed_counts(spark, imdb_src, tmdb_src, out).collect()
    assert [(r["records"], r["movies"]) for r in got] == [(3, 2)]


def test_hourly_trending_counts_records_once(spark, scratch):
    src, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    rows = [_tmdb_row(1, D0, T0, 7), _tmdb_row(1, D0, T0, 7), _tmdb_row(2, D0, T0, 7), _tmdb_row(3, D0, T0, 8)]
    _land(spark, src, rows, jobs.TMDB_LANDED, "b1")
    jobs.stream_hourly_trending(spark, src, out)
    _land(spark, src, [_tmdb_row(4, D0, T0 + dt.timedelta(minutes=5), 8), _tmdb_row(5, D0, T0, 8)], jobs.TMDB_LANDED, "b2")
    got = [(r["position"], r["id"], r["appearances"]) for r in jobs.stream_hourly_trending(spark, src, out).collect()]
    assert got == [(1, 8, 3), (2, 7, 2)]


def test_response_stream_replaces_page_rows(spark, scratch):
    src, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    schema = jobs.RESPONSES
    _land(spark, src, [(1, "IMDB", D0, 1, T0, 200, '[{"id": "tt1", "primaryTitle": "a", "numVotes": 3}]')], schema, "b1")
    first = jobs.stream_ingest_responses(spark, src, out).collect()
    assert [(r["movie_id"], r["vote_count"]) for r in first] == [("tt1", 3)]
    _land(spark, src, [(2, "IMDB", D0, 1, T0 + dt.timedelta(hours=1), 200, '[{"id": "tt2"}, {"id": "tt3"}]'),
                       (3, "IMDB", D0, 1, T0 + dt.timedelta(hours=2), 500, "oops")], schema, "b2")
    got = sorted((r["position"], r["movie_id"], r["response_id"]) for r in jobs.stream_ingest_responses(spark, src, out).collect())
    assert got == [(0, "tt2", 2), (1, "tt3", 2)]


def test_title_upsert_takes_many_small_files_at_once_and_merges_once(spark, scratch):
    src, out = os.path.join(scratch, "land"), os.path.join(scratch, "out")
    for i in range(6):
        _land(spark, src, [_tmdb_row(i, D0, T0, 7, f"t{i}"), _tmdb_row(10 + i, D0, T0, i + 20)], jobs.TMDB_LANDED, f"b{i}")
    got = {r["id"]: r["title"] for r in jobs.stream_title_upsert(spark, src, out).collect()}
    assert got == {7: "t5"} | {i + 20: "T" for i in range(6)}
    assert len([f for f in os.listdir(os.path.join(out, "updates")) if f.startswith("batch=")]) == 1
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))  # the movie table holds the values
    _land(spark, src, [_tmdb_row(99, D0, T0, 7, "last")], jobs.TMDB_LANDED, "b9")
    assert {r["id"]: r["title"] for r in jobs.stream_title_upsert(spark, src, out).collect()} == got | {7: "last"}
    assert len([f for f in os.listdir(os.path.join(out, "titles")) if f.startswith("version=")]) == 2
