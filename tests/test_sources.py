"""Landed responses and raw lines, with odd rows made up for the test."""

import datetime as dt
from cinegrid.sources.responses import ingest_responses

D0 = dt.date(2025, 1, 1)


def test_latest_usable_response_per_page(spark):
    ts = dt.datetime(2025, 1, 1, 5)
    rows = [
        (1, "TMDB", D0, 1, ts, 200, '{"page": 1, "results": [{"id": 1, "title": "a"}, {"id": 2}]}'),
        (2, "TMDB", D0, 2, ts, 500, '{"status_code": 11}'),
        (3, "TMDB", D0, 3, ts, 200, '{"page": 3, "results": [{"id": 5, "title": "old"}]}'),
        (4, "TMDB", D0, 3, ts + dt.timedelta(hours=1), 200, '{"page": 3, "results": [{"id": 6, "genre_ids": [28, 28]}'),
        (5, "TMDB", D0, 3, ts + dt.timedelta(hours=2), 200, '{"page": 3, "results": [{"id": 7, "genre_ids": [28, 28]}]}'),
        (6, "IMDB", D0, 1, ts, 200, '{"id": "tt1"}'),
        (7, "IMDB", D0, 2, ts, 200, '[{"id": "tt2", "numVotes": 5}, {"id": "tt3", "primaryTitle": " x "}]'),
        (8, "IMDB", D0, 3, ts, 503, None),
    ]
    resp = spark.createDataFrame(
        rows, "response_id bigint, feed string, processed_date date, page int, requested_at timestamp, "
              "status int, body string")
    tmdb = ingest_responses(resp, "TMDB")
    got = sorted((r["page"], r["position"], r["response_id"], r["id"]) for r in tmdb.records.collect())
    assert got == [(1, 0, 1, 1), (1, 1, 1, 2), (3, 0, 5, 7)]
    assert [r["response_id"] for r in tmdb.quarantine.collect()] == [4]
    imdb = ingest_responses(resp, "IMDB")
    got = sorted((r["page"], r["position"], r["id"], r["primaryTitle"]) for r in imdb.records.collect())
    assert got == [(2, 0, "tt2", None), (2, 1, "tt3", " x ")]
    assert [r["response_id"] for r in imdb.quarantine.collect()] == [6]


def test_literal_records_of_whole_table_equal_direct_evaluation(spark):
    """Every landed line of the odd table, parsed by Spark, against Python's own literal evaluation."""
    import ast
    import os

    import compare
    from cinegrid.plans import feeds

    root = compare.data_root("odd")
    got = {r["line_id"]: r for r in feeds.read_literal_records(spark, root).collect()}
    con = compare.duck(root)
    want = {}
    for line_id, line in con.execute("SELECT line_id, line FROM feed_lines").fetchall():
        text = line.strip()
        if not text:
            continue
        try:
            value = ast.literal_eval(text)
        except Exception:
            continue
        if isinstance(value, dict):
            want[line_id] = value
    assert set(got) == set(want)
    for line_id, value in want.items():
        row = got[line_id]
        title = value.get("title")
        assert row["title"] == (title if isinstance(title, str) else None)
        ident = value.get("id")
        assert row["id"] == (ident if isinstance(ident, str) else str(ident) if type(ident) is int else None)
        genres = value.get("genre_ids")
        assert row["genre_ids"] == (genres if isinstance(genres, list) else None)
    assert os.path.exists(root)


def test_headed_csv_round_trip_of_awkward_text(spark, scratch):
    from cinegrid.schemas import CATALOG
    from cinegrid.sources import sinks

    # Made-up titles with quotes, commas, a no-break space, line breaks and literal words.
    titles = ['He said "hi", then left', "Nobody's True North", "None", "True Lies", "a\xa0b", "two\nlines"]
    rows = [(D0, "TMDB", str(i), t, "movie", False, D0, "en", ["Drama", "Children's"], 7.0, 5, None, 1.5, None,
             None, 54.12) for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, CATALOG)
    sinks.write_csv_by_day(df, scratch)
    back = sorted(sinks.read_csv_by_day(spark, scratch, CATALOG).collect(), key=lambda r: int(r["movie_id"]))
    assert [r["title"] for r in back] == titles
    assert all(r["genres"] == ["Drama", "Children's"] for r in back)


def test_values_of_another_json_type_are_null(spark):
    rows = [
        (1, '[{"id": "a", "primaryTitle": 1984, "averageRating": "NaN", "numVotes": 5, "genres": ["x", 1]}, null, 5]'),
        (2, '[{"id": "b"}] and more'),
    ]
    body = spark.createDataFrame(rows, "page int, body string").selectExpr(
        "'IMDB' feed", "date'2025-01-01' processed_date", "page", "timestamp'2025-01-01' requested_at",
        "cast(page as long) response_id", "200 status", "body",
    )
    done = ingest_responses(body, "IMDB")
    got = sorted(done.records.select("position", "id", "primaryTitle", "averageRating", "numVotes", "genres").collect())
    assert [tuple(r) for r in got] == [(0, "a", None, None, 5, ["x", None]), (1, *[None] * 5), (2, *[None] * 5)]
    assert [r["page"] for r in done.quarantine.collect()] == [2]
