"""Unit tests of the operators on small rows built here, including odd ones."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cinegrid.functions.dates import valid_iso_date
from cinegrid.functions.genres import genres_to_text, map_genre_codes, parse_genre_text
from cinegrid.functions.numbers import round_half_even_2
from cinegrid.functions.text import unicode_trim
from cinegrid.operators import enrich, scoring
from cinegrid.schemas import CLEAN_STAGE_COLUMNS

D0 = dt.date(2025, 1, 1)
GENRES = {12: "Adventure", 14: "Fantasy", 16: "Animation", 18: "Drama", 27: "Horror", 28: "Action", 35: "Comedy",
          36: "History", 37: "Western", 53: "Thriller", 80: "Crime", 99: "Documentary", 878: "Sci-Fi",
          9648: "Mystery", 10402: "Music", 10749: "Romance", 10751: "Family", 10752: "War", 10770: "TV Movie"}


def _clean(spark, rows):
    """Clean-stage rows from (seq, source, movie_id, votes, metascore, popularity, imdb_id)."""
    data = [
        (D0, seq, src, mid, f"Movie {mid}", "movie", False, dt.date(2000, 1, 1), "en", ["Drama"], 7.0, votes,
         meta, pop, None, imdb)
        for seq, src, mid, votes, meta, pop, imdb in rows
    ]
    schema = ("processed_date date, ingest_seq bigint, source string, movie_id string, title string, "
              "media_type string, is_adult boolean, release_date date, language string, genres array<string>, "
              "rating double, vote_count int, metascore int, popularity double, runtime int, imdb_movie_id string")
    return spark.createDataFrame(data, schema).select(*CLEAN_STAGE_COLUMNS)


def _worked_example(spark):
    imdb = _clean(spark, [
        (1, "IMDB", "tt1", 100, 50, None, "tt1"),
        (2, "IMDB", "tt2", 10100, 80, None, "tt2"),
        (3, "IMDB", "tt3", 20100, 60, None, "tt3"),
        (4, "IMDB", "tt2", 5100, 66, None, "tt2"),
    ])
    tmdb = _clean(spark, [
        (1, "TMDB", "11", 1, None, 10.0, "tt1"),
        (2, "TMDB", "12", 5001, None, 60.0, "tt9"),
        (3, "TMDB", "13", 10001, None, 110.0, None),
        (4, "TMDB", "14", 2501, None, 30.0, None),
        (5, "TMDB", "15", 1001, None, 20.0, "tt9"),
    ])
    return imdb, tmdb


def test_one_row_or_equal_votes_score_zero(spark):
    one = _clean(spark, [(1, "IMDB", "tt1", 500, 70, None, "tt1")])
    assert [r["normalized_score"] for r in scoring.score_imdb(one).collect()] == [0.0]
    same = _clean(spark, [(1, "TMDB", "1", 50, None, 1.0, None), (2, "TMDB", "2", 50, None, 9.0, None)])
    assert [r["normalized_score"] for r in scoring.score_tmdb(same).collect()] == [0.0, 0.0]


def test_text_date_and_rounding_functions(spark):
    df = spark.createDataFrame(
        [(" \tTitle\r\n ", "2024-02-29", 54.125), ("", "2024-02-30", 2.675), (None, "15/03/2024", 0.125),
         ("x", "2024", 1.005), ("y", "TBA", -0.125), ("z", "2024-01-01\n", 7.0)],
        "t string, d string, x double",
    )
    got = df.select(unicode_trim("t").alias("t"), valid_iso_date("d").alias("d"),
                    round_half_even_2("x").alias("x")).collect()
    assert [r["t"] for r in got] == ["Title", "", None, "x", "y", "z"]
    assert [r["d"] for r in got] == [dt.date(2024, 2, 29), None, None, None, None, None]
    assert [r["x"] for r in got] == [round(v, 2) for v in (54.125, 2.675, 0.125, 1.005, -0.125, 7.0)]


def test_genre_codes_and_list_text(spark):
    m = F.create_map(*[x for k, v in sorted(GENRES.items()) for x in (F.lit(k), F.lit(v))])
    df = spark.createDataFrame([([28, 9999, 28],), (None,), ([],), ([10769, 0, 35],)], "g array<int>")
    assert [r[0] for r in df.select(map_genre_codes("g", m)).collect()] == [
        ["Action", "Action"], [], [], ["Comedy"]]
    texts = spark.createDataFrame(
        [("['Action', 'Drama']",), ('["Children\'s", \'War\']',), ("[]",), (None,), ("Action, Drama",)], "g string"
    )
    parsed = [r[0] for r in texts.select(parse_genre_text("g")).collect()]
    assert parsed == [["Action", "Drama"], ["Children's", "War"], [], [], []]
    assert [r[0] for r in texts.select(genres_to_text(parse_genre_text("g"))).collect()][:3] == [
        "[Action, Drama]", "[Children's, War]", "[]"]


def _catalog(spark, rows):
    data = [(D0, src, mid, "T", "movie", False, rd, lang, genres, rating, votes, None, None, None, None, score)
            for src, mid, rd, lang, genres, rating, votes, score in rows]
    schema = ("processed_date date, source string, movie_id string, title string, media_type string, "
              "is_adult boolean, release_date date, language string, genres array<string>, rating double, "
              "vote_count int, metascore int, popularity double, runtime int, imdb_movie_id string, "
              "normalized_score double")
    return enrich.enrich(spark.createDataFrame(data, schema))


def test_enrich_thresholds_and_classic_boundary(spark):
    cat = _catalog(spark, [
        ("IMDB", "a", dt.date(1999, 12, 31), "en", ["Drama"], 7.0, 9999, 1.0),
        ("IMDB", "b", dt.date(2000, 1, 1), "en", [], 7.0, 10000, 1.0),
        ("TMDB", "c", None, "en", ["War", "War"], 7.0, 4999, 1.0),
        ("TMDB", "d", dt.date(2010, 5, 5), "en", ["War"], 7.0, 5000, 1.0),
    ])
    got = {r["movie_id"]: r for r in cat.collect()}
    assert (got["a"]["decade"], got["a"]["is_classic"], got["a"]["is_blockbuster"]) == (1990, True, False)
    assert (got["b"]["decade"], got["b"]["is_classic"], got["b"]["is_blockbuster"]) == (2000, False, True)
    assert (got["c"]["release_year"], got["c"]["is_classic"], got["c"]["genres_count"]) == (None, None, 2)
    assert got["d"]["is_blockbuster"] and got["a"]["popularity"] == 0.0 and got["a"]["metascore"] == 0


def test_joined_genre_table_equals_map_literal(spark):
    from cinegrid.operators.lookup import map_genre_codes_table

    codes = spark.createDataFrame(sorted(GENRES.items()), "genre_id int, name string")
    m = F.create_map(*[x for k, v in sorted(GENRES.items()) for x in (F.lit(k), F.lit(v))])
    records = spark.createDataFrame(
        [(1, [28, 9999, 28]), (2, None), (3, []), (4, [10769, None, 35, 18]), (5, [878])],
        "ingest_seq bigint, genre_ids array<int>",
    )
    joined = {r["ingest_seq"]: (r["genres"], r["unknown_codes"]) for r in map_genre_codes_table(records, codes).collect()}
    inlined = {r[0]: r[1] for r in records.select("ingest_seq", map_genre_codes("genre_ids", m)).collect()}
    assert {k: v[0] for k, v in joined.items()} == inlined
    assert {k: v[1] for k, v in joined.items()} == {1: 1, 2: 0, 3: 0, 4: 2, 5: 0}
