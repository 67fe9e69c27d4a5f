"""The relational load, checks before it, and title matching on made-up movies."""

import datetime as dt
import random

import compare
from cinegrid.operators.title_match import match_unlinked_titles
from cinegrid.plans import history


def test_relational_table_is_read_in_ranges_of_days(spark):
    rows = history.load_history_jdbc(spark, compare.data_root("sf0.001"))
    assert rows.rdd.getNumPartitions() > 1 and rows.columns == list(history.JDBC_COLUMN_TYPES)
    want = history.load_catalog_history(spark, compare.data_root("sf0.001")).filter("false")
    assert rows.drop("genres").dtypes == want.drop("genres").dtypes and rows.count() == rows.distinct().count() > 0


def test_title_matches_equal_brute_force(spark):
    random.seed(4)
    day = dt.date(2020, 1, 1)
    titles = ["Common  Title", " common title ", "Été", "ete", None, " ", "A\tB"]

    def made(n, name):
        dates = [str(day + dt.timedelta(random.randrange(2000))) for _ in range(n)] + ["2024-02-30", None]
        return [(name(i % (n // 2)), random.choice(titles), random.choice(dates)) for i in range(n)]

    tmdb, imdb = made(120, lambda i: i), made(90, lambda i: f"tt{i}") + [(" ", "Été", "2020-01-01")]
    links = [(1, 3, dt.datetime(2025, 1, 1), 200, "tt5"), (2, 4, dt.datetime(2025, 1, 1), 404, "tt6")]

    def key(t):
        return " ".join(t.lower().split()) if t else ""

    def real(d):
        return dt.date.fromisoformat(d) if d and d != "2024-02-30" else None

    want = {}
    for i, t, d in tmdb:
        for j, u, e in imdb:
            if i != 3 and j.strip() and j != "tt5" and key(t) and key(t) == key(u) and real(d) and real(e) and abs((real(d) - real(e)).days) <= 365:
                own = want.setdefault(i, {})
                own[j] = min(own.get(j, 999), abs((real(d) - real(e)).days))
    want = {i: (*min((g, j) for j, g in own.items()), len(own)) for i, own in want.items()}
    feed = spark.createDataFrame(tmdb, "id long, title string, release_date string")
    other = spark.createDataFrame(imdb, "id string, primaryTitle string, releaseDate string")
    lookups = spark.createDataFrame(links, "lookup_id long, tmdb_id long, looked_up_at timestamp, status int, imdb_id string")
    got = match_unlinked_titles(feed, other, lookups).collect()
    assert {r["tmdb_id"]: (r["days_apart"], r["imdb_id"], r["candidates"]) for r in got} == want and len(want) > 20
