"""Properties of the jobs on the landed tables: resumability, idempotence, brute-force equality."""

import itertools
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import compare
from cinegrid.plans import feeds, history, reports


def _rows(df):
    return Counter(tuple(compare.normalise([r], df.columns)[0]) for r in compare.spark_rows(df))


def test_backfill_resumes_without_redoing_or_duplicating(spark, scratch):
    root = compare.data_root("sf0.001")
    out = os.path.join(scratch, "bf")
    # A first run stopped after January...
    part = history.backfill_catalog_range(spark, root, "2025-01-01", "2025-01-31", out=out, chunk_days=10)
    assert part.select("processed_date").distinct().count() > 0
    # ...resumed over the whole range equals one uninterrupted run.
    resumed = history.backfill_catalog_range(spark, root, "2025-01-01", "2025-03-31", out=out, chunk_days=40)
    fresh = history.backfill_catalog_range(spark, root, "2025-01-01", "2025-03-31",
                                           out=os.path.join(scratch, "fresh"), chunk_days=200)
    assert _rows(resumed) == _rows(fresh)
    progress = spark.read.parquet(os.path.join(out, "progress"))
    assert progress.count() == progress.distinct().count()
    daily = feeds.daily_catalog(spark, root, out=os.path.join(scratch, "daily")).filter(
        F.col("processed_date") <= F.lit("2025-03-31").cast("date"))
    assert _rows(daily) == _rows(fresh)


def test_history_reload_changes_nothing(spark, scratch):
    root = compare.data_root("sf0.001")
    out = os.path.join(scratch, "h")
    once = _rows(history.load_catalog_history(spark, root, out=out))
    twice = _rows(history.load_catalog_history(spark, root, out=out))
    assert once == twice


def test_similar_titles_equal_brute_force(spark):
    root = compare.data_root("sf0.01")
    got = defaultdict(list)
    for r in reports.similar_titles_by_genre(spark, root).collect():
        got[r["movie_id"]].append((r["position"], r["similar_movie_id"], r["similarity"]))
    cat = reports.catalog(spark, root)
    newest = cat.agg(F.max("processed_date")).first()[0]
    best = {}
    for r in cat.filter(F.col("processed_date") == newest).filter(F.size("genres") > 0).collect():
        key = (r["normalized_score"] is not None, r["normalized_score"] or 0.0, r["vote_count"],
               len(r["genres"]), list(r["genres"]))
        if r["movie_id"] not in best or key > best[r["movie_id"]][0]:
            best[r["movie_id"]] = (key, set(r["genres"]), r["normalized_score"])
    for m, (_, gm, _) in best.items():
        cands = []
        for o, (_, go, so) in best.items():
            if o == m:
                continue
            sim = len(gm & go) / len(gm | go)
            if sim > 0:
                cands.append((-sim, so is None, -(so or 0.0), o, sim))
        want = [(i + 1, c[3], c[4]) for i, c in enumerate(sorted(cands)[:5])]
        have = sorted(got.get(m, []))
        assert [(p, o) for p, o, _ in have] == [(p, o) for p, o, _ in want], m
        assert all(math.isclose(a[2], b[2]) for a, b in zip(have, want))


def test_clusters_equal_union_find(spark):
    root = compare.data_root("odd")
    links = spark.read.parquet(os.path.join(root, "id_links.parquet")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        imdb = (r["imdb_id"] or "").strip()
        if r["status"] == 200 and imdb:
            a, b = find(f"tmdb:{r['tmdb_id']}"), find(imdb)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["node"]: (r["cluster"], r["cluster_size"]) for r in reports.resolve_title_clusters(spark, root).collect()}
    assert got == want


def test_approximate_answers_meet_their_bounds(spark):
    root = compare.data_root("sf0.01")
    con = compare.duck(root)
    exact = dict(((f, d), n) for f, d, n in con.execute(
        "SELECT 'IMDB', processed_date, count(DISTINCT trim(id)) FROM imdb_titles GROUP BY ALL UNION ALL "
        "SELECT 'TMDB', processed_date, count(DISTINCT id) FROM tmdb_titles GROUP BY ALL").fetchall())
    for r in reports.approx_distinct_titles_per_day(spark, root).collect():
        n = exact[(r["feed"], r["processed_date"])]
        assert abs(r["movies"] - n) <= 0.05 * n
    values = defaultdict(list)
    for f, d, v in con.execute(
        "SELECT 'IMDB', processed_date, numVotes FROM (SELECT DISTINCT ON (ingest_seq) * FROM imdb_titles) "
        "WHERE numVotes IS NOT NULL UNION ALL SELECT 'TMDB', processed_date, vote_count FROM "
        "(SELECT DISTINCT ON (ingest_seq) * FROM tmdb_titles) WHERE vote_count IS NOT NULL").fetchall():
        values[(f, d)].append(v)
    for r in reports.approx_vote_quantiles(spark, root).collect():
        vs = sorted(values[(r["feed"], r["processed_date"])])
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert any(q * n - 0.01 * n - 1 <= k <= q * n + 0.01 * n + 1 for k in ranks)


def test_sample_is_reproducible_and_covers_every_stratum(spark):
    root = compare.data_root("sf0.01")
    a = reports.sample_titles_by_language(spark, root, seed=7)
    b = reports.sample_titles_by_language(spark, root, seed=7)
    assert _rows(a) == _rows(b)
    records = spark.read.parquet(os.path.join(root, "tmdb_titles.parquet")).dropDuplicates(["ingest_seq"])
    sizes = {r[0]: r[1] for r in records.groupBy("original_language").count().collect()}
    kept = Counter(r["original_language"] for r in a.collect())
    for lang, n in sizes.items():
        assert kept[lang] >= 1
        assert abs(kept[lang] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_top_trending_counts_are_exact(spark):
    root = compare.data_root("odd")
    con = compare.duck(root)
    sql = ("SELECT * FROM (SELECT processed_date, CAST(row_number() OVER (PARTITION BY processed_date "
           "ORDER BY count(*) DESC, id) AS INTEGER) AS position, id, count(*) AS appearances FROM "
           "(SELECT DISTINCT ON (ingest_seq) * FROM tmdb_titles) GROUP BY processed_date, id) WHERE position <= 10")
    assert compare.diff(reports.approx_top_trending(spark, root), con, sql)[4:] == (0, 0)


def test_merge_keys_unique_and_imdb_wins(spark):
    root = compare.data_root("odd")
    merged = feeds.merge_daily_feeds(spark, root)
    assert merged.groupBy("processed_date", "source", "movie_id").count().filter("count > 1").count() == 0
    imdb = merged.filter("source = 'IMDB'").select("processed_date", F.col("movie_id").alias("k"))
    tmdb = merged.filter("source = 'TMDB'").select("processed_date", F.col("imdb_movie_id").alias("k"))
    assert imdb.join(tmdb, ["processed_date", "k"]).count() == 0
    assert list(itertools.islice(merged.columns, 2)) == ["processed_date", "source"]


def test_merge_does_not_depend_on_partitioning(spark):
    root = compare.data_root("odd")
    inp = feeds.FeedInputs.load(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(feeds.merged_frame(inp))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = _rows(feeds.merged_frame(inp))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_one_day_alone_equals_its_slice_of_many_days(spark):
    root = compare.data_root("odd")
    day = F.col("processed_date") == F.lit("2025-03-19").cast("date")
    alone = feeds.merged_frame(feeds.FeedInputs.load(spark, root, day))
    sliced = feeds.merged_frame(feeds.FeedInputs.load(spark, root)).filter(day)
    assert _rows(alone) == _rows(sliced)
    assert alone.count() > 0


def test_dimension_upsert_ignores_batch_order_and_replays(spark):
    from cinegrid.operators import history as hist_ops

    rows = hist_ops.catalog_as_dimension_rows(reports.catalog(spark, compare.data_root("sf0.001")))
    months = [rows.filter(F.month("first_seen") == m) for m in range(1, 7)]

    def apply(batches):
        dim = None
        for b in batches:
            dim = hist_ops.upsert_dimension(dim, b)
        return _rows(dim)

    forward = apply(months)
    assert forward == apply(list(reversed(months)) + [months[2]])
    assert forward == _rows(hist_ops.upsert_dimension(None, rows))
