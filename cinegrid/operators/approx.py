"""Approximate and sampled views for quick looks at scale.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
behind ``percentile_approx``; both merge partial sketches from every task, so
no group is gathered whole.  The heavy-hitter report counts exactly: a
partially aggregated group-by is as cheap as a sketch in Spark and its counts
meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.functions.text import unicode_trim

DAY = "processed_date"
# Relative standard deviation of the distinct-count sketch (1%; 5% is five sigma).
DISTINCT_RSD = 0.01
# Sketch accuracy for quantiles: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TRENDING_N = 10
SAMPLE_FRACTION = 0.01
_UNIT = float(1 << 53)


def _feeds(imdb_raw: DataFrame, tmdb_raw: DataFrame) -> DataFrame:
    imdb = imdb_raw.select(
        F.lit("IMDB").alias("feed"), DAY, "ingest_seq", unicode_trim("id").alias("movie_id"),
        F.col("numVotes").alias("votes"),
    )
    tmdb = tmdb_raw.select(
        F.lit("TMDB").alias("feed"), DAY, "ingest_seq", F.col("id").cast("string").alias("movie_id"),
        F.col("vote_count").alias("votes"),
    )
    return imdb.unionByName(tmdb)


def approx_distinct_titles_per_day(imdb_raw: DataFrame, tmdb_raw: DataFrame) -> DataFrame:
    """Estimated distinct movies per feed and day (copies cannot inflate a distinct count)."""
    return _feeds(imdb_raw, tmdb_raw).groupBy("feed", DAY).agg(
        F.approx_count_distinct("movie_id", rsd=DISTINCT_RSD).cast("bigint").alias("movies")
    )


def approx_vote_quantiles(imdb_raw: DataFrame, tmdb_raw: DataFrame) -> DataFrame:
    """Sketch quantiles of vote counts per feed and day over distinct records."""
    records = _feeds(imdb_raw, tmdb_raw).distinct().filter(F.col("votes").isNotNull())
    q = F.percentile_approx("votes", list(QUANTILES), QUANTILE_ACCURACY)
    return records.groupBy("feed", DAY).agg(q.alias("_q")).select(
        "feed", DAY, *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def top_trending(tmdb_raw: DataFrame, n: int = TRENDING_N) -> DataFrame:
    """The ``n`` most frequent TMDB movies per day by distinct records, ties by id."""
    records = tmdb_raw.select(DAY, "ingest_seq", "id").distinct()
    counts = records.groupBy(DAY, "id").agg(F.count(F.lit(1)).alias("appearances"))
    w = Window.partitionBy(DAY).orderBy(F.desc("appearances"), "id")
    return (
        counts.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select(DAY, F.col("position").cast("int").alias("position"), "id", "appearances")
    )


def seeded_uniform(seed: int, key: str) -> F.Column:
    """A reproducible uniform draw in [0, 1) from a seed and a record key."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_UNIT)


def sample_by_stratum(
    tmdb_raw: DataFrame, seed: int = 42, fraction: float = SAMPLE_FRACTION, stratum: str = "original_language"
) -> DataFrame:
    """Keep each record with probability ``fraction``; a stratum left empty keeps its least record.

    The draw hashes the seed with ``ingest_seq``, so equal seeds give equal
    samples however the data is partitioned.
    """
    records = tmdb_raw.select("ingest_seq", DAY, "id", stratum).distinct()
    drawn = records.withColumn("_keep", seeded_uniform(seed, "ingest_seq") < fraction)
    kept = drawn.filter("_keep").drop("_keep")
    per_stratum = drawn.groupBy(stratum).agg(
        F.count_if("_keep").alias("_kept"),
        F.min_by(F.struct("ingest_seq", DAY, "id"), "ingest_seq").alias("_least"),
    )
    fallback = per_stratum.filter(F.col("_kept") == 0).select(
        F.col("_least.ingest_seq").alias("ingest_seq"), F.col(f"_least.{DAY}").alias(DAY),
        F.col("_least.id").alias("id"), stratum,
    )
    return kept.unionByName(fallback).select("ingest_seq", DAY, "id", stratum)
