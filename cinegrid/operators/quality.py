"""Data-quality and skew reports over the landed feeds and the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.functions.text import unicode_trim
from cinegrid.operators.conform import conform_imdb, conform_tmdb, is_complete
from cinegrid.schemas import REQUIRED_COLUMNS

DAY = "processed_date"
HOT_TITLES_N = 10
MICROS_PER_DAY = 86_400_000_000


def check_required_columns(history: DataFrame) -> DataFrame:
    """Per stored day: rows and nulls in each required column (repeated rows included)."""
    return history.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED_COLUMNS],
    )


def _feed_records(imdb_raw: DataFrame, tmdb_raw: DataFrame, genre_names) -> DataFrame:
    """Landed rows of both feeds: feed, day, ingest_seq, trimmed id, completeness, landing time."""
    imdb = conform_imdb(imdb_raw).select(
        F.lit("IMDB").alias("feed"), DAY, "ingest_seq", "movie_id", is_complete("IMDB").alias("_ok")
    )
    tmdb = conform_tmdb(tmdb_raw, genre_names).select(
        F.lit("TMDB").alias("feed"), DAY, "ingest_seq", unicode_trim("movie_id").alias("movie_id"),
        is_complete("TMDB").alias("_ok")
    )
    return imdb.unionByName(tmdb)


def feed_quality_report(imdb_raw: DataFrame, tmdb_raw: DataFrame) -> DataFrame:
    """Per feed and day: landed rows, distinct records, kept, dropped and distinct movies.

    Copies are exact, so a hash distinct of the narrow rows collapses them;
    the per-day counts then aggregate partially on each task.
    """
    no_genres = F.array().cast("array<string>")
    rows = _feed_records(imdb_raw, tmdb_raw, no_genres)
    landed = rows.groupBy("feed", DAY).agg(F.count(F.lit(1)).alias("raw_rows"))
    records = rows.distinct()
    per_day = records.groupBy("feed", DAY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_ok").alias("kept"),
        (F.count(F.lit(1)) - F.count_if("_ok")).alias("dropped"),
        F.count_distinct("movie_id").alias("movies"),
    )
    # Both sides hold one row per feed and day.
    return per_day.join(F.broadcast(landed), ["feed", DAY]).select(
        "feed", DAY, "raw_rows", "records", "kept", "dropped", "movies"
    )


def late_arrival_report(imdb_raw: DataFrame, tmdb_raw: DataFrame) -> DataFrame:
    """Per feed and day: records, records landed on a later day, longest delay in seconds."""
    def landed(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), DAY, "ingest_seq", "landed_at")

    rows = landed(imdb_raw, "IMDB").unionByName(landed(tmdb_raw, "TMDB"))
    records = rows.groupBy("feed", DAY, "ingest_seq").agg(F.max("landed_at").alias("landed_at"))
    delay_us = F.unix_micros("landed_at") - F.unix_date(DAY).cast("bigint") * MICROS_PER_DAY
    return records.groupBy("feed", DAY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us >= MICROS_PER_DAY).alias("late_records"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def hot_title_report(imdb_raw: DataFrame, tmdb_raw: DataFrame, n: int = HOT_TITLES_N) -> DataFrame:
    """The ``n`` movies with most distinct records per feed, with their share."""
    imdb = imdb_raw.select(F.lit("IMDB").alias("feed"), "ingest_seq", unicode_trim("id").alias("movie_id"))
    tmdb = tmdb_raw.select(F.lit("TMDB").alias("feed"), "ingest_seq", F.col("id").cast("string").alias("movie_id"))
    # Copies are exact: a hash distinct of the narrow rows leaves one row per record.
    records = imdb.unionByName(tmdb).distinct()
    per_movie = records.groupBy("feed", "movie_id").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("feed").agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("feed").orderBy(F.desc("records"), "movie_id")
    top = per_movie.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return top.join(F.broadcast(totals), "feed").select(
        "feed", F.col("position").cast("int").alias("position"), "movie_id", "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


def feed_overlap_by_day(clean_imdb: DataFrame, clean_tmdb: DataFrame) -> DataFrame:
    """Per day: movies only IMDb lists, only TMDB lists, or both (on the IMDb id)."""
    imdb = clean_imdb.select(DAY, F.col("movie_id").alias("key"), F.lit(1).alias("_i"), F.lit(0).alias("_t"))
    tkey = F.coalesce(F.col("imdb_movie_id"), F.concat(F.lit("TMDB:"), F.col("movie_id")))
    tmdb = clean_tmdb.select(DAY, tkey.alias("key"), F.lit(0).alias("_i"), F.lit(1).alias("_t"))
    keys = imdb.unionByName(tmdb).groupBy(DAY, "key").agg(F.max("_i").alias("_i"), F.max("_t").alias("_t"))
    return keys.groupBy(DAY).agg(
        F.count_if((F.col("_i") == 1) & (F.col("_t") == 0)).alias("imdb_only"),
        F.count_if((F.col("_i") == 0) & (F.col("_t") == 1)).alias("tmdb_only"),
        F.count_if((F.col("_i") == 1) & (F.col("_t") == 1)).alias("both"),
    )


def genre_code_drift(tmdb_raw: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """Per day, each genre code missing from the code table and the records listing it.

    Unknown codes are dropped by the genre mapping; this report surfaces them
    (a new code in the feed shows up here the day it appears).  The code table
    is a fixed dimension joined by broadcast after the per-day aggregation.
    """
    records = tmdb_raw.select(DAY, "ingest_seq", "genre_ids").distinct()
    listed = records.select(DAY, "ingest_seq", F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
    per_code = listed.filter(F.col("genre_id").isNotNull()).groupBy(DAY, "genre_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    known = genre_codes.select("genre_id")
    return per_code.join(known, "genre_id", "left_anti").select(DAY, "genre_id", "records")


def lookup_coverage_by_day(clean_tmdb: DataFrame) -> DataFrame:
    """Per day: clean TMDB records, those resolved to an IMDb id, and their share."""
    return clean_tmdb.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("imdb_movie_id").alias("resolved"),
    ).withColumn("share", F.col("resolved") / F.col("records"))
