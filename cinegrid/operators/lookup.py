"""TMDB-to-IMDb id resolution and genre code mapping.

The landed lookup history (``id_links``) is reduced to one answer per TMDB
movie and joined to the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.genres import count_unknown_codes, map_genre_codes
from cinegrid.functions.text import blank_to_null, unicode_trim


# Sentinels of the legacy merge for TMDB movies without a usable IMDb id:
# 'None' when the latest successful lookup gave no id, '' when there was no
# successful lookup or its id was empty.
SENTINEL_NO_ID = "None"
SENTINEL_NO_LOOKUP = ""


def _latest_success(id_links: DataFrame) -> DataFrame:
    """Per TMDB id, the raw imdb_id of its latest status-200 lookup.

    Latest = greatest looked_up_at, then greatest lookup_id.  A partial
    aggregate per task keeps the shuffle to one row per movie and task.
    """
    return (
        id_links.filter(F.col("status") == 200)
        .groupBy("tmdb_id")
        .agg(F.max_by(F.col("imdb_id"), F.struct("looked_up_at", "lookup_id")).alias("raw_imdb_id"))
    )


def latest_crosswalk(id_links: DataFrame) -> DataFrame:
    """One row per TMDB id with a successful lookup: ``tmdb_id, imdb_id``.

    ``imdb_id`` is the trimmed id of the latest successful lookup, null when
    that answer was null or empty; earlier answers never replace it.
    """
    return _latest_success(id_links).select("tmdb_id", blank_to_null("raw_imdb_id").alias("imdb_id"))


def legacy_crosswalk(id_links: DataFrame) -> DataFrame:
    """Crosswalk with the legacy sentinels instead of null ids.

    'None' for a null latest answer, '' for an empty one; movies with no
    successful lookup get '' through ``legacy_imdb_id``.
    """
    raw = F.col("raw_imdb_id")
    trimmed = unicode_trim(raw)
    value = F.when(raw.isNull(), F.lit(SENTINEL_NO_ID)).otherwise(trimmed)
    return _latest_success(id_links).select("tmdb_id", value.alias("imdb_id"))


def legacy_imdb_id(col: Column | str) -> Column:
    """The legacy key of a joined row: its crosswalk value, '' without a lookup."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(SENTINEL_NO_LOOKUP))


def lookup_external_id(tmdb_raw: DataFrame, id_links: DataFrame) -> DataFrame:
    """One row per distinct TMDB id of the feed with its IMDb id and lookup count."""
    movies = tmdb_raw.select(F.col("id").alias("tmdb_id")).distinct()
    counts = id_links.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("lookups"))
    return (
        movies.join(latest_crosswalk(id_links), "tmdb_id", "left")
        .join(counts, "tmdb_id", "left")
        .select("tmdb_id", "imdb_id", F.coalesce("lookups", F.lit(0)).cast("bigint").alias("lookups"))
    )


def crosswalk_conflicts(id_links: DataFrame) -> DataFrame:
    """TMDB movies whose successful lookups named at least two distinct IMDb ids."""
    ok = id_links.filter(F.col("status") == 200).select(
        "tmdb_id", "looked_up_at", "lookup_id", blank_to_null("imdb_id").alias("imdb_id")
    ).filter(F.col("imdb_id").isNotNull())
    return (
        ok.groupBy("tmdb_id")
        .agg(
            F.array_sort(F.collect_set("imdb_id")).alias("imdb_ids"),
            F.max_by("imdb_id", F.struct("looked_up_at", "lookup_id")).alias("latest_imdb_id"),
            F.count(F.lit(1)).alias("answers"),
        )
        .filter(F.size("imdb_ids") >= 2)
        .select("tmdb_id", "imdb_ids", "latest_imdb_id", "answers")
    )


def with_genre_map(df: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """``df`` with ``genre_map``: the whole code table as one map, joined as a single row."""
    names = genre_codes.filter(F.col("genre_id").isNotNull()).groupBy("genre_id").agg(F.min("name").alias("name"))
    return df.crossJoin(names.agg(F.map_from_entries(F.collect_list(F.struct("genre_id", "name"))).alias("genre_map")))


def map_genre_codes_table(tmdb_raw: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """One row per TMDB record: ``ingest_seq, genres, unknown_codes``."""
    return with_genre_map(tmdb_raw.select("ingest_seq", "genre_ids").distinct(), genre_codes).select(
        "ingest_seq",
        map_genre_codes("genre_ids", F.col("genre_map")).alias("genres"),
        count_unknown_codes("genre_ids", F.col("genre_map")).cast("int").alias("unknown_codes"),
    )


def with_genre_names(tmdb_raw: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """Raw TMDB rows plus ``genre_names``: codes mapped to names."""
    named = with_genre_map(tmdb_raw, genre_codes).withColumn("genre_names", map_genre_codes("genre_ids", F.col("genre_map")))
    return named.drop("genre_map")
