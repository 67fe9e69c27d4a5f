"""Conform both feeds to the common clean schema and apply the completeness filter.

Each feed is conformed by one ``select`` over the whole landed table, so the
filter and column pruning sit directly on the Parquet scan.  Copies of a record (equal ``ingest_seq``) are
collapsed after projection and filtering, so only the narrow clean rows are
shuffled for that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.dates import valid_iso_date
from cinegrid.functions.text import unicode_trim
from cinegrid.schemas import CLEAN_STAGE_COLUMNS

# Label for a missing IMDb language; the misspelling is the established value.
UNKNOWN_LANGUAGE = "Unkown"



def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _present(c: Column) -> Column:
    """Non-null and not zero (negative values pass)."""
    return F.coalesce(c != 0, F.lit(False))


def _nonempty(c: Column) -> Column:
    return F.coalesce(F.length(c) > 0, F.lit(False))


def conform_imdb(raw: DataFrame) -> DataFrame:
    """IMDb raw records -> clean columns (before the completeness filter).

    Missing numbers become 0, a missing language ``Unkown``, a missing genre
    list ``[]``; the IMDb id is its own crosswalk id.
    """
    langs = F.col("spokenLanguages")
    movie_id = unicode_trim("id")
    return raw.select(
        "processed_date",
        "ingest_seq",
        F.lit("IMDB").alias("source"),
        movie_id.alias("movie_id"),
        unicode_trim("primaryTitle").alias("title"),
        unicode_trim("type").alias("media_type"),
        F.coalesce(F.col("isAdult"), F.lit(False)).alias("is_adult"),
        valid_iso_date("releaseDate").alias("release_date"),
        F.when(F.size(langs) > 0, unicode_trim(F.get(langs, 0))).otherwise(F.lit(UNKNOWN_LANGUAGE)).alias("language"),
        F.coalesce(F.col("genres"), _empty_strings()).alias("genres"),
        F.coalesce(F.col("averageRating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("numVotes"), F.lit(0)).alias("vote_count"),
        F.coalesce(F.col("metascore"), F.lit(0)).alias("metascore"),
        F.lit(None).cast("double").alias("popularity"),
        F.coalesce(F.col("runtimeMinutes"), F.lit(0)).alias("runtime"),
        movie_id.alias("imdb_movie_id"),
    )


def conform_tmdb(raw: DataFrame, genre_names: Column) -> DataFrame:
    """TMDB raw records -> clean columns, without the IMDb id (see ``attach_imdb_id``).

    ``genre_names`` maps each raw row's codes to names (see ``genre_map``).
    The TMDB id is kept as ``tmdb_id`` for the crosswalk join.
    """
    return raw.select(
        "processed_date",
        "ingest_seq",
        F.lit("TMDB").alias("source"),
        F.col("id").cast("string").alias("movie_id"),
        unicode_trim("title").alias("title"),
        unicode_trim("media_type").alias("media_type"),
        F.coalesce(F.col("adult"), F.lit(False)).alias("is_adult"),
        valid_iso_date("release_date").alias("release_date"),
        unicode_trim("original_language").alias("language"),
        genre_names.alias("genres"),
        F.col("vote_average").alias("rating"),
        F.col("vote_count"),
        F.lit(None).cast("int").alias("metascore"),
        F.col("popularity"),
        F.lit(None).cast("int").alias("runtime"),
        F.col("id").alias("tmdb_id"),
    )


def completeness_failure(feed: str) -> Column:
    """The first failing completeness check of a conformed row, or null if it passes.

    Order: title, release_date, rating, vote_count, then metascore (IMDB) or
    popularity (TMDB).
    """
    last = "metascore" if feed == "IMDB" else "popularity"
    return (
        F.when(~_nonempty(F.col("title")), F.lit("title"))
        .when(F.col("release_date").isNull(), F.lit("release_date"))
        .when(~_present(F.col("rating")), F.lit("rating"))
        .when(~_present(F.col("vote_count")), F.lit("vote_count"))
        .when(~_present(F.col(last)), F.lit(last))
    )


def is_complete(feed: str) -> Column:
    """Row predicate of the completeness filter."""
    last = "metascore" if feed == "IMDB" else "popularity"
    return (
        _nonempty(F.col("title"))
        & F.col("release_date").isNotNull()
        & _present(F.col("rating"))
        & _present(F.col("vote_count"))
        & _present(F.col(last))
    )


def one_row_per_record(df: DataFrame) -> DataFrame:
    """Collapse copies of a record: rows with equal ``ingest_seq`` are one record.

    Copies are exact, so their conformed rows are equal and a plain
    ``distinct`` of the narrow clean rows collapses them: a hash aggregate
    keyed by the whole row, partially applied on every task.
    """
    return df.distinct()


def clean_imdb(raw: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """Clean IMDb stage: conform, keep complete records, one row per record.

    With ``collapse_copies=False`` copies of a record stay; steps that are
    insensitive to copies (day bounds, per-movie picks) skip that shuffle.
    """
    kept = conform_imdb(raw).select(*CLEAN_STAGE_COLUMNS).filter(is_complete("IMDB"))
    return one_row_per_record(kept) if collapse_copies else kept


def clean_tmdb(raw: DataFrame, genre_names: Column, crosswalk: DataFrame, collapse_copies: bool = True) -> DataFrame:
    """Clean TMDB stage: conform, keep complete records, add the IMDb id.

    ``crosswalk`` has one row per TMDB id (``tmdb_id``, ``imdb_id``); a movie
    without a row keeps a null IMDb id.
    """
    kept = conform_tmdb(raw, genre_names).filter(is_complete("TMDB"))
    if collapse_copies:
        kept = one_row_per_record(kept)
    return attach_imdb_id(kept, crosswalk).select(*CLEAN_STAGE_COLUMNS)


def attach_imdb_id(conformed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Left join of conformed TMDB rows with the crosswalk on the TMDB id.

    The crosswalk holds one row per movie; AQE picks a broadcast when it is
    small at run time and splits the partition of a very frequent movie
    otherwise.
    """
    xw = crosswalk.select(F.col("tmdb_id"), F.col("imdb_id").alias("imdb_movie_id"))
    return conformed.join(xw, "tmdb_id", "left")


def quarantine_records(imdb_raw: DataFrame, tmdb_raw: DataFrame, genre_names: Column) -> DataFrame:
    """Every raw record the completeness filter drops, with its first failing check."""
    def failed(conformed: DataFrame, feed: str) -> DataFrame:
        return (
            conformed.select(
                F.lit(feed).alias("feed"),
                "ingest_seq",
                "processed_date",
                "movie_id",
                completeness_failure(feed).alias("reason"),
            )
            .filter(F.col("reason").isNotNull())
        )

    imdb = failed(conform_imdb(imdb_raw), "IMDB")
    tmdb = failed(conform_tmdb(tmdb_raw, genre_names), "TMDB")
    return imdb.unionByName(tmdb).distinct()
