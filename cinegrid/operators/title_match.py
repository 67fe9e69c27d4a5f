"""Matching movies of the two feeds by title and release date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.dates import valid_iso_date
from cinegrid.functions.text import blank_to_null, unicode_trim
from cinegrid.operators.lookup import lookup_external_id

REACH_DAYS = 365  # most days between the release dates of one movie in both feeds


def title_key(title: Column | str) -> Column:
    """A title as it is compared: lower-cased, trimmed, white space runs as one space; null if nothing is left."""
    return blank_to_null(F.lower(F.regexp_replace(unicode_trim(title), r"(?U)\s+", " ")))


def dated_titles(rows: DataFrame, movie: Column, title: str, released: str) -> DataFrame:
    """Distinct ``movie, title, released`` of the rows that have all three."""
    found = rows.select(movie.alias("movie"), title_key(title).alias("title"), valid_iso_date(released).alias("released"))
    return found.dropna().distinct()


def near_in_time(left: DataFrame, right: DataFrame, reach: int) -> DataFrame:
    """Pairs of dated titles with equal titles, at most ``reach`` days apart: ``movie, other, gap``.

    Dates are cut into bands just wider than ``reach``, so a row only meets the rows
    of its own and the two neighbouring bands.
    """
    band = F.floor(F.unix_date("released") / (reach + 1))
    spread = left.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
    other = right.select(F.col("movie").alias("other"), "title", F.col("released").alias("then"), band.alias("band"))
    gap = F.abs(F.datediff("released", "then"))
    return spread.join(other, ["title", "band"]).select("movie", "other", gap.alias("gap")).filter(F.col("gap") <= reach)


def match_unlinked_titles(tmdb: DataFrame, imdb: DataFrame, id_links: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """An IMDb id for each TMDB movie that lookups leave without one, if title and date suggest any.

    Only IMDb movies that no lookup names are proposed, the nearest in time first,
    then the least id.  ``candidates`` is how many there were.
    """
    links = lookup_external_id(tmdb.select("id"), id_links).select("tmdb_id", "imdb_id")
    unlinked = links.filter("imdb_id IS NULL").select(F.col("tmdb_id").alias("movie"))
    taken = links.filter("imdb_id IS NOT NULL").select(F.col("imdb_id").alias("movie")).distinct()
    asked = dated_titles(tmdb, F.col("id"), "title", "release_date").join(unlinked, "movie", "left_semi")
    free = dated_titles(imdb, blank_to_null("id"), "primaryTitle", "releaseDate").join(taken, "movie", "left_anti")
    pairs = near_in_time(asked, free, reach).groupBy("movie", "other").agg(F.min("gap").alias("gap"))
    best = pairs.groupBy("movie").agg(F.min(F.struct("gap", "other")).alias("best"), F.count(F.lit(1)).alias("candidates"))
    return best.select(F.col("movie").alias("tmdb_id"), F.col("best.other").alias("imdb_id"), F.col("best.gap").alias("days_apart"), "candidates")
