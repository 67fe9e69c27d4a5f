"""Catalog enrichment and the dashboard extract.

All derived columns are native expressions in one projection: no shuffle, no
Python.  The history stores genres as list text; ``catalog_from_history``
parses it and keeps each stored row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.genres import genres_to_text, parse_genre_text
from cinegrid.schemas import CATALOG_COLUMNS, ENRICHED_COLUMNS

# Vote counts from which a movie counts as a blockbuster, per feed.
BLOCKBUSTER_VOTES = {"IMDB": 10000, "TMDB": 5000}
# Released before this year counts as classic.
CLASSIC_BEFORE_YEAR = 2000
# Feeds of the catalog; other spellings in the history are not catalog rows.
SOURCES = ("IMDB", "TMDB")


def history_as_catalog(history: DataFrame) -> DataFrame:
    """Stored history rows, each distinct row once, genres parsed to arrays."""
    return history.distinct().withColumn("genres", parse_genre_text("genres")).select(*CATALOG_COLUMNS)


def enrich(catalog: DataFrame) -> DataFrame:
    """Fill missing measures with 0 and add the five derived columns."""
    year = F.year("release_date")
    threshold = F.when(F.col("source") == "IMDB", F.lit(BLOCKBUSTER_VOTES["IMDB"])).when(
        F.col("source") == "TMDB", F.lit(BLOCKBUSTER_VOTES["TMDB"])
    )
    return catalog.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c) if c in ("metascore", "runtime") else
            F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "popularity" else F.col(c)
            for c in CATALOG_COLUMNS
        ],
        year.alias("release_year"),
        (F.floor(year / 10) * 10).cast("int").alias("decade"),
        (year < CLASSIC_BEFORE_YEAR).alias("is_classic"),
        F.coalesce(F.size("genres"), F.lit(0)).alias("genres_count"),
        (F.col("vote_count") >= threshold).alias("is_blockbuster"),
    ).select(*ENRICHED_COLUMNS)


def enriched_catalog(history: DataFrame) -> DataFrame:
    """The analysed catalog: distinct history rows of the two feeds, enriched."""
    distinct_rows = history.distinct().filter(F.col("source").isin(*SOURCES))
    catalog = distinct_rows.withColumn("genres", parse_genre_text("genres")).select(*CATALOG_COLUMNS)
    return enrich(catalog)


def catalog_extract(enriched: DataFrame) -> DataFrame:
    """The dashboard extract: enriched rows with genres as ``[A, B]`` text."""
    return enriched.withColumn("genres", genres_to_text("genres")).select(*ENRICHED_COLUMNS)
