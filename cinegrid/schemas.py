"""Declared schemas of every stage boundary.

Raw feed records keep the field names of the two APIs; the clean, scored and
catalog stages share one 14/15/16-column layout; enrichment adds five columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

IMDB_RECORD_FIELDS = (
    "id string, primaryTitle string, type string, isAdult boolean, releaseDate string, "
    "spokenLanguages array<string>, genres array<string>, averageRating double, "
    "numVotes int, metascore int, runtimeMinutes int"
)
TMDB_RECORD_FIELDS = (
    "id bigint, title string, media_type string, adult boolean, release_date string, "
    "original_language string, genre_ids array<int>, vote_average double, "
    "vote_count int, popularity double"
)



def struct(ddl: str) -> T.StructType:
    """A StructType from ``name type, ...`` text over the few types the job uses.

    Built without a session, so modules declaring schemas import anywhere.
    """
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in (f.strip().split(" ", 1) for f in ddl.split(","))])


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
    "array<int>": T.ArrayType(T.IntegerType()),
}

IMDB_RECORD = struct(IMDB_RECORD_FIELDS)
TMDB_RECORD = struct(TMDB_RECORD_FIELDS)

# Clean columns shared by both feeds, in output order.
CLEAN_COLUMNS = [
    "source",
    "movie_id",
    "title",
    "media_type",
    "is_adult",
    "release_date",
    "language",
    "genres",
    "rating",
    "vote_count",
    "metascore",
    "popularity",
    "runtime",
    "imdb_movie_id",
]

CATALOG_DDL = (
    "processed_date date, source string, movie_id string, title string, media_type string, "
    "is_adult boolean, release_date date, language string, genres array<string>, "
    "rating double, vote_count int, metascore int, popularity double, runtime int, "
    "imdb_movie_id string, normalized_score double"
)
CATALOG = struct(CATALOG_DDL)
CATALOG_COLUMNS = CATALOG.fieldNames()

# The history as stored: genres kept as printed list text.
HISTORY_DDL = CATALOG_DDL.replace("genres array<string>", "genres string")
HISTORY = struct(HISTORY_DDL)

CLEAN_STAGE_COLUMNS = ["processed_date", "ingest_seq", *CLEAN_COLUMNS]
SCORED_STAGE_COLUMNS = [*CLEAN_STAGE_COLUMNS, "normalized_score"]

ENRICHED_EXTRA = ["release_year", "decade", "is_classic", "genres_count", "is_blockbuster"]
ENRICHED_COLUMNS = [*CATALOG_COLUMNS, *ENRICHED_EXTRA]

# Columns the catalog declares required (never null).
REQUIRED_COLUMNS = [
    "processed_date",
    "source",
    "movie_id",
    "title",
    "release_date",
    "rating",
    "vote_count",
    "normalized_score",
]

ENRICHED = T.StructType(
    CATALOG.fields
    + [
        T.StructField("release_year", T.IntegerType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("is_classic", T.BooleanType()),
        T.StructField("genres_count", T.IntegerType()),
        T.StructField("is_blockbuster", T.BooleanType()),
    ]
)
# The dashboard extract: enriched rows with genres flattened to text.
EXTRACT = T.StructType(
    [T.StructField("genres", T.StringType()) if f.name == "genres" else f for f in ENRICHED.fields]
)
GATE = struct("processed_date date, row_count bigint, passed boolean")
