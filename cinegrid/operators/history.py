"""Per-movie views of the history: lifespan, current dimension row, versions.

The dimension upsert is a merge of two tables under one ordering, which makes
it commutative and idempotent: applying days in any order, or a day twice,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinegrid.functions.numbers import exact_mean
from cinegrid.sources.sinks import genres_to_list_text

DAY = "processed_date"
DIMENSION_COLUMNS = [
    "movie_id",
    "source",
    "title",
    "language",
    "genres",
    "rating",
    "vote_count",
    "normalized_score",
    "first_seen",
    "last_seen",
]
TRACKED = ["title", "language", "release_date", "genres"]


def score_drift_by_source(enriched: DataFrame) -> DataFrame:
    """Daily mean score per source and its change since the source's previous day.

    The window runs over the small per-(day, source) table, one row per day.
    """
    daily = enriched.groupBy(DAY, "source").agg(
        F.count(F.lit(1)).alias("rows"), exact_mean("normalized_score").alias("avg_score")
    )
    w = Window.partitionBy("source").orderBy(DAY)
    prev = F.lag("avg_score").over(w)
    return daily.select(
        DAY, "source", "rows", "avg_score", prev.alias("prev_avg_score"), (F.col("avg_score") - prev).alias("delta")
    )


def title_lifespan(enriched: DataFrame) -> DataFrame:
    """Per movie: first and last day seen, days present and best score."""
    return enriched.groupBy("movie_id").agg(
        F.min(DAY).alias("first_seen"),
        F.max(DAY).alias("last_seen"),
        F.count_distinct(DAY).alias("days_present"),
        F.max("normalized_score").alias("best_score"),
    )


def _dimension_order() -> F.Column:
    """Smaller is better: latest day, then highest score, most votes, least title.

    Missing values rank last.  Rows still tied are ordered by the higher
    rating and then the least language, so the pick never depends on the
    order rows arrive in.
    """
    score, rating = F.col("normalized_score"), F.col("rating")
    return F.struct(
        (-F.unix_date(F.col("last_seen"))).alias("d"),
        score.isNull().alias("n"),
        (-score).alias("s"),
        (-F.col("vote_count").cast("bigint")).alias("v"),
        F.col("title").isNull().alias("tn"),
        F.col("title").alias("t"),
        rating.isNull().alias("rn"),
        (-rating).alias("r"),
        F.col("language").isNull().alias("ln"),
        F.col("language").alias("l"),
    )


def catalog_as_dimension_rows(enriched: DataFrame) -> DataFrame:
    """Catalog rows in dimension shape: each row is its movie's state on its day."""
    return enriched.select(
        "movie_id", "source", "title", "language", "genres", "rating", "vote_count", "normalized_score",
        F.col(DAY).alias("first_seen"), F.col(DAY).alias("last_seen"),
    )


def upsert_dimension(dimension: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Merge catalog rows (dimension shape) into the movie dimension.

    One row per movie: values of the best row under ``_dimension_order``,
    first_seen the least and last_seen the greatest day seen.
    """
    both = day_rows if dimension is None else dimension.select(*DIMENSION_COLUMNS).unionByName(day_rows)
    value_cols = [c for c in DIMENSION_COLUMNS if c not in ("movie_id", "first_seen", "last_seen")]
    merged = both.groupBy("movie_id").agg(
        F.min_by(F.struct(*value_cols, "last_seen"), _dimension_order()).alias("best"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("movie_id", *[F.col(f"best.{c}").alias(c) for c in value_cols], "first_seen", "last_seen")


def daily_attributes(enriched: DataFrame) -> DataFrame:
    """One row per movie and day with the tracked attributes (genres as list text).

    Several rows on a day: greatest score, then least title (missing values
    last); rows still tied take the most votes, the longest genre list, then
    the least language and release date.
    """
    score = F.col("normalized_score")
    order = F.struct(
        score.isNull(), -score, F.col("title").isNull(), F.col("title"), -F.col("vote_count").cast("bigint"),
        -F.size("genres"), F.col("language").isNull(), F.col("language"),
        F.col("release_date").isNull(), F.col("release_date"),
    )
    daily = enriched.groupBy("movie_id", DAY).agg(F.min_by(F.struct(*TRACKED), order).alias("r")).select(
        "movie_id", DAY, *[F.col(f"r.{c}").alias(c) for c in TRACKED]
    )
    return daily.withColumn("genres", genres_to_list_text("genres"))


def _changed(w) -> F.Column:
    changed = F.lag(DAY).over(w).isNull()
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return changed


def _close(versions: DataFrame) -> DataFrame:
    """valid_to and is_current from each movie's next version (one row per version)."""
    wv = Window.partitionBy("movie_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(wv)
    return versions.select(
        "movie_id", "valid_from", F.date_sub(nxt, 1).alias("valid_to"), *TRACKED, nxt.isNull().alias("is_current")
    )


def attribute_versions(enriched: DataFrame) -> DataFrame:
    """Validity-dated versions of each movie's title, language, release date and genres, in one pass.

    The windows run per movie over at most one row per day.
    """
    daily = daily_attributes(enriched)
    w = Window.partitionBy("movie_id").orderBy(DAY)
    flagged = daily.withColumn("_start", _changed(w))
    starts = flagged.filter("_start").select("movie_id", F.col(DAY).alias("valid_from"), *TRACKED)
    return _close(starts)


def merge_attribute_versions(versions: DataFrame | None, daily: DataFrame) -> DataFrame:
    """Merge a batch of later days (``daily_attributes`` rows) into the version table.

    Each movie's current version stands for its previous appearance: a batch
    day that repeats it continues it, a day that differs closes it (valid_to
    becomes the day before) and opens a new version.  Days must come after
    the ones already merged.
    """
    batch = daily.select("movie_id", DAY, *TRACKED, F.lit(False).alias("_old"))
    if versions is not None:
        current = versions.filter("is_current").select(
            "movie_id", F.col("valid_from").alias(DAY), *TRACKED, F.lit(True).alias("_old")
        )
        batch = current.unionByName(batch)
    w = Window.partitionBy("movie_id").orderBy(DAY, F.desc("_old"))
    flagged = batch.withColumn("_start", _changed(w) & ~F.col("_old"))
    starts = flagged.filter("_start").select("movie_id", F.col(DAY).alias("valid_from"), *TRACKED)
    if versions is None:
        return _close(starts)
    # Versions of movies that gained a version are re-dated together with the new ones.
    touched = starts.select("movie_id").distinct()
    kept = versions.join(touched, "movie_id", "left_anti")
    reopened = versions.join(touched, "movie_id", "left_semi").select("movie_id", "valid_from", *TRACKED)
    return kept.unionByName(_close(reopened.unionByName(starts)))
