"""Per-day scoring of the clean feeds.

Each day's bounds come from one aggregate per day (partial aggregation on
every task, one tiny row per day after the shuffle).  The bounds table holds
one row per day, so it is broadcast to the rows: no window spans a whole day
and no day is ever gathered into one task.

Arithmetic follows each formula left to right; doubles are never
reordered, so rounding ties land where they did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.numbers import exact_mean, round_half_even_2
from cinegrid.schemas import SCORED_STAGE_COLUMNS


def _nonzero(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def vote_bounds(clean: DataFrame) -> DataFrame:
    """Per day and source: records, least and greatest non-zero vote count."""
    return clean.groupBy("processed_date", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(_nonzero("vote_count")).alias("min_vote_count"),
        F.max(_nonzero("vote_count")).alias("max_vote_count"),
    )


def popularity_bounds(clean_tmdb: DataFrame) -> DataFrame:
    """Per day: records, least and greatest non-zero popularity."""
    return clean_tmdb.groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(_nonzero("popularity")).alias("min_popularity"),
        F.max(_nonzero("popularity")).alias("max_popularity"),
    )


def _vote_weight(vote: Column) -> Column:
    """(v - vmin) / (vmax - vmin) in double precision; vmax > vmin is checked by the caller."""
    return (vote.cast("bigint") - F.col("_vmin")).cast("double") / (F.col("_vmax") - F.col("_vmin")).cast("double")


def score_imdb(clean: DataFrame, legacy_weight: bool = False) -> DataFrame:
    """Add ``normalized_score`` = r(metascore * w / 100 * 100) per day.

    ``w`` is the row's min-max scaled vote count within its day.  With
    ``legacy_weight`` every row uses the vote count of the day's last record
    (greatest ``ingest_seq``), as legacy catalogs were scored.  Days whose vote range
    is 0 score 0.0.
    """
    aggs = [F.min("vote_count").alias("_vmin"), F.max("vote_count").alias("_vmax")]
    if legacy_weight:
        aggs.append(F.max_by("vote_count", "ingest_seq").alias("_vlast"))
    bounds = clean.groupBy("processed_date").agg(*aggs)
    rows = clean.join(F.broadcast(bounds), "processed_date")
    vote = F.col("_vlast") if legacy_weight else F.col("vote_count")
    raw = _d("metascore") * _vote_weight(vote) / 100.0 * 100.0
    score = F.when(F.col("_vmax") != F.col("_vmin"), round_half_even_2(raw)).otherwise(F.lit(0.0))
    return rows.withColumn("normalized_score", score).select(*SCORED_STAGE_COLUMNS)


def score_tmdb(clean: DataFrame) -> DataFrame:
    """Add ``normalized_score`` = r((p - pmin) * w / (pmax - pmin) * 100) per day.

    0.0 on days where either the vote or the popularity range is 0.
    """
    bounds = clean.groupBy("processed_date").agg(
        F.min("vote_count").alias("_vmin"),
        F.max("vote_count").alias("_vmax"),
        F.min("popularity").alias("_pmin"),
        F.max("popularity").alias("_pmax"),
    )
    rows = clean.join(F.broadcast(bounds), "processed_date")
    raw = (F.col("popularity") - F.col("_pmin")) * _vote_weight(F.col("vote_count")) / (
        F.col("_pmax") - F.col("_pmin")
    ) * 100.0
    valid = (F.col("_vmax") != F.col("_vmin")) & (F.col("_pmax") != F.col("_pmin"))
    score = F.when(valid, round_half_even_2(raw)).otherwise(F.lit(0.0))
    return rows.withColumn("normalized_score", score).select(*SCORED_STAGE_COLUMNS)


def calibration_constants(scored_imdb: DataFrame) -> DataFrame:
    """Per day with scored IMDb rows: ``imdb_records`` and ``k``, their exact mean score.

    Copies of a record count once: the rows are first reduced to the narrow
    (day, record, score) triples, whose distinct is a cheap hash aggregate.
    """
    records = scored_imdb.select("processed_date", "ingest_seq", "normalized_score").distinct()
    return records.groupBy("processed_date").agg(
        F.count(F.lit(1)).alias("imdb_records"),
        exact_mean("normalized_score").alias("k"),
    )


def calibration_mean(scored_imdb: DataFrame, days: DataFrame) -> DataFrame:
    """``k`` for every day of ``days`` (one column ``processed_date``); 0.0 without IMDb rows."""
    k = calibration_constants(scored_imdb)
    return days.join(k, "processed_date", "left").select(
        "processed_date",
        F.coalesce("imdb_records", F.lit(0)).cast("bigint").alias("imdb_records"),
        F.coalesce("k", F.lit(0.0)).alias("k"),
    )
