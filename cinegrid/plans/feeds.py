"""Feed jobs: landed inputs -> clean, scored and merged stages, gate and daily catalog."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrid.operators import conform, lookup, merge, scoring
from cinegrid.operators.enrich import catalog_extract, enrich
from cinegrid.schemas import CATALOG, CATALOG_COLUMNS, ENRICHED_COLUMNS, EXTRACT, GATE, SCORED_STAGE_COLUMNS, struct
from cinegrid.functions.text import unicode_trim
from cinegrid.session import stored, work_folder
from cinegrid.sources import literal_lines, sinks, tables
from cinegrid.sources.day_store import DayStore
from cinegrid.sources.responses import ingest_responses, page_health, repeated_keys_allowed

log = logging.getLogger(__name__)
DAY = "processed_date"

CLEAN_STAGE = struct(
    "processed_date date, ingest_seq bigint, source string, movie_id string, title string, media_type string, "
    "is_adult boolean, release_date date, language string, genres array<string>, rating double, vote_count int, "
    "metascore int, popularity double, runtime int, imdb_movie_id string"
)
SCORED_STAGE = T.StructType(CLEAN_STAGE.fields + [T.StructField("normalized_score", T.DoubleType())])


@dataclass(frozen=True)
class FeedInputs:
    """Landed inputs of the daily job, optionally restricted to a day range."""

    imdb: DataFrame
    tmdb: DataFrame
    id_links: DataFrame
    genre_codes: DataFrame
    within: Column | None = None  # the day range, as a predicate on processed_date

    @classmethod
    def load(cls, spark: SparkSession, root: str, days: Column | None = None) -> FeedInputs:
        """Read the inputs; ``days`` is a predicate on ``processed_date`` pushed to the scans."""
        imdb, tmdb = tables.imdb_titles(spark, root), tables.tmdb_titles(spark, root)
        if days is not None:
            imdb, tmdb = imdb.filter(days), tmdb.filter(days)
        return cls(imdb, tmdb, tables.id_links(spark, root), tables.genre_codes(spark, root), days)

    def days(self) -> DataFrame:
        """Days present in either landed feed."""
        return self.imdb.select(DAY).union(self.tmdb.select(DAY)).distinct()

    def days_to_replace(self, held: DataFrame) -> DataFrame:
        """The landed days, and those of the ``held`` days in the range that are not landed any more."""
        gone = held if self.within is None else held.filter(self.within)
        return self.days().union(gone.select(DAY)).distinct()


def clean_imdb_frame(inp: FeedInputs, collapse_copies: bool = True) -> DataFrame:
    """Clean IMDb rows of the inputs (see ``conform.clean_imdb``)."""
    return conform.clean_imdb(inp.imdb, collapse_copies)


def clean_tmdb_frame(inp: FeedInputs, legacy_ids: bool = False, collapse_copies: bool = True) -> DataFrame:
    """Clean TMDB rows with genre names and IMDb ids; ``legacy_ids`` uses the legacy sentinels."""
    raw = lookup.with_genre_names(inp.tmdb, inp.genre_codes)
    if not legacy_ids:
        return conform.clean_tmdb(raw, F.col("genre_names"), lookup.latest_crosswalk(inp.id_links), collapse_copies)
    kept = conform.conform_tmdb(raw, F.col("genre_names")).filter(conform.is_complete("TMDB"))
    if collapse_copies:
        kept = conform.one_row_per_record(kept)
    joined = conform.attach_imdb_id(kept, lookup.legacy_crosswalk(inp.id_links))
    return joined.withColumn("imdb_movie_id", lookup.legacy_imdb_id("imdb_movie_id")).select(*CLEAN_STAGE.fieldNames())


def merged_frame(inp: FeedInputs, legacy: bool = False) -> DataFrame:
    """The merged, calibrated catalog of the inputs' days.

    Copies of a record are not collapsed first: day bounds are minima and
    maxima, the merge keeps one row per key, and the calibration mean collapses
    copies on its own narrow rows, so no shuffle of whole records is needed.
    """
    scored_imdb = scoring.score_imdb(clean_imdb_frame(inp, collapse_copies=False), legacy_weight=legacy)
    scored_tmdb = scoring.score_tmdb(clean_tmdb_frame(inp, legacy_ids=legacy, collapse_copies=False))
    return merge.merge_feeds(scored_imdb, scored_tmdb, legacy_keys=legacy)


# ---------------------------------------------------------------- ingest jobs


def _ingest(spark: SparkSession, root: str, feed: str, out: str | None) -> DataFrame:
    store = DayStore(spark, out or work_folder(spark, f"ingest_{feed.lower()}"))
    responses = tables.feed_responses(spark, root)
    with repeated_keys_allowed(spark):
        ing = ingest_responses(responses, feed)
        store.stage("quarantine", ing.quarantine)
        store.stage("raw", ing.records)
    store.publish(responses.filter(F.col("feed") == feed).select(DAY).distinct())
    return store.read("raw", ing.records.schema)


def ingest_imdb_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """IMDb most-popular responses -> raw records; every day with responses replaces its earlier records."""
    return _ingest(spark, root, "IMDB", out)


def ingest_tmdb_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """TMDB trending pages -> raw records; every day with responses replaces its earlier records."""
    return _ingest(spark, root, "TMDB", out)


def feed_page_health(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, day and page: fetch attempts, failures by status and whether a usable response arrived."""
    with repeated_keys_allowed(spark):
        return stored(page_health(tables.feed_responses(spark, root)), "page-health")


def read_literal_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed dict-literal lines -> typed records of both feeds, written per day; bad lines quarantined."""
    out = out or work_folder(spark, "literal_records")
    parts = literal_lines.read_literal_records(tables.feed_lines(spark, root))
    sinks.write_parquet_by_day(parts.quarantine, os.path.join(out, "quarantine"))
    sinks.write_parquet_by_day(parts.records, os.path.join(out, "records"))
    return sinks.read_parquet_by_day(spark, os.path.join(out, "records"), parts.records.schema)


# ----------------------------------------------------------------- clean jobs


def clean_imdb_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean IMDb stage, written per day; returns it."""
    out = out or work_folder(spark, "clean_imdb")
    inp = FeedInputs.load(spark, root)
    sinks.write_parquet_by_day(clean_imdb_frame(inp), out)
    return sinks.read_parquet_by_day(spark, out, CLEAN_STAGE)


def clean_tmdb_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean TMDB stage (IMDb ids and genre names added), written per day; returns it."""
    out = out or work_folder(spark, "clean_tmdb")
    inp = FeedInputs.load(spark, root)
    sinks.write_parquet_by_day(clean_tmdb_frame(inp), out)
    return sinks.read_parquet_by_day(spark, out, CLEAN_STAGE)


def quarantine_bad_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records dropped by the completeness filter with the first failing check."""
    out = out or work_folder(spark, "quarantine")
    inp = FeedInputs.load(spark, root)
    no_genres = F.array().cast("array<string>")
    bad = conform.quarantine_records(inp.imdb, inp.tmdb, no_genres)
    sinks.write_parquet_by_day(bad, out)
    return sinks.read_parquet_by_day(spark, out, bad.schema)


def lookup_external_id(spark: SparkSession, root: str) -> DataFrame:
    """Each TMDB movie of the feed with its resolved IMDb id and number of lookups."""
    return lookup.lookup_external_id(tables.tmdb_titles(spark, root), tables.id_links(spark, root))


def map_genre_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every TMDB record's genre names (unknown codes dropped) and its count of unknown codes."""
    return lookup.map_genre_codes_table(tables.tmdb_titles(spark, root), tables.genre_codes(spark, root))


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """TMDB movies whose successful lookups named different IMDb ids over time."""
    return lookup.crosswalk_conflicts(tables.id_links(spark, root))


# ---------------------------------------------------------------- score jobs


def _scored_csv(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    """Write a scored stage as Parquet and as headed CSV; return the Parquet stage.

    CSV cannot tell an empty text from a missing one, so the typed Parquet
    copy is what later steps read.
    """
    staged = os.path.join(out, "parquet")
    sinks.write_parquet_by_day(df, staged)
    back = sinks.read_parquet_by_day(spark, staged, SCORED_STAGE)
    sinks.write_csv_by_day(back, os.path.join(out, "csv"))
    return back.select(*SCORED_STAGE_COLUMNS)


def score_imdb_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scored IMDb stage, written as headed CSV per day; returns it."""
    inp = FeedInputs.load(spark, root)
    return _scored_csv(spark, scoring.score_imdb(clean_imdb_frame(inp)), out or work_folder(spark, "scored_imdb"))


def score_imdb_legacy_weight(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scored IMDb stage with the legacy last-record vote weight."""
    inp = FeedInputs.load(spark, root)
    scored = scoring.score_imdb(clean_imdb_frame(inp), legacy_weight=True)
    return _scored_csv(spark, scored, out or work_folder(spark, "scored_imdb_legacy"))


def score_tmdb_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scored TMDB stage, written as headed CSV per day; returns it."""
    inp = FeedInputs.load(spark, root)
    return _scored_csv(spark, scoring.score_tmdb(clean_tmdb_frame(inp)), out or work_folder(spark, "scored_tmdb"))


def vote_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest non-zero vote count per day and feed over clean records."""
    inp = FeedInputs.load(spark, root)
    return scoring.vote_bounds(clean_imdb_frame(inp).unionByName(clean_tmdb_frame(inp)))


def popularity_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest non-zero TMDB popularity per day over clean records."""
    return scoring.popularity_bounds(clean_tmdb_frame(FeedInputs.load(spark, root)))


def calibration_mean(spark: SparkSession, root: str) -> DataFrame:
    """The daily calibration constant: exact mean IMDb score of the day (0 without IMDb rows)."""
    inp = FeedInputs.load(spark, root)
    return scoring.calibration_mean(scoring.score_imdb(clean_imdb_frame(inp)), inp.days())


# ---------------------------------------------------------------- merge jobs


def _merged_csv(spark: SparkSession, merged: DataFrame, out: str) -> DataFrame:
    """Write the merged catalog as Parquet and as headed CSV; return the Parquet copy."""
    staged = os.path.join(out, "catalog")
    sinks.write_parquet_by_day(merged, staged)
    back = sinks.read_parquet_by_day(spark, staged, CATALOG)
    sinks.write_csv_by_day(back, os.path.join(out, "catalog_csv"))
    return back.select(*CATALOG_COLUMNS)


def merge_daily_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged, calibrated catalog per day, written as headed CSV before the gate.

    The day's calibration constant ``k`` is written beside it.
    """
    out = out or work_folder(spark, "merged")
    inp = FeedInputs.load(spark, root)
    sinks.write_parquet_by_day(
        scoring.calibration_mean(scoring.score_imdb(clean_imdb_frame(inp)), inp.days()), os.path.join(out, "k")
    )
    return _merged_csv(spark, merged_frame(inp), out)


def merge_daily_feeds_legacy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The legacy merged catalog: legacy IMDb weights and sentinel keys."""
    inp = FeedInputs.load(spark, root)
    return _merged_csv(spark, merged_frame(inp, legacy=True), out or work_folder(spark, "merged_legacy"))


def alert_failing_days(gate: DataFrame) -> int:
    """Log days that fail the gate (one row per day is read); returns their number."""
    failing = [r[DAY] for r in gate.filter(~F.col("passed")).select(DAY).orderBy(DAY).collect()]
    for day in failing:
        log.warning("catalog gate failed for %s: not loaded", day)
    return len(failing)


def row_count_gate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day: merged rows and whether the day passes (> 10 rows); failing days are alerted.

    The gate is written once, so the alert and the returned table read the
    same rows without computing the merge twice.
    """
    out = out or work_folder(spark, "gate")
    inp = FeedInputs.load(spark, root)
    sinks.write_parquet_by_day(merge.row_count_gate(merged_frame(inp), inp.days()), out)
    gate = sinks.read_parquet_by_day(spark, out, GATE)
    alert_failing_days(gate)
    return gate


# ---------------------------------------------------------------- daily job


def run_daily(spark: SparkSession, root: str, out: str, days: Column | None = None) -> DataFrame:
    """The whole daily job for the landed days matching ``days`` (all if None), see ``run_inputs``."""
    return run_inputs(spark, FeedInputs.load(spark, root, days), out)


def run_inputs(spark: SparkSession, inp: FeedInputs, out: str) -> DataFrame:
    """The whole daily job for the days of ``inp``.

    Four tables under ``out`` hold each day's merged catalog (before the gate), its
    gate, its history (only if it passed, genres as list text) and its BI extract.
    They are replaced together, by nothing where a day has no rows any more; then
    the latest snapshot is published again.  Returns the enriched rows of the days.
    """
    from cinegrid.plans.history import publish_latest

    store = DayStore(spark, out)
    days = stored(inp.days_to_replace(store.days("merged")), "days")
    merged = store.stage("merged", merged_frame(inp))
    gate = store.stage("gate", merge.row_count_gate(merged, days), folders=False)
    alert_failing_days(gate)
    passing = merge.passing_rows(merged, gate)
    store.stage("history", passing.withColumn("genres", sinks.genres_to_list_text("genres")))
    store.stage("extract", catalog_extract(enrich(passing)))
    store.publish(days)
    publish_latest(store.read("extract", EXTRACT), os.path.join(out, "latest"))
    return enrich(passing).select(*ENRICHED_COLUMNS)


def stage_gate(spark: SparkSession, out: str, days: Column | None = None) -> DataFrame:
    """The current gate of the daily runs under ``out``, optionally for some days."""
    return DayStore(spark, out).read("gate", GATE, days)


def stage_passing(spark: SparkSession, out: str, days: Column | None = None) -> DataFrame:
    """Current merged rows of the days under ``out`` that passed the gate."""
    return merge.passing_rows(DayStore(spark, out).read("merged", CATALOG, days), stage_gate(spark, out, days))


def daily_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw feeds and lookups to the gated, merged, scored and enriched catalog."""
    return run_daily(spark, root, out or work_folder(spark, "daily"))


def catalog_from_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole daily job from the landed API responses themselves.

    Their raw records take the place of the landed record tables, in the order of
    their pages and places on them.  Records without an id are left out.
    """
    out = out or work_folder(spark, "responses")
    place = F.col("page").cast("bigint") * (1 << 32) + F.col("position")
    raw = [
        job(spark, root, os.path.join(out, feed)).withColumn("ingest_seq", place).filter(F.length(unicode_trim(F.col("id").cast("string"))) > 0)
        for feed, job in (("imdb", ingest_imdb_responses), ("tmdb", ingest_tmdb_responses))
    ]
    return run_inputs(spark, FeedInputs(*raw, tables.id_links(spark, root), tables.genre_codes(spark, root)), os.path.join(out, "daily"))
