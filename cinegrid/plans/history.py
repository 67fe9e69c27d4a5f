"""History jobs: load, read back, JDBC copy, extract, publish, backfill, dimensions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.functions.genres import parse_genre_text
from cinegrid.operators import history as hist_ops
from cinegrid.operators import merge
from cinegrid.operators.enrich import catalog_extract, enriched_catalog
from cinegrid.operators.quality import check_required_columns as required_nulls
from cinegrid.operators.enrich import enrich
from cinegrid.plans.feeds import FeedInputs, merged_frame, run_daily, stage_passing
from cinegrid.schemas import CATALOG_COLUMNS, ENRICHED_COLUMNS, HISTORY
from cinegrid.session import stored, work_folder
from cinegrid.sources import sinks, tables
from cinegrid.sources.day_store import DayStore

DAY = "processed_date"
BACKFILL_FROM = "2025-01-01"
BACKFILL_TO = "2025-06-30"
BACKFILL_CHUNK_DAYS = 92
DIMENSION_BATCH = "month"

# Declared column types of the relational history table.
JDBC_COLUMN_TYPES = {
    "processed_date": "DATE", "source": "VARCHAR(10)", "movie_id": "VARCHAR(50)", "title": "VARCHAR(100)", "media_type": "VARCHAR(20)",
    "is_adult": "BOOLEAN", "release_date": "DATE", "language": "VARCHAR(20)", "genres": "VARCHAR(1000)", "rating": "DOUBLE",
    "vote_count": "INTEGER", "metascore": "INTEGER", "popularity": "DOUBLE", "runtime": "INTEGER",
    "imdb_movie_id": "VARCHAR(50)", "normalized_score": "DOUBLE",
}
JDBC_READERS = 16  # connections that read the relational table at the same time, each a range of days


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable table (an empty written table counts)."""
    try:
        spark.read.schema("_probe int").parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_history(spark: SparkSession, path_or_df, days: Column | None = None) -> DataFrame:
    """The history as a typed catalog: distinct stored rows, genres parsed.

    ``days`` filters ``processed_date`` before anything else, so a partitioned
    history reads only the requested partitions.
    """
    df = path_or_df if isinstance(path_or_df, DataFrame) else spark.read.schema(HISTORY).parquet(path_or_df)
    if days is not None:
        df = df.filter(days)
    return df.select(*HISTORY.fieldNames()).distinct().withColumn("genres", parse_genre_text("genres")).select(
        *CATALOG_COLUMNS
    )


def date_range(lo: str | None = None, hi: str | None = None) -> Column | None:
    """Predicate for ``lo <= processed_date <= hi``; either end may be open."""
    cond = None
    if lo is not None:
        cond = F.col(DAY) >= F.lit(lo).cast("date")
    if hi is not None:
        c = F.col(DAY) <= F.lit(hi).cast("date")
        cond = c if cond is None else cond & c
    return cond


def read_catalog_history(
    spark: SparkSession, root: str, from_date: str | None = None, to_date: str | None = None
) -> DataFrame:
    """The stored history, each stored row once, for an optional date range."""
    return read_history(spark, tables.catalog_history(spark, root), date_range(from_date, to_date))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per stored day: rows and nulls in each column the catalog declares required."""
    return required_nulls(tables.catalog_history(spark, root))


def stored_history(spark: SparkSession, root: str, store: DayStore) -> DataFrame:
    """The history as stored: the days that ``store`` holds, all others from ``catalog_history``."""
    kept = tables.catalog_history(spark, root).select(*HISTORY.fieldNames()).join(F.broadcast(store.days("history")), DAY, "left_anti")
    return kept.union(store.read("history", HISTORY))


def load_catalog_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load each passing day's merged catalog into the history, replacing that day; returns the history.

    Loaded days are kept under ``out``; all others are read where they are, in
    ``catalog_history``.  A day that fails the gate, or has no rows any more, shows
    its stored rows again.
    """
    store, inp = DayStore(spark, out or work_folder(spark, "history_load")), FeedInputs.load(spark, root)
    merged = store.stage("merged", merged_frame(inp))
    gate = stored(merge.row_count_gate(merged, inp.days_to_replace(store.days("history"))), "gate")
    store.stage("history", merge.passing_rows(merged, gate).withColumn("genres", sinks.genres_to_list_text("genres")))
    store.publish(gate.filter("passed"), withdrawn=gate.filter("NOT passed"))
    return read_history(spark, stored_history(spark, root, store))


def declared_types(url: str) -> str:
    """The column declarations of the relational table.

    Spark hands Derby a missing text as CLOB, which its VARCHAR columns refuse, so
    there text columns keep that type.
    """
    derby = url.startswith("jdbc:derby:")
    return ", ".join(f"{c} {t}" for c, t in JDBC_COLUMN_TYPES.items() if not (derby and t.startswith("VARCHAR")))


def load_history_jdbc(spark: SparkSession, root: str, url: str | None = None, table: str = "catalog_history") -> DataFrame:
    """Append the passing days' merged catalog to a relational table; returns the table.

    Without ``url`` an in-process Derby database is used, which only this
    Spark process can see (a local trial); on a cluster pass the URL of a
    shared database.  The table is read back by ranges of days in many tasks.
    """
    url = url or f"jdbc:derby:memory:cinegrid_{uuid.uuid4().hex[:8]};create=true"
    inp = FeedInputs.load(spark, root)
    merged = stored(merged_frame(inp), "merged")
    gate = stored(merge.row_count_gate(merged, inp.days()), "gate")
    rows = merge.passing_rows(merged, gate).withColumn("genres", sinks.genres_to_list_text("genres"))
    rows.write.format("jdbc").options(url=url, dbtable=table, createTableColumnTypes=declared_types(url), batchsize=10000).mode("append").save()
    source = spark.read.format("jdbc").options(url=url, dbtable=table)
    first, last = source.load().agg(F.min(DAY), F.max(DAY)).first()
    if first:
        source = source.options(partitionColumn=DAY, lowerBound=str(first), upperBound=str(last + dt.timedelta(1)), numPartitions=JDBC_READERS)
    back = source.load()
    return back.select([F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in HISTORY.fieldNames()])


def enrich_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The analysed catalog: distinct stored history rows of IMDB and TMDB with derived columns."""
    return enriched_catalog(tables.catalog_history(spark, root))


def transform_catalog_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dashboard extract, written as files per day (never collected); returns it."""
    out = out or work_folder(spark, "extract")
    extract = catalog_extract(enriched_catalog(tables.catalog_history(spark, root)))
    sinks.write_parquet_by_day(extract, out)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS)


def publish_latest(extract: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rows of the newest day of ``extract``.

    The newest day is one aggregate row, broadcast into a semi join.
    """
    newest = extract.agg(F.max(DAY).alias(DAY))
    latest = extract.join(F.broadcast(newest), DAY, "left_semi").select(*ENRICHED_COLUMNS)
    latest.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return latest.sparkSession.read.parquet(path).select(*ENRICHED_COLUMNS)


def archive_and_publish_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive the stage outputs per day and publish the newest extract at ``out/latest``."""
    out = out or work_folder(spark, "archive")
    enriched = enriched_catalog(tables.catalog_history(spark, root))
    archive = os.path.join(out, "archive")
    sinks.write_parquet_by_day(enriched, os.path.join(archive, "enriched"))
    stored = spark.read.parquet(os.path.join(archive, "enriched")).select(*ENRICHED_COLUMNS)
    sinks.write_parquet_by_day(catalog_extract(stored), os.path.join(archive, "extract"))
    extract = spark.read.parquet(os.path.join(archive, "extract")).select(*ENRICHED_COLUMNS)
    return publish_latest(extract, os.path.join(out, "latest"))


# ------------------------------------------------------------------ backfill


def _finished_days(spark: SparkSession, progress: str) -> set[dt.date]:
    if not _exists(spark, progress):
        return set()
    return {r[DAY] for r in spark.read.parquet(progress).select(DAY).distinct().collect()}


def backfill_catalog_range(
    spark: SparkSession,
    root: str,
    from_date: str = BACKFILL_FROM,
    to_date: str = BACKFILL_TO,
    out: str | None = None,
    chunk_days: int = BACKFILL_CHUNK_DAYS,
) -> DataFrame:
    """Run the daily job over ``[from_date, to_date]``, resumable.

    Finished days are recorded in ``out/progress`` after their partitions are
    written; a restart skips them and reruns the rest, whose partitions are
    replaced, never appended.  Days run in chunks of ``chunk_days`` landed
    days, each chunk one distributed job.  Returns the range's enriched rows,
    read from the written merged stage and gate.
    """
    out = out or work_folder(spark, "backfill")
    progress = os.path.join(out, "progress")
    rng = date_range(from_date, to_date)
    inp = FeedInputs.load(spark, root, rng)
    landed = sorted(r[DAY] for r in inp.days().collect())
    done = _finished_days(spark, progress)
    todo = [d for d in landed if d not in done]
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        run_daily(spark, root, out, F.col(DAY).isin(*chunk))
        spark.createDataFrame([(d,) for d in chunk], f"{DAY} date").write.mode("append").parquet(progress)
    return enrich(stage_passing(spark, out, rng)).select(*ENRICHED_COLUMNS)


# ------------------------------------------------------------ movie views


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return enriched_catalog(tables.catalog_history(spark, root))


def title_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: first and last day in the history, days present and best score."""
    return hist_ops.title_lifespan(_catalog(spark, root))


def score_drift_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean score per source and its change since the source's previous day."""
    return hist_ops.score_drift_by_source(_catalog(spark, root))


def upsert_title_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the catalog into the movie dimension one month of days at a time.

    Each batch merges into the previous version and writes a new one; the
    merge is idempotent and order-free, so a replayed batch changes nothing.
    """
    out = out or work_folder(spark, "dimension")
    rows = hist_ops.catalog_as_dimension_rows(_catalog(spark, root)).withColumn(
        "_batch", F.date_trunc(DIMENSION_BATCH, F.col("first_seen")).cast("date")
    )
    staged = os.path.join(out, "staged")
    rows.write.mode("overwrite").partitionBy("_batch").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    batches = sorted(r["_batch"] for r in staged_rows.select("_batch").distinct().collect())
    current = None
    for n, batch in enumerate(batches):
        day_rows = staged_rows.filter(F.col("_batch") == F.lit(batch)).drop("_batch")
        version = os.path.join(out, f"v{n:05d}")
        hist_ops.upsert_dimension(current, day_rows).write.mode("overwrite").parquet(version)
        current = spark.read.parquet(version)
    if current is None:
        return hist_ops.upsert_dimension(None, rows.drop("_batch"))
    return current.select(*hist_ops.DIMENSION_COLUMNS)


def title_attribute_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validity-dated versions of each movie's descriptive attributes.

    The catalog's days are merged into the version table a month at a time,
    in date order; each merge closes the versions it replaces and writes a new
    table version to the shared folder.
    """
    out = out or work_folder(spark, "attribute_history")
    daily = hist_ops.daily_attributes(_catalog(spark, root)).withColumn(
        "_batch", F.date_trunc(DIMENSION_BATCH, F.col(DAY)).cast("date")
    )
    staged = os.path.join(out, "staged")
    daily.write.mode("overwrite").partitionBy("_batch").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    batches = sorted(r["_batch"] for r in staged_rows.select("_batch").distinct().collect())
    versions = None
    for n, batch in enumerate(batches):
        rows = staged_rows.filter(F.col("_batch") == F.lit(batch)).drop("_batch")
        path = os.path.join(out, f"v{n:05d}")
        hist_ops.merge_attribute_versions(versions, rows).write.mode("overwrite").parquet(path)
        versions = spark.read.parquet(path)
    if versions is None:
        return hist_ops.attribute_versions(_catalog(spark, root))
    return versions.select("movie_id", "valid_from", "valid_to", *hist_ops.TRACKED, "is_current")
