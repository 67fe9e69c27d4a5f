"""Streaming jobs: response ingest, daily feed counts, title upsert, hourly trending."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrid.functions.text import unicode_trim
from cinegrid.schemas import struct
from cinegrid.session import work_folder
from cinegrid.sources.responses import ingest_responses, repeated_keys_allowed, usable_responses
from cinegrid.sources.tables import table_path

DAY = "processed_date"
# Records count for their day while landing before 00:00 UTC this many days later.
LATENESS_DAYS = 3
MICROS_PER_DAY = 86_400_000_000
TRENDING_TOP = 3
BATCH_BYTES = 256 << 20  # landed files that one batch takes, at least one file

RESPONSES = struct(
    "response_id bigint, feed string, processed_date date, page int, requested_at timestamp, status int, body string"
)
TMDB_LANDED = struct(
    "ingest_seq bigint, processed_date date, landed_at timestamp, page int, id bigint, title string, "
    "media_type string, adult boolean, release_date string, original_language string, genre_ids array<int>, "
    "vote_average double, vote_count int, popularity double"
)
IMDB_LANDED = struct(
    "ingest_seq bigint, processed_date date, landed_at timestamp, id string, primaryTitle string, type string, "
    "isAdult boolean, releaseDate string, spokenLanguages array<string>, genres array<string>, "
    "averageRating double, numVotes int, metascore int, runtimeMinutes int"
)


def landed_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` or below it (optionally matching ``pattern``).

    A batch takes files up to ``batch_bytes``, so many small files do not each cost a batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", True)
    )
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _batch_writer(out: str, prepare, cache_batch: bool):
    """A foreachBatch function writing ``prepare(batch)``'s tables under ``<table>/batch=<id>``.

    ``cache_batch`` keeps a stateless batch in memory while several tables are
    derived from it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if cache_batch:
            batch.persist()
        try:
            for name, df in prepare(batch).items():
                df.write.mode("overwrite").parquet(os.path.join(out, name, f"batch={batch_id}"))
        finally:
            if cache_batch:
                batch.unpersist()

    return write


def _run(stream: DataFrame, out: str, prepare, mode: str = "append", cache_batch: bool = False) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(out, prepare, cache_batch))
        .option("checkpointLocation", os.path.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_log(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(os.path.join(out, name)).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------ response ingest

INGEST_COLUMNS = struct(
    "feed string, processed_date date, page int, position int, response_id bigint, movie_id string, "
    "title string, vote_count int"
)
USED_RESPONSES = struct(
    "feed string, processed_date date, page int, requested_at timestamp, response_id bigint"
)


def _ingest_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Per micro-batch: usable responses, their records, and unparseable bodies."""
    records, responses, bad = [], [], []
    for feed, title, votes in (("IMDB", "primaryTitle", "numVotes"), ("TMDB", "title", "vote_count")):
        ing = ingest_responses(batch, feed)
        records.append(ing.records.select(
            F.lit(feed).alias("feed"), DAY, "page", "position", "response_id",
            F.col("id").cast("string").alias("movie_id"), F.col(title).alias("title"), F.col(votes).alias("vote_count"),
        ))
        responses.append(usable_responses(batch, feed))
        bad.append(ing.quarantine)
    return {
        "records": records[0].unionByName(records[1]),
        "responses": responses[0].unionByName(responses[1]),
        "quarantine": bad[0].unionByName(bad[1]),
    }


def stream_ingest_responses(spark: SparkSession, source: str, out: str, pattern: str | None = None) -> DataFrame:
    """Ingest landed responses as they arrive; returns the current records.

    For every feed, day and page the records of the latest usable response
    (greatest requested_at, then response_id) are current, so a later
    response replaces a page's rows.  Restarting resumes from the checkpoint.
    """
    with repeated_keys_allowed(spark):
        _run(landed_stream(spark, source, RESPONSES, pattern), out, _ingest_batch, cache_batch=True)
    responses = _read_log(spark, out, "responses", USED_RESPONSES)
    latest = responses.groupBy("feed", DAY, "page").agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id")
    )
    records = _read_log(spark, out, "records", INGEST_COLUMNS)
    return records.join(latest, ["feed", DAY, "page", "response_id"], "left_semi").dropDuplicates(
        ["feed", DAY, "page", "position"]
    ).select(*INGEST_COLUMNS.fieldNames())


# ------------------------------------------------------------ daily counts

COUNTED = struct("feed string, processed_date date, ingest_seq bigint, movie_id string")


def _utc_midnight(days_after: int = 0) -> F.Column:
    """00:00 UTC of ``processed_date`` plus some days, whatever the session time zone."""
    return F.timestamp_micros((F.unix_date(DAY).cast("bigint") + days_after) * F.lit(MICROS_PER_DAY))


def _in_time(stream: DataFrame, feed: str) -> DataFrame:
    movie = unicode_trim("id") if feed == "IMDB" else F.col("id").cast("string")
    return stream.filter(F.col("landed_at") < _utc_midnight(LATENESS_DAYS)).select(
        F.lit(feed).alias("feed"), DAY, "ingest_seq", movie.alias("movie_id")
    )


def stream_daily_feed_counts(
    spark: SparkSession, imdb_source: str, tmdb_source: str, out: str,
    imdb_pattern: str | None = None, tmdb_pattern: str | None = None,
) -> DataFrame:
    """Per feed and day: distinct records and movies landed within the lateness bound.

    Records landing at or after 00:00 UTC three days after their day are
    dropped.  That is decided by the record itself and not by a watermark, so the
    counts do not depend on how fast either feed is read or in which order files
    arrive.  Each batch drops its own copies and appends the narrow rest to a
    log, which is counted at the end; the stream keeps no state.
    """
    records = _in_time(landed_stream(spark, imdb_source, IMDB_LANDED, imdb_pattern), "IMDB").unionByName(
        _in_time(landed_stream(spark, tmdb_source, TMDB_LANDED, tmdb_pattern), "TMDB")
    )
    _run(records, out, lambda b: {"records": b.distinct()})
    log = _read_log(spark, out, "records", COUNTED)
    return log.groupBy("feed", DAY).agg(
        F.countDistinct("ingest_seq").alias("records"), F.countDistinct("movie_id").alias("movies")
    )


# ------------------------------------------------------------ title upsert

TITLE_STATE = struct(
    "id bigint, title string, vote_count int, popularity double, last_date date, ingest_seq bigint"
)
UPDATES = T.StructType([*TITLE_STATE, T.StructField("batch", T.LongType())])
TITLES = T.StructType([*TITLE_STATE, T.StructField("version", T.StringType())])
MERGES = struct("upto bigint, version string")


def _newest_titles(rows: DataFrame) -> DataFrame:
    """One row per movie: the values of its record with the greatest (last_date, ingest_seq)."""
    values = F.struct(*[c for c in TITLE_STATE.fieldNames() if c != "id"])
    return rows.groupBy("id").agg(F.max_by(values, F.struct("last_date", "ingest_seq")).alias("s")).select("id", "s.*")


def _upsert_titles(spark: SparkSession, out: str) -> DataFrame:
    """Merge the updates of new batches into the movie table; returns the table.

    The merged table is a new version, which counts once ``merges`` lists it with
    its last batch.  After a stop before that, the same updates are merged again.
    """
    last = _read_log(spark, out, "merges", MERGES).orderBy(F.desc("upto")).first()
    titles = _read_log(spark, out, "titles", TITLES).filter(F.col("version") == (last["version"] if last else "")).drop("version")
    new = _read_log(spark, out, "updates", UPDATES).filter(F.col("batch") > (last["upto"] if last else -1))
    upto = new.agg(F.max("batch")).first()[0]
    if upto is None:
        return titles
    version = f"v{uuid.uuid4().hex}"
    path = os.path.join(out, "titles", f"version={version}")
    _newest_titles(titles.union(new.drop("batch"))).write.parquet(path)
    spark.createDataFrame([(upto, version)], MERGES).coalesce(1).write.mode("append").parquet(os.path.join(out, "merges"))
    return spark.read.schema(TITLE_STATE).parquet(path)


def stream_title_upsert(spark: SparkSession, source: str, out: str, pattern: str | None = None) -> DataFrame:
    """Latest known values of each TMDB movie, whatever order records land in.

    Each batch is reduced to its newest record per movie, the greatest
    (processed_date, ingest_seq), and appended to the updates.  At the end of the run
    these are merged into the movie table at once, so the stream keeps no state and
    the table is not rewritten for every file that lands.
    """
    landed = landed_stream(spark, source, TMDB_LANDED, pattern).select(
        "id", unicode_trim("title").alias("title"), "vote_count", "popularity", F.col(DAY).alias("last_date"), "ingest_seq"
    )
    _run(landed, out, lambda b: {"updates": _newest_titles(b)})
    return _upsert_titles(spark, out).select("id", "title", "vote_count", "popularity", "last_date")


# ------------------------------------------------------------ hourly trending

APPEARANCES = struct("ingest_seq bigint, window_start timestamp, id bigint")


def stream_hourly_trending(spark: SparkSession, source: str, out: str, pattern: str | None = None) -> DataFrame:
    """The most frequent TMDB movies per landing hour, updated as records stream in.

    Each batch drops its own copies and appends the narrow rest to a log.  The
    table counts distinct records per hour and movie there, so no record is late
    and the stream keeps no state.
    """
    hour = F.window("landed_at", "1 hour")["start"].alias("window_start")
    _run(landed_stream(spark, source, TMDB_LANDED, pattern).select("ingest_seq", hour, "id"), out, lambda b: {"appearances": b.distinct()})
    log = _read_log(spark, out, "appearances", APPEARANCES).distinct()
    current = log.groupBy("window_start", "id").agg(F.count("*").alias("appearances"))
    w = Window.partitionBy("window_start").orderBy(F.desc("appearances"), "id")
    return (
        current.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= TRENDING_TOP)
        .select("window_start", F.col("position").cast("int").alias("position"), "id", "appearances")
    )


# ------------------------------------------------------------ table jobs


def stream_ingest_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses table of ``root`` through the response ingest."""
    return stream_ingest_responses(spark, table_path(root, "feed_responses"), work_folder(spark, "stream_ingest"))


def stream_daily_feed_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream both landed feed tables of ``root`` through the daily counts."""
    return stream_daily_feed_counts(
        spark, table_path(root, "imdb_titles"), table_path(root, "tmdb_titles"), work_folder(spark, "stream_counts")
    )


def stream_title_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed TMDB table of ``root`` through the title upsert."""
    return stream_title_upsert(spark, table_path(root, "tmdb_titles"), work_folder(spark, "stream_upsert"))


def stream_hourly_trending_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed TMDB table of ``root`` through the hourly trending counts."""
    return stream_hourly_trending(spark, table_path(root, "tmdb_titles"), work_folder(spark, "stream_trending"))
