"""Landed API responses -> typed raw records.

A response body is parsed once, on the JVM, into variants, which keep the type
of every JSON value; a field of another type than the declared one is null.  Per feed, day and page only the latest usable response counts,
where usable means status 200 and a body of the expected JSON shape; a page
refetched after a failure therefore uses its later answer.  Unparseable 200
bodies are returned separately for quarantine.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinegrid.schemas import IMDB_RECORD, TMDB_RECORD

DAY = "processed_date"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Types that a JSON value may have for a declared field type.
_JSON_KINDS = {"string": "STRING", "boolean": "BOOLEAN", "int": "BIGINT", "bigint": "BIGINT", "double": "BIGINT|DOUBLE|DECIMAL"}


@dataclass(frozen=True)
class Ingested:
    records: DataFrame
    quarantine: DataFrame


def _typed(value: Column, path: str, kind: T.DataType) -> Column:
    """The JSON value at ``path`` as ``kind``; null if it is missing or of another JSON type."""
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, path, "array<variant>"), lambda v: _typed(v, "$", kind.elementType))
    name = kind.simpleString()
    found = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(found.rlike(f"^({_JSON_KINDS[name]})"), F.try_variant_get(value, path, name))


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside accept objects that repeat a key, as JSON does; the last value counts."""
    before = spark.conf.get(REPEATED_KEYS, None)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before) if before is not None else spark.conf.unset(REPEATED_KEYS)


def parse_whole_json(text: Column) -> Column:
    """``text`` as a variant if all of it is one JSON value, else null.

    The parser ignores what follows the first value.  So the text is read once as
    the only item of a list and once as that of an object: no text but a single
    value can stand in both places.
    """
    item = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    return F.when(F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull(), item)


def _parse(responses: DataFrame, feed: str) -> tuple[DataFrame, Column]:
    """Responses of one feed with ``_items``: the parsed record list or null."""
    path = "$" if feed == "IMDB" else "$.results"
    items = F.try_variant_get(parse_whole_json(F.col("body")), path, "array<variant>")
    ok200 = F.col("status") == 200
    rows = responses.filter(F.col("feed") == feed).select(
        DAY, "page", "requested_at", "response_id", "status",
        F.when(ok200, items).alias("_items"),
    )
    return rows, ok200


def usable_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Responses of ``feed`` whose body parsed to a record list (an empty list counts)."""
    rows, _ = _parse(responses, feed)
    return rows.filter(F.col("_items").isNotNull()).select(
        F.lit(feed).alias("feed"), DAY, "page", "requested_at", "response_id"
    )


def page_health(responses: DataFrame) -> DataFrame:
    """Per feed, day and page: fetch attempts, failures by status, bodies cut short and whether a usable one came.

    ``failures`` lists each status other than 200 with its number of responses.
    """
    parsed = [_parse(responses, feed)[0].withColumn("feed", F.lit(feed)) for feed in ("IMDB", "TMDB")]
    rows = parsed[0].union(parsed[1]).select("feed", DAY, "page", "status", F.col("_items").isNotNull().alias("usable"))
    each = rows.groupBy("feed", DAY, "page", "status").agg(F.count(F.lit(1)).alias("responses"), F.count_if("usable").alias("usable"))
    good, failed = F.col("status") == 200, F.struct("status", "responses")
    return each.groupBy("feed", DAY, "page").agg(
        F.sum("responses").alias("attempts"),
        F.array_sort(F.collect_list(F.when(~good, failed))).alias("failures"),
        F.coalesce(F.sum(F.when(good, F.col("responses") - F.col("usable"))), F.lit(0)).alias("truncated"),
        (F.sum("usable") > 0).alias("usable"),
    )


def ingest_responses(responses: DataFrame, feed: str) -> Ingested:
    """Typed raw records of ``feed`` ('IMDB' or 'TMDB'), one per list element.

    Columns: processed_date, page, position (0-based index in the list),
    response_id and the record fields.  Pages without a usable response give
    no rows.  A page has a handful of fetches, so choosing the latest per page
    is a small aggregate.
    """
    rows, ok200 = _parse(responses, feed)
    usable = rows.filter(F.col("_items").isNotNull())
    latest = usable.groupBy(DAY, "page").agg(
        F.max_by(F.struct("response_id", "_items"), F.struct("requested_at", "response_id")).alias("w")
    )
    fields = (IMDB_RECORD if feed == "IMDB" else TMDB_RECORD).fields
    records = latest.select(
        DAY, "page", F.col("w.response_id").alias("response_id"), F.posexplode("w._items").alias("position", "r")
    ).select(DAY, "page", F.col("position").cast("int").alias("position"), "response_id",
             *[_typed(F.col("r"), f"$.{f.name}", f.dataType).alias(f.name) for f in fields])
    quarantine = rows.filter(ok200 & F.col("_items").isNull()).select(
        F.lit(feed).alias("feed"), DAY, "page", "response_id", "requested_at",
        F.lit("unparseable body").alias("reason"),
    )
    return Ingested(records, quarantine)


def ingest_imdb_responses(responses: DataFrame) -> Ingested:
    return ingest_responses(responses, "IMDB")


def ingest_tmdb_responses(responses: DataFrame) -> Ingested:
    return ingest_responses(responses, "TMDB")
