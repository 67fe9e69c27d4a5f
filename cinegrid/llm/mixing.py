"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the wanted words in proportion to its weight, but
no more than a set number of passes over what it has.  What capped sources
cannot take is dealt out again by weight until no source is above its cap.
Targets are met with whole documents: whole passes over a source, then a seeded
sample of its documents until the rest of the target is reached.

Everything here is DataFrame expressions; the driver only sees one number per
round of dealing out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.common import WORD, documents
from cinegrid.session import stored

WEIGHTS = (5, 2, 1)  # weights of the sources in order of their names, repeating
SHARE = 1.5  # words wanted, as a multiple of all words there are
MAX_EPOCHS = 2.0  # most passes over a source
SEED = 23
BUCKET_ROWS = 32_768  # aimed-at rows of a source that are ordered in one task


def word_count(text: Column) -> Column:
    """Number of words in a text, parted by ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def draw(seed: int) -> Column:
    """A document's place in the sampling order, by its id and the seed."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row each) with a ``weight``: the weights in turn, in code-point order of the names, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")
    return sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))


def fill(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` of each, in words.

    Each round deals the words that capped sources leave to the others by weight
    and caps those that overflow, until none does.  If the caps together hold
    less than is wanted, every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight or (wanted - taken) / weight <= level:
            break
        level = (wanted - taken) / weight
    return sources.withColumn("target", F.when(F.lit(not weight), cap).otherwise(F.least(cap, F.col("weight") * F.lit(level))))


def plan(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """How often each source's documents are taken: ``passes`` for all, once more up to a place in the sampling order.

    ``sizes`` has doc_id, source and size of every document.  Documents are
    summed in buckets of the sampling order first, so only the bucket in which a
    source's target is reached has to be ordered.
    """
    bits = max(1, math.ceil(math.log2(max(2, sizes.count() / BUCKET_ROWS))))
    drawn = sizes.select("source", "size", draw(seed).alias("place")).withColumn("bucket", F.shiftright("place", 64 - bits))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    goals = targets.withColumn("passes", passes.cast("long")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sums = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    reached = (
        sums.withColumn("before", before).withColumnRenamed("source", "in_source")
        .join(goals, F.col("in_source").eqNullSafe(F.col("source")))
        .filter("words > 0 and before <= rest and rest < before + words and rest > 0")
        .select("in_source", F.col("bucket").alias("last_bucket"), "before", "rest")
    )
    so_far = F.sum("size").over(Window.partitionBy("in_source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = (
        drawn.join(reached, F.col("in_source").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("last_bucket")))
        .select("in_source", "last_bucket", "place", (F.col("before") + so_far - F.col("size") / 2).alias("middle"), "rest")
        .groupBy("in_source", "last_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("last_place"))
    )
    return goals.join(last, F.col("source").eqNullSafe(F.col("in_source")), "left").select(
        *targets.columns, "passes", F.shiftleft("last_bucket", 64 - bits).alias("first_place"), "last_place"
    )


def times(seed: int = SEED) -> Column:
    """How often a document joined with its source's plan is taken."""
    place = draw(seed)
    once_more = (place < F.col("first_place")) | (place <= F.col("last_place"))
    return (F.col("passes") + F.when(once_more, 1).otherwise(0)).cast("long")


def source_plan(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source and size of every document, the plan of every source)."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(cyclic_weights(totals), "sources")
    return sizes, stored(plan(sizes, fill(sources, share, max_epochs), seed), "mixing-plan")


def mix(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED, copy: str | None = None) -> DataFrame:
    """The mixture: every document of ``docs`` as many times as its source's plan takes it, all columns kept.

    Documents without a source form a source of their own.  Documents without
    words (missing or blank texts) are taken like the others of their source,
    and not at all if the whole source has no words.  Rows that repeat a doc_id
    are taken equally often.  ``copy`` names a column to hold the number of each
    copy of a document, from 1.
    """
    goals = source_plan(docs, share, max_epochs, seed)[1].withColumnRenamed("source", "plan_source")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.col("source").alias("own_source"))  # no column's name can clash
    joined = rows.join(goals, F.col("own_source").eqNullSafe(F.col("plan_source"))).select("row", times(seed).alias("times"))
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))
    taken = joined.filter("times > 0").select("row", repeats.alias("number"))
    return taken.select(F.col("row").withField(f"`{copy}`", F.col("number")).alias("row") if copy else "row").select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mixture takes of every document of ``documents``.

    Returns doc_id, size (words), source_size, target (words wanted of its
    source) and taken (words the mixture takes of it, repeats counted).
    """
    sizes, goals = source_plan(documents(spark, root))
    goals = goals.withColumnRenamed("source", "plan_source")
    joined = sizes.join(goals, sizes["source"].eqNullSafe(goals["plan_source"]))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * times()).alias("taken"), "source")
