"""Ranked lexical search without random access to the index.

Documents are dealt into blocks, and each block lists, for every search term, the
documents that have it by falling gain.  A search reads its terms' lists step by
step from the top.  What it has read of a document is the least score the document
can have; the gains still to come in lists that have not shown it give the most.
Reading goes on until no document's interval leaves room for another ranking or
another score.  A document lies in one block only, so the blocks' best documents
hold the best of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, slices, texts
from cinegrid.session import stored
from cinegrid.sources.tables import read_table

BEST = 20
BLOCK_DOCUMENTS = 32_768
BLOCK_TERMS = 4 << 20  # terms of searches that a block's documents hold, at most about
SEARCH_TERMS = 250_000  # terms of the searches that run together
FIRST_READ = 256  # entries read of each list at first; every step goes four times as deep
SHARE = 25  # percent by which a document's length counts

# Bytes of terms: letters (A-Z lower-cased), digits and all of UTF-8 beyond ASCII; others part terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def searches(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The searches as (item_id, terms with their numbers), in groups of limited size."""
    group, size = [], 0
    for item in items.select("item_id", F.col("text").cast("string").alias("text")).distinct().orderBy("item_id", "text").toLocalIterator():
        wanted = Counter(terms(item.text))
        if group and size + len(wanted) > SEARCH_TERMS:
            yield group
            group, size = [], 0
        group.append((item.item_id, wanted))
        size += len(wanted)
    if group:
        yield group


def index_blocks(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with the entries of the terms in ``numbers``.

    ``doc_ids`` and ``lengths`` have one value per document with a term; an entry
    is ``term``, ``place`` (of its document) and ``times``, sorted by term.
    ``held`` and ``held_in`` are the distinct terms and how many documents have them.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, size = [], [], [], 0
        for part in slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), texts(part["text"])):
                words = terms(text)
                if words:
                    known = np.array([n for n in map(numbers.get, words) if n is not None], np.int64)
                    found.append(known << 32 | len(ids))
                    ids.append(doc_id)
                    lengths.append(len(words))
                    size += len(known)
                if len(ids) >= BLOCK_DOCUMENTS or size >= BLOCK_TERMS:
                    yield block(ids, lengths, found)
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    def block(ids: list[int], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        entries, times = np.unique(np.concatenate(found), return_counts=True)
        held, held_in = np.unique(entries >> 32, return_counts=True)
        row = {"doc_ids": ids, "lengths": lengths, "term": entries >> 32, "place": entries & 0xFFFFFFFF, "times": times, "held": held, "held_in": held_in}
        return pa.RecordBatch.from_arrays([pa.array([v], schema.field(k).type) for k, v in row.items()], schema=schema)

    kinds = {"doc_ids": "long", "lengths": "long", "term": "int", "place": "int", "times": "int", "held": "int", "held_in": "long"}
    schema = pa.schema([(k, pa.list_(pa.int64() if v == "long" else pa.int32())) for k, v in kinds.items()])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(work, ", ".join(f"{k} array<{v}>" for k, v in kinds.items()))


def best_places(lists: list[tuple[np.ndarray, np.ndarray]], n: int, doc_ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` of ``n`` documents by the sum of their gains above 0, equal ones by id, and their scores.

    ``lists`` has (places, gains) of every term, the highest gain first.
    """
    least, start, stop = np.zeros(n, np.int64), 0, FIRST_READ
    while True:
        unread, counted = 0, np.zeros(n, np.int64)
        for places, gains in lists:
            least[places[start:stop]] += gains[start:stop]
            if stop < len(gains):  # documents that the list has not shown can gain this much at most
                unread += gains[stop]
                counted[places[:stop]] += gains[stop]
        most = least + unread - counted
        bar = max(1, np.partition(least, n - best)[n - best] if n > best else 1)
        if not ((most >= bar) & (most > least)).any():
            break
        start, stop = stop, stop * 4
    top = np.flatnonzero(least >= bar)
    top = top[np.lexsort((doc_ids[top], -least[top]))][:best]
    return top, least[top]


def search_blocks(blocks: DataFrame, group: list[tuple[int, list[tuple[int, int]]]], weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """``search, doc_id, score``: the best documents of every block for each search of ``group``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                doc_ids, lengths, term, place, times, held, held_in = (
                    batch[c][at].values.to_numpy(zero_copy_only=False) for c in ("doc_ids", "lengths", "term", "place", "times", "held", "held_in")
                )
                norm = 100 - SHARE + SHARE * lengths * n_docs // n_terms
                times = times.astype(np.int64)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[place]))
                order = np.lexsort((-gain, term))
                place, gain = place[order], gain[order]
                stops = np.cumsum(held_in)
                lists = {t: (place[a:b], gain[a:b]) for t, a, b in zip(held.tolist(), stops - held_in, stops) if weights[t]}
                found = []
                for number, wanted in enumerate(group):
                    own = [(lists[t][0], lists[t][1] * n if n > 1 else lists[t][1]) for t, n in wanted if t in lists]
                    if own:
                        top, score = best_places(own, len(doc_ids), doc_ids, best)
                        found.append((np.full(len(top), number), doc_ids[top], score))
                columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["search", "doc_id", "score"])

    return blocks.mapInArrow(work, "search long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only;
    equal scores are ranked by doc_id.  A term counts more the fewer documents
    have it, the more often it occurs in the document and the shorter that is.
    Missing texts have no terms.  Equal rows of ``items`` are one search; rows that
    share only their id are ranked apart.  Repeated documents are all ranked.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in searches(items):
        numbers = {t: n for n, t in enumerate(sorted({t for _, wanted in group for t in wanted}))}
        blocks = stored(index_blocks(docs, numbers), "lexical-index")
        sizes = blocks.select(F.size("doc_ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
        n_docs, n_terms = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
        held = blocks.select(F.explode(F.arrays_zip("held", "held_in")).alias("t")).groupBy("t.held").agg(F.sum("t.held_in"))
        weights = np.zeros(len(numbers), np.int64)
        for term, df in held.collect():  # at most one row per term of the group
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        wanted = [[(numbers[t], n) for t, n in w.items()] for _, w in group]
        found = search_blocks(blocks, wanted, weights, n_docs, n_terms, best)
        order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(group)], "search long, item_id long")
        result = result.union(ranked.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score"))
    return result


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents of ``documents`` nearest to each item of ``benchmark`` by their terms."""
    return search(documents(spark, root), read_table(spark, root, "benchmark"))
