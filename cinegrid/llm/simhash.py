"""Near duplicates by SimHash fingerprints, found through vantage-point trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set.  Fingerprints that differ in few bits mark near copies.

Close fingerprints are found exactly.  An upper tree, built from a bounded
sample, splits them by their Hamming distance from vantage points into shards
of limited size.  By the triangle inequality, two fingerprints within
``radius`` bits of each other differ by at most ``radius`` in their distance
from a vantage point, so only fingerprints this close to a node's boundary also
visit the shards beyond it.  Every shard repeats the split in memory until the
remaining blocks are small enough to compare outright.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, local_components, slices, texts
from cinegrid.operators.components import connected_components
from cinegrid.session import stored

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TREE_SAMPLE = 20_000  # fingerprints that the upper tree's vantage points and radii are taken from
SHARD_FINGERPRINTS = 32_768  # aimed-at number of distinct fingerprints that live in a shard
BLOCK_PAIRS = 1 << 18  # pairs compared at once

Node = tuple  # (vantage, boundary, inner subtree, outer subtree), or (shard number,)


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero if it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text of
    fewer than ``width`` words is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every row of ``docs``; a missing text is empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, width) for t in texts(part["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, fingerprint long"
    )


def distances(prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ vantage).astype(np.int16)


def pick_vantage(prints: np.ndarray, tries: int = 8) -> tuple[np.uint64, int]:
    """The vantage point, of a few spread over ``prints``, whose distances vary most, and their median."""
    candidates = prints[np.linspace(0, len(prints) - 1, tries).astype(int)]
    sample = prints[:: max(1, len(prints) // 512)]
    vantage = max(candidates, key=lambda v: distances(sample, v).std())
    return vantage, int(np.median(distances(prints, vantage)))


def grow_tree(sample: np.ndarray, depth: int, numbers: Iterator[int]) -> Node:
    """A tree of ``depth`` levels over the sample; a part whose distances are all equal stays whole."""
    if depth > 0 and len(sample) > 1:
        vantage, boundary = pick_vantage(sample)
        inner = distances(sample, vantage) <= boundary
        if not inner.all():
            return (
                vantage, boundary,
                grow_tree(sample[inner], depth - 1, numbers), grow_tree(sample[~inner], depth - 1, numbers),
            )
    return (next(numbers),)


def route(prints: np.ndarray, tree: Node, radius: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """(shard, positions in ``prints``, whether they live there) for all shards they live in or must visit.

    Of two close fingerprints in different shards, the one on the inner side of
    the node that parts them visits the other's shard, so each pair meets once.
    """
    stack = [(tree, np.arange(len(prints)), True)]
    while stack:
        node, rows, lives = stack.pop()
        if not len(rows):
            continue
        if len(node) == 1:
            yield node[0], rows, lives
            continue
        vantage, boundary, inner, outer = node
        far = distances(prints[rows], vantage)
        stack.append((inner, rows[far <= boundary], lives))
        stack.append((outer, rows[far > boundary], lives))
        stack.append((outer, rows[(far <= boundary) & (far > boundary - radius)], False))
        if not lives:
            stack.append((inner, rows[(far > boundary) & (far <= boundary + radius)], False))


def close_pairs(prints: np.ndarray, living: np.ndarray, visiting: np.ndarray, radius: int):
    """Positions (a, b) of all pairs within ``radius`` bits, of two that live here or of one and a visitor."""
    stack = [(living, None)] + ([(living, visiting)] if len(visiting) else [])
    while stack:
        left, right = stack.pop()
        own = right is None
        other = left if own else right
        if not len(left) or not len(other):
            continue
        vantage, boundary = pick_vantage(prints[left]) if len(left) * len(other) > BLOCK_PAIRS else (None, 0)
        if vantage is not None:
            near, far = distances(prints[left], vantage), distances(prints[other], vantage)
            inner, beyond = near <= boundary, far <= boundary
        if vantage is None or inner.all():  # small, or the distances tell nothing apart
            step = max(1, BLOCK_PAIRS // len(other))
            for at in range(0, len(left), step):
                block = left[at : at + step]
                a, b = np.nonzero(np.bitwise_count(prints[block][:, None] ^ prints[other][None, :]) <= radius)
                a, b = block[a], other[b]
                yield (a[a < b], b[a < b]) if own else (a, b)
            continue
        across = left[inner & (near > boundary - radius)], other[~beyond & (far <= boundary + radius)]
        if own:
            stack += [(left[inner], None), (left[~inner], None), across]
        else:
            back = left[~inner & (near <= boundary + radius)], other[beyond & (far > boundary - radius)]
            stack += [(left[inner], other[beyond]), (left[~inner], other[~beyond]), across, back]


def link_shard(prints: np.ndarray, lives: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the shard's close fingerprints: at most one for each, however many pairs are close."""
    label, held, size = np.arange(len(prints)), [], 0

    def settled() -> np.ndarray:
        a, b = (np.concatenate(ends) for ends in zip(*held))
        return local_components(len(prints), label[a], label[b])[label]

    for pair in close_pairs(prints, np.flatnonzero(lives), np.flatnonzero(~lives), radius):
        held.append(pair)
        size += len(pair[0])
        if size > 4 * BLOCK_PAIRS:
            label, held, size = settled(), [], 0
    if size:
        label = settled()
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints (column ``fingerprint``) within ``radius`` bits."""
    spark = prints.sparkSession
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect()]
    depth = max(0, math.ceil(math.log2(max(1, prints.count()) / SHARD_FINGERPRINTS)))
    tree = grow_tree(np.sort(np.array(sample, np.int64).view(np.uint64)), depth, iter(range(1 << depth)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, rows, lives in route(own, tree, radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), pa.array(own[rows].view(np.int64)), pa.array(np.full(len(rows), lives))],
                    ["shard", "fingerprint", "lives"],
                )

    def link(shard: pa.Table) -> pa.Table:
        own = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = link_shard(own, shard["lives"].to_numpy(zero_copy_only=False).astype(bool), radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.mapInArrow(send, "shard long, fingerprint long, lives boolean")
    return routed.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.  Texts that are missing, empty or without words have the
    fingerprint zero and are linked like any others.  Rows without a doc_id are
    grouped too but never name a group; a group of such rows alone has no name.
    Repeated rows are returned as often as they come.  No rows give no rows.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(close_links(prints.select("fingerprint"), radius))
    # The label of a component is one of its fingerprints; a fingerprint without close ones is its own.
    labelled = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one of the smallest doc_id.

    Rows that repeat a doc_id count as copies of one document.  Rows without a
    doc_id are kept once for each distinct text.  All columns stay as they are.
    """
    groups = near_duplicate_groups(docs, width, radius)
    kept = groups.filter("doc_id <=> component_id").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # whole, so that no column's name can clash
    found = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")))
    repeated = found.filter("times > 1 and kept_id is not null").dropDuplicates(["kept_id"])
    nameless = found.filter("times > 1 and kept_id is null").dropDuplicates(["text"])
    return found.filter("times = 1").union(repeated).union(nameless).select("row.*")


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(documents(spark, root))
