"""Document fingerprints from improbable features.

A text's byte windows are ranked by how rare their entropy is in the whole
corpus.  Windows that are the rarest of many neighbourhoods become the text's
features: they are unlikely to occur elsewhere by chance, and an edit only
changes those around it.  Features go into a chain of Bloom filters, a new one
each time the last is full, and two texts are compared by the overlap of their
filters' bits beyond what chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, slices, texts

WINDOW = 64  # bytes of a feature
NEIGHBOURHOOD = 64  # windows among which the rarest is sought
POPULARITY = 16  # neighbourhoods in which a window must be the rarest
FILTER_BITS = 2_048
FILTER_FEATURES = 160  # features after which the next filter starts
HASHES = 5  # bits that a feature sets
CHANCE = 0.3  # share of the possible overlap that counts as chance
ENTROPIES = 1_024  # steps from no entropy to that of 64 different bytes
CHUNK = 1 << 18  # bytes worked on at once
GROUP_ROWS = 4_096  # aimed-at documents that a task compares with their successors

SHORT_TEXT = 512  # bytes below which a text also has all of its short windows as features, as few or no long ones fit
SHORT_WINDOW = 16

NEED = WINDOW + NEIGHBOURHOOD - 1  # bytes that a whole neighbourhood spans

GAIN = np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))
GAIN = np.round(np.diff(np.concatenate([[0], GAIN])) * 2**20).astype(np.int32)  # what one more equal byte adds to the sum of n log n


def entropies(data: np.ndarray) -> np.ndarray:
    """The entropy step (0 to ENTROPIES - 1) of every window of the bytes.

    Sums of n log n over the bytes of a window are updated from one window to the
    next by how often the arriving and the leaving byte occur in between, in whole
    numbers, so that equal windows have equal entropies wherever they are.
    """
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    same = np.empty(len(data), bool)
    for step in range(1, WINDOW):
        found = np.equal(data[step:], data[:-step], out=same[step:]).view(np.uint8)
        earlier[step:] += found
        later[:-step] += found
    # Bytes of the first window only count those before them, as if they arrived one by one.
    change = GAIN[earlier]
    change[WINDOW:] -= GAIN[later[:-WINDOW]]
    total = np.cumsum(change, dtype=np.int32)[WINDOW - 1 :]
    return (int(GAIN.sum()) - total) // (int(GAIN.sum()) // (ENTROPIES - 1) + 1)


def votes(data: np.ndarray, room: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For how many neighbourhoods each window is the rarest, the leftmost among equals.

    ``room`` says where a neighbourhood may start.
    """
    out = np.zeros(len(data), np.int32)
    for at in range(0, len(data) - NEED + 1, CHUNK - NEED + 1):  # parts overlap, so that every neighbourhood lies whole in one
        part = data[at : at + CHUNK]
        order = ranks[entropies(part)] * np.int32(CHUNK) + np.arange(len(part) - WINDOW + 1, dtype=np.int32)
        span = 1
        while span < NEIGHBOURHOOD:  # least of 2, 4, 8, ... windows from each on
            order = np.minimum(order[:-span], order[span:])
            span *= 2
        found = np.bincount(order[room[at : at + len(order)]] % CHUNK)
        out[at : at + len(found)] += found.astype(np.int32)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def features(windows: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row of window bytes."""
    key = np.full(len(windows), 1, np.uint64)
    for column in np.ascontiguousarray(windows).view("<u8").T:
        key = mixed(key ^ column)
    return key


def filters(key: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters that holds a text's features, one filter per row."""
    key = key[np.sort(np.unique(key, return_index=True)[1])]  # a repeated feature counts once
    out = np.zeros((-(-len(key) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(key)) // FILTER_FEATURES
    for i in range(HASHES):
        out[row, (key >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(out, axis=1)


def digests(bodies: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's Bloom filters; none for an empty text.  A text below the shortest window is one feature."""
    raw = [t.encode("utf-8", "surrogatepass") for t in bodies]
    data = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([len(r) for r in raw])
    room = np.zeros(len(data), bool)
    for end, r in zip(ends.tolist(), raw):
        room[end - len(r) : max(end - len(r), end - NEED + 1)] = True
    found = votes(data, room, ranks)
    for end, r in zip(ends.tolist(), raw):  # a short or repetitive text may have no window with enough votes, then its best one counts
        if len(r) >= NEED and (own := found[end - len(r) : end]).max() < POPULARITY:
            own[own.argmax()] = POPULARITY
    chosen = np.flatnonzero(found >= POPULARITY)
    keys = features(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]) if len(chosen) else np.array([], np.uint64)
    stops = np.searchsorted(chosen, ends).tolist()
    return [
        filters(np.concatenate([short_features(r), keys[start:stop]]) if len(r) < SHORT_TEXT else keys[start:stop])
        for start, stop, r in zip([0, *stops], stops, raw)
    ]


def short_features(raw: bytes) -> np.ndarray:
    """Keys of all short windows of a text, in order."""
    if len(raw) < SHORT_WINDOW:
        return np.array([xxhash.xxh64_intdigest(raw)][: len(raw)], np.uint64)
    return features(np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), SHORT_WINDOW))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, 0 to 1: the mean best match of the shorter one's filters, by their set bits."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    x, y = np.unpackbits(a, axis=1).astype(np.float32), np.unpackbits(b, axis=1).astype(np.float32)
    own, other = x.sum(axis=1), y.sum(axis=1)
    most = np.minimum(own[:, None], other[None, :])
    chance = own[:, None] * other[None, :] / FILTER_BITS
    floor = chance + CHANCE * (most - chance)
    match = np.clip((x @ y.T - floor) / np.maximum(most - floor, 1e-9), 0, 1).max(axis=1)
    return float(np.clip((match * own).sum() / own.sum(), 0, 1))


def rarity(docs: DataFrame) -> np.ndarray:
    """The rank of every entropy step by how few windows of the whole corpus have it, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPIES, np.int64)
        for part in slices(batches):
            raw = [t.encode("utf-8", "surrogatepass") for t in texts(part["text"])]
            data = np.frombuffer(b"".join(raw), np.uint8)
            inside = np.ones(len(data), bool)  # windows that lie in one text
            for end in np.cumsum([len(r) for r in raw]).tolist():
                inside[max(0, end - WINDOW + 1) : end] = False
            for at in range(0, len(data) - WINDOW + 1, CHUNK):
                steps = entropies(data[at : at + CHUNK + WINDOW - 1])
                total += np.bincount(steps[inside[at : at + len(steps)]], minlength=ENTROPIES)
        yield pa.RecordBatch.from_pydict({"step": np.arange(ENTROPIES), "n": total})

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n").alias("n"))
    found = np.zeros(ENTROPIES, np.int64)
    for step, n in counts.collect():
        found[step] = n
    ranks = np.empty(ENTROPIES, np.int32)
    ranks[np.argsort(found, kind="stable")] = np.arange(ENTROPIES)
    return ranks


def written(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def fingerprints(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``docs``: its filters in base64, empty for missing and empty texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = pa.array(map(written, digests(texts(part["text"]), ranks)), pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], made], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "doc_id long, fingerprint string")


def with_successors(docs: DataFrame) -> DataFrame:
    """``docs`` in groups of neighbours by descending doc_id, each group led on by the first row of the next.

    Columns: group, doc_id, text, borrowed (the row only serves as the successor
    of its group's last).  The last row of all is followed by the first.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    groups = max(1, round(rows.count() / GROUP_ROWS))
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / groups for i in range(1, groups)], 0.1 / groups))) if groups > 1 else []
    bounds = [int(b) for b in bounds]
    group = F.lit(0)
    if bounds:  # how many bounds lie above the row, by bisection
        table = F.array(*(F.lit(b) for b in bounds))
        group = F.size(F.filter(table, lambda b: b >= F.col("doc_id")))
    rows = rows.withColumn("group", group)
    heads = {r["group"]: r["first"] for r in rows.groupBy("group").agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(heads)
    leads = {heads[g]: order[i - 1] for i, g in enumerate(order)}  # a group's first row also ends the group before it
    there = F.create_map(*(F.lit(x) for pair in leads.items() for x in pair)) if leads else F.create_map().cast("map<long,int>")
    borrowed = (
        rows.filter(F.col("doc_id").isin(list(leads))).dropDuplicates(["doc_id"])
        .select("doc_id", "text", F.element_at(there, F.col("doc_id")).cast("int").alias("group"), F.lit(True).alias("borrowed"))
    )
    return rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)


def compare_with_edits(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Each document's digest against that of an edited text and that of the next document.

    The edited text has its last third replaced by the start of the next document
    in descending order of doc_id; the last document is followed by the first.
    """

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("borrowed", "ascending"), ("doc_id", "descending"), ("text", "ascending")])
        ids, bodies, out = table["doc_id"].to_pylist(), table["text"].to_pylist(), []
        for at in range(0, len(ids) - 1, 256):
            own = bodies[at : at + 257]  # the last one only serves as the successor
            edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(own, own[1:])]
            before, after = digests(own, ranks), digests(edited, ranks)
            for i, (text, changed) in enumerate(zip(own, edited)):
                out.append((
                    ids[at + i], len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                    written(before[i]), written(after[i]), likeness(before[i], after[i]), likeness(before[i], before[i + 1]),
                ))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds], names)

    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    found = with_successors(docs).groupBy("group").applyInArrow(
        work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of its edited text, and how alike they are."""
    docs = documents(spark, root)
    return compare_with_edits(docs, rarity(docs))
