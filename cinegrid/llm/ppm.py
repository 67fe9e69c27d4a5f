"""Scoring texts with a language model by partial matching.

The model predicts every byte of a text from the bytes before it.  It looks up
the longest context that the training texts have; if the byte never followed
there, it escapes to the next shorter context, where the bytes already ruled out
no longer take part.  The chance of an escape is estimated by how many different
bytes a context has had.  The sum of the logarithms is the text's code length.

Training texts are the whole corpus but for a held-out share, and neither counts
nor probabilities ever meet in one place.  Texts are packed into blocks of
limited size, and each block lists its distinct byte sequences and words once,
dealt into buckets by hash.  A bucket sums its entries over all blocks.  Related
contexts are then brought together to turn counts into probabilities, which
return through the buckets to the blocks that asked for them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, held_out, slices, texts
from cinegrid.session import stored

ORDER = 5  # longest context in bytes
SYMBOLS = 257  # bytes and the end of a text, which also fills the context at its start
BITS = 9
END = 256
BLOCK_BYTES = 20 << 20  # text of a block
PART_BYTES = 1 << 20  # text that is worked on at once
BUCKET_BYTES = 32 << 20  # text of the corpus for each bucket
FOLD = 7  # the documents of one remainder in seven, chosen by id, are never trained on
END_WORD = b""  # stands for the end of a text among the words


def sequences(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of some texts, one number for its context and itself; and how many each text has.

    The nearest symbol of the context has the highest place and the symbol itself
    the lowest, so sequences that share a shorter context are neighbours in order.
    """
    lengths = np.array([len(r) + 1 for r in raw], np.int64)
    pad = b"\0" * ORDER  # the context at the start of a text
    row = np.frombuffer(b"".join(pad + r + b"\0" for r in raw), np.uint8).astype(np.int64)
    ends = np.cumsum(lengths + ORDER)
    row[ends - 1] = END
    inside = np.ones(len(row), bool)
    for i in range(ORDER):
        row[ends - lengths - 1 - i] = END
        inside[ends - lengths - 1 - i] = False
    out = row[ORDER:].copy()
    for back in range(1, ORDER + 1):
        out |= row[ORDER - back : len(row) - back] << (BITS * (ORDER + 1 - back))
    return out[inside[ORDER:]], lengths


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each sequence's last symbol after its context.

    ``grams`` are distinct and hold all sequences of the corpus that share their
    last two context symbols; those only seen outside training count zero.
    ``pairs[a, b]`` is how often b followed a in training.
    """
    symbol, last = grams & ((1 << BITS) - 1), grams >> (BITS * ORDER)
    levels = []  # of each order, per sequence: count of the symbol, of the context, its kinds of symbols; what rules out
    for order in range(ORDER, 1, -1):
        keys, first, place = np.unique(grams >> (BITS * (ORDER + 1 - order)) << BITS | symbol, return_index=True, return_inverse=True)
        seen, group = np.bincount(place, counts, len(keys)), np.unique(keys >> BITS, return_inverse=True)[1]
        own = group[place]

        def ruled_out(shorter: np.ndarray, first=first, seen=seen, group=group, own=own) -> np.ndarray:
            return np.bincount(group, shorter[first] * (seen > 0))[own]

        levels.append((seen[place], np.bincount(group, seen)[own], np.bincount(group, seen > 0)[own], ruled_out))
    alone, there = pairs.sum(axis=0), pairs > 0
    levels.append((pairs[last, symbol], pairs.sum(axis=1)[last], there.sum(axis=1)[last], lambda shorter: (there @ alone)[last]))
    levels.append((alone[symbol], alone.sum(), (alone > 0).sum(), None))

    score, unsolved = np.zeros(len(grams)), np.ones(len(grams), bool)
    gone = gone_kinds = 0  # what the longer context had takes no part in the shorter one
    for order, (n, total, kinds, ruled_out) in enumerate(levels):
        left_kinds = np.broadcast_to(kinds - gone_kinds, score.shape)
        whole = np.broadcast_to(total - gone, score.shape) + left_kinds
        hit, miss = unsolved & (n > 0), unsolved & (n == 0) & (left_kinds > 0)
        score[hit] += np.log10(n[hit] / whole[hit])
        score[miss] += np.log10(left_kinds[miss] / whole[miss])
        unsolved &= ~hit
        if ruled_out:
            gone, gone_kinds = ruled_out(levels[order + 1][0]), kinds
    return score - unsolved * math.log10(max(1, SYMBOLS - int((alone > 0).sum())))


def word_keys(words: list[bytes]) -> np.ndarray:
    """Keys of words: negative, so that they never meet those of byte sequences."""
    return -(np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64) >> np.uint64(1)).astype(np.int64) - 1


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    spread = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread ^ (spread >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64) % buckets


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, order = np.concatenate(keys), None
    order = np.argsort(row, kind="stable")
    row = row[order]
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    return row[first], np.add.reduceat(np.concatenate(counts)[order], first)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes; a sorted row of them takes least."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)) if numbers.dtype == np.int64 else numbers
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(steps).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    row = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(row) if kind is np.int64 else row


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places of its keys in order) for every bucket that has any."""
    own = bucket_of(keys, buckets)
    order = np.argsort(own, kind="stable")
    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
    for places in np.split(order, starts[1:]):
        if len(places):
            yield int(own[places[0]]), places


def parts(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in parts of limited text, with the texts' bytes."""
    sizes = np.cumsum([len(t.as_py() or "") for t in rows["text"]])
    cuts = np.searchsorted(sizes, np.arange(PART_BYTES, sizes[-1] if len(sizes) else 0, PART_BYTES)).tolist()
    for start, stop in zip([0, *cuts], [*cuts, rows.num_rows]):
        if stop > start:
            part = rows.slice(start, stop - start)
            yield part, [t.encode("utf-8", "surrogatepass") for t in texts(part["text"])]


def list_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` (doc_id, text, held_out) as blocks: their rows packed in ``data``, and their keys by bucket.

    Rows with the bucket -1 hold the documents.  In all others, ``data`` has the
    block's distinct keys of the bucket and ``counts`` how often each occurs in
    its training texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number, task = [], 0, 0, TaskContext.get().partitionId()
        for rows in slices(batches, 128):
            held.append(rows)
            size += rows["text"].nbytes
            if size >= BLOCK_BYTES:
                yield from block(pa.Table.from_batches(held), task << 32 | number)
                held, size, number = [], 0, number + 1
        if held:
            yield from block(pa.Table.from_batches(held), task << 32 | number)

    def block(rows: pa.Table, name: int) -> Iterator[pa.RecordBatch]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(rows, max_chunksize=4096)
        yield pa.RecordBatch.from_pydict({"block": [name], "bucket": [-1], "data": [sink.getvalue().to_pybytes()], "counts": [None]}, schema)
        keys, counts, words = [], [], {}
        for part, raw in parts(rows):
            trained = ~part["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            grams, lengths = sequences(raw)
            seen = trained.repeat(lengths)
            for which in (True, False):
                found, times = np.unique(grams[seen == which], return_counts=True)
                keys.append(found)
                counts.append(times * which)
            if len(keys) > 8:  # sum up early, or the parts' lists outgrow the text
                keys, counts = ([x] for x in add_up(keys, counts))
            for text, use in zip(raw, trained.tolist()):
                for word in text.lower().split():
                    words[word] = words.get(word, 0) + use
                words[END_WORD] = words.get(END_WORD, 0) + use
        keys.append(word_keys(list(words)))
        counts.append(np.fromiter(words.values(), np.int64, len(words)))
        keys, counts = add_up(keys, counts)
        found = [(name, b, packed(keys[at]), packed(counts[at].view(np.uint64))) for b, at in by_bucket(keys, buckets)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*found), schema)], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("data", pa.binary()), ("counts", pa.binary())])
    return docs.mapInArrow(work, "block long, bucket long, data binary, counts binary")


def sum_buckets(entries: DataFrame, groups: int) -> DataFrame:
    """Distinct keys of the corpus with their training counts, in groups of related contexts; words in group -1."""

    def work(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        keys, counts = add_up([unpacked(d.as_py()) for d in table["data"]], [unpacked(c.as_py(), np.uint64).astype(np.int64) for c in table["counts"]])
        context = np.where(keys < 0, 0, keys >> (BITS * (ORDER - 1)))  # the last two symbols of the context
        group = np.where(keys < 0, -1, bucket_of(context, groups))
        rows = []
        for own in np.unique(group).tolist():
            at = group == own
            rows.append((bucket, own, packed(keys[at]), packed(counts[at].view(np.uint64)), int((counts[at] > 0).sum()), int(counts[at].sum())))
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), kinds)})

    names = ("bucket", "group", "data", "counts", "kinds", "total")
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return entries.groupBy("bucket").applyInArrow(work, "bucket long, group long, data binary, counts binary, kinds long, total long")


def symbol_pairs(sums: DataFrame) -> np.ndarray:
    """How often each symbol followed each other in training: at most SYMBOLS x SYMBOLS numbers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in batches:
            for data, counts in zip(batch["data"].to_pylist(), batch["counts"].to_pylist()):
                keys = unpacked(data)
                pair = (keys >> (BITS * ORDER)) * SYMBOLS + (keys & ((1 << BITS) - 1))
                np.add.at(total, pair, unpacked(counts, np.uint64).astype(np.int64))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": found, "n": total[found]})

    rows = sums.filter("group >= 0").select("data", "counts").mapInArrow(work, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    out = np.zeros(SYMBOLS * SYMBOLS)
    for pair, n in rows.collect():
        out[pair] = n
    return out.reshape(SYMBOLS, SYMBOLS)


def values(sums: DataFrame, pairs: np.ndarray, buckets: int) -> DataFrame:
    """``bucket, data, value``: the log probability of every byte sequence, the training count of every word."""

    def work(table: pa.Table) -> pa.Table:
        keys, counts = add_up([unpacked(d.as_py()) for d in table["data"]], [unpacked(c.as_py(), np.uint64).astype(np.int64) for c in table["counts"]])
        found = log_probabilities(keys, counts, pairs)
        rows = [(b, packed(keys[at]), packed(found[at])) for b, at in by_bucket(keys, buckets)]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(("bucket", "data", "value"), zip(*rows), (pa.int64(), pa.binary(), pa.binary()))})

    def as_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [packed(unpacked(c, np.uint64).astype(np.float64)) for c in batch["counts"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["bucket"], batch["data"], pa.array(made, pa.binary())], ["bucket", "data", "value"])

    kind = "bucket long, data binary, value binary"
    words = sums.filter("group = -1").select("bucket", "data", "counts").mapInArrow(as_values, kind)
    return sums.filter("group >= 0").groupBy("group").applyInArrow(work, kind).union(words)


def answer(entries: DataFrame, found: DataFrame) -> DataFrame:
    """``block, data, value``: what each block asked for."""

    def work(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked(d.as_py()) for d in known["data"]])
        value = np.concatenate([unpacked(v.as_py(), np.float64) for v in known["value"]])
        order = np.argsort(keys, kind="stable")
        keys, value = keys[order], value[order]
        made = [packed(value[np.searchsorted(keys, unpacked(d.as_py()))]) for d in asked["data"]]
        return pa.table({"block": asked["block"], "data": asked["data"], "value": pa.array(made, pa.binary())})

    return entries.select("block", "bucket", "data").groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(
        work, "block long, data binary, value binary"
    )


def score_blocks(blocks: DataFrame, answers: DataFrame, train_tokens: int, vocabulary: int) -> DataFrame:
    """The scores of every document, from its block's rows and answers."""

    def work(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked(d.as_py()) for d in answers["data"]])
        value = np.concatenate([unpacked(v.as_py(), np.float64) for v in answers["value"]])
        order = np.argsort(keys, kind="stable")
        keys, value = keys[order], value[order]
        floor, made = math.log10(train_tokens + vocabulary + 1), []
        for packed_rows in block["data"]:
            for part, raw in parts(pa.ipc.open_stream(packed_rows.as_py()).read_all()):
                grams, lengths = sequences(raw)
                distinct, place = np.unique(grams, return_inverse=True)
                score = np.add.reduceat(value[np.searchsorted(keys, distinct)][place], np.cumsum(lengths) - lengths)
                tokens = [[*r.lower().split(), END_WORD] for r in raw]
                words = list({w for row in tokens for w in row})
                counts = dict(zip(words, value[np.searchsorted(keys, word_keys(words))].tolist()))
                n_tokens = np.array([len(row) for row in tokens])
                had = np.fromiter((counts[w] for row in tokens for w in row), np.float64, int(n_tokens.sum()))
                starts = np.cumsum(n_tokens) - n_tokens
                made.append(pa.table({
                    "doc_id": part["doc_id"], "held_out": part["held_out"], "n_tokens": n_tokens,
                    "n_known": np.add.reduceat((had > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(np.log10(had + 1), starts) - n_tokens * floor, "score": score,
                }))
        return pa.concat_tables(made)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        work, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Code lengths of every row of ``docs`` under a model of the rows that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that
    training texts have), train_tokens (of all training texts), base_score (log10
    probability under word counts plus one) and score (log10 probability under
    the partial-matching model).  Missing texts are empty; an empty text is only
    an end.  Repeated rows are scored, and trained on, as often as they come.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), held_out(FOLD).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(24, size // BUCKET_BYTES)
    listed = stored(list_blocks(rows, buckets), "language-model-blocks")
    entries = listed.filter("bucket >= 0")
    sums = stored(sum_buckets(entries, buckets), "language-model-counts")
    vocabulary, train_tokens = sums.filter("group = -1").agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    answers = answer(entries, values(sums, symbol_pairs(sums), buckets))
    scores = score_blocks(listed.filter("bucket = -1").select("block", "data"), answers, train_tokens, vocabulary)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document of ``documents``."""
    return score_documents(documents(spark, root))
