"""Token ids in compressed bit-plane files.

Documents are encoded in ascending order of their ids and written as one long
row of token ids, one file per range of documents.  A file holds blocks of a
fixed number of ids.  Each block is transposed into planes, one per byte (or
bit) of the ids, and every plane is compressed on its own: planes of equal
significance hold like values, and those above the vocabulary's size vanish.  A
chunk index at the end of the file finds any block without reading the others.

    "PLN1" | planes of block 0 | planes of block 1 | ... | chunk index | documents | trailer | "PLN1"
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinegrid.llm.common import documents, slices, texts
from cinegrid.session import stored, work_folder

BLOCK_IDS = 65_536
END_ID = 2  # follows every document
CACHED_WORDS = 400_000  # encoded words in each of the two generations that a worker remembers
LEVEL = 3  # of zstandard
MAGIC = b"PLN1"
TRAILER = struct.Struct("<QQQB")  # where the chunk index and the documents start, where they end, bits per plane


def split_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The planes of a block of ids, the least significant first: 4 of bytes or 32 of bits."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 8:
        return [p.tobytes() for p in raw.T]
    return [np.packbits(p, bitorder="little").tobytes() for p in np.unpackbits(raw, axis=1, bitorder="little").T]


def join_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block from its planes."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count, bitorder="little"), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; documents are added in order and only one block is held in memory."""

    def __init__(self, out, bits: int = 8):
        self.out, self.bits, self.at = out, bits, len(MAGIC)
        self.zip = zstandard.ZstdCompressor(level=LEVEL)
        self.waiting, self.size = [], 0
        self.index, self.names, self.lengths = [], [], []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.names.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK_IDS:
            row = np.concatenate(self.waiting)
            whole = len(row) - len(row) % BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self.write_block(row[start : start + BLOCK_IDS])
            self.waiting, self.size = [row[whole:]], len(row) - whole

    def write_block(self, ids: np.ndarray) -> None:
        planes = [self.zip.compress(p) for p in split_planes(ids, self.bits)]
        self.index.append([self.at, len(ids), *map(len, planes)])
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def finish(self) -> None:
        if self.size:
            self.write_block(np.concatenate(self.waiting))
        known = np.array([n is not None for n in self.names], np.int64)
        names = np.array([n or 0 for n in self.names], np.int64)
        parts = [np.array(self.index, np.int64).tobytes(), np.stack([known, names, np.array(self.lengths, np.int64)]).tobytes()]
        parts = [self.zip.compress(p) for p in parts]
        ends = np.cumsum([self.at, *map(len, parts)]).tolist()
        self.out.write(b"".join([*parts, TRAILER.pack(*ends, self.bits), MAGIC]))


def read_file(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document of an open file, decoding one block at a time."""
    size, tail = source.size(), TRAILER.size + len(MAGIC)
    source.seek(size - tail)
    last = source.read(tail)
    if last[-len(MAGIC) :] != MAGIC:
        raise ValueError("the token file is incomplete")
    chunks, docs, end, bits = TRAILER.unpack(last[: TRAILER.size])
    source.seek(chunks)
    unzip = zstandard.ZstdDecompressor()
    both = source.read(end - chunks)
    index = np.frombuffer(unzip.decompress(both[: docs - chunks]), np.int64).reshape(-1, 2 + 32 // bits)
    known, names, lengths = np.frombuffer(unzip.decompress(both[docs - chunks :]), np.int64).reshape(3, -1)

    def blocks() -> Iterator[np.ndarray]:
        for at, count, *planes in index.tolist():
            source.seek(at)
            raw, ends = source.read(sum(planes)), np.cumsum([0, *planes]).tolist()
            yield join_planes([unzip.decompress(raw[a:b]) for a, b in zip(ends, ends[1:])], count)

    left, more = np.array([], np.uint32), blocks()
    for here, name, length in zip(known.tolist(), names.tolist(), lengths.tolist()):
        parts, have = [left], len(left)
        while have < length:
            parts.append(next(more))
            have += len(parts[-1])
        row = np.concatenate(parts) if len(parts) > 1 else left
        left = row[length:]
        yield (name if here else None), row[:length]


class Encoder:
    """Encodes texts word by word, remembering words.

    The tokenizer never forms a token over the start of a space that stands alone
    between two other characters, so the words between such spaces can be encoded
    apart.  Texts with other white space next to a space are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")  # texts that hold such a token are encoded whole
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}  # the generation before; its words return when they occur again
        # Ids of tokens that start with a space, which the vocabulary writes as this letter.
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def batch(self, rows: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)]

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of words that each follow a space, encoded as one text and cut where a token starts with the space."""
        out: list[bytes] = []
        for at in range(0, len(words), 200):
            ids = self.batch([" " + " ".join(words[at : at + 200])])[0]
            raw, starts = ids.tobytes(), (4 * np.flatnonzero(self.opens[ids])).tolist()
            out += [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]
        return out

    def encode(self, rows: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        known, older, split = self.known, self.older, [text.split(" ") for text in rows]
        missing = set().union(*split) - known.keys()
        again = missing & older.keys()
        known.update((w, older[w]) for w in again)
        new = list(missing - again)
        alone = [w for w in new if w and w == w.strip() and not self.special.search(w)]
        if len(alone) < len(new):
            known.update(dict.fromkeys(new))  # these do not stand between single spaces
        known.update(zip(alone, self.words(alone), strict=True))
        out: list[np.ndarray] = []
        for text, words, first in zip(rows, split, self.batch([words[0] for words in split])):
            rest = list(map(known.__getitem__, words[1:]))
            if len(rest) and (None in rest or not words[0] or words[0][-1].isspace() or self.special.search(words[0])):
                out += self.batch([text])
            else:
                out.append(np.concatenate([first, np.frombuffer(b"".join(rest), "<u4")]))
        return out


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a worker process, which so keeps its words."""
    return Encoder(tokenizer_json)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID, bits: int = 8) -> DataFrame:
    """Encode all of ``docs`` into files under ``folder``; returns the list of files.

    One row per file: part (the files' order), path, n_docs and n_tokens.  Rows
    without a doc_id come first, and a missing text is empty.  A repeated task
    writes a file of another name, and only files of finished tasks are listed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, writer, total, part = encoder(tokenizer_json), None, 0, TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        for rows in slices(batches):
            if writer is None and rows.num_rows:
                store, place = pa.fs.FileSystem.from_uri(path)
                store.create_dir(os.path.dirname(place), recursive=True)
                out = store.open_output_stream(place)
                writer = TokenFileWriter(out, bits)
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), own.encode(texts(rows["text"]))):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
                total += len(ids) + 1
        if writer is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(writer.names)], "n_tokens": [total]})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(work, "part long, path string, n_docs long, n_tokens long"), "token-file-list")


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document in the listed files.

    start counts the ids of all documents before it, ids are little-endian
    unsigned 32-bit numbers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                store, place = pa.fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as source:
                    held, size = [], 0
                    for doc_id, ids in read_file(source):
                        held.append((doc_id, start, ids.astype("<u4").tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size > 1 << 20:
                            yield as_batch(held)
                            held, size = [], 0
                    if held:
                        yield as_batch(held)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])

    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row per file
    listed = files.select("path", before.alias("first"))
    return listed.repartition(max(1, files.count())).mapInArrow(work, "doc_id long, start long, ids binary")


def token_ids_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode ``documents`` into token files and return what the files hold of each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (checksum of the ids as little-endian 32-bit numbers).
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(documents(spark, root), tokenizer, work_folder(spark, "token-files"))
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return read_tokens(files).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))
