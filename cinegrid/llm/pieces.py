"""Subword encoding with a SentencePiece merge model, varied by seeded merge dropout.

Encoding starts from single characters and keeps merging the neighbours that
form the best-scored piece, the leftmost first among equals.  With dropout, a
keyed hash of a candidate merge's place decides whether it is passed over.  The
key comes from the document, its copy and the word's place in it, so every
occurrence of a word is cut anew, yet a rerun with the same seed gives the same
ids.  All segmentations decode to the same text.

Pieces never reach over a space or line break, so a text is encoded word by
word.  Each task remembers the merges that make up a word when none is passed
over, and only merges those occurrences again in which one of them is: a
candidate that would not have been taken changes nothing by its absence.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, slices, texts

DROPOUT = 0.1
SEED = 17
CACHED_WORDS = 150_000  # encoded words that a task remembers
COPY_STEP = 0xD6E8FEB86659FD93  # how far apart the keys of a document's copies are
SHORT = 40  # characters up to which words are encoded many at once
SPACE = "▁"  # how pieces write a space
NEVER = np.int32(2**31 - 1)
NO_SYMBOL = -(2**30)
NO_PAIR = -(2**63)
SLOT_BITS = 20  # the hash table of merges has 2 to this power slots
WORDS = re.compile(r" *[^ \n]+| +|\n")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit keys (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Pieces:
    """The merge table of a model: which two symbols form which piece, and how early.

    Symbols are the model's ids; characters that only occur inside pieces get
    further numbers, and all other characters are spelled in bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.names) if model.is_byte(i)}
        usable = {p: i for i, p in enumerate(self.names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in usable):
            raise ValueError("the model has pieces that reach over a space or line break")
        self.symbols = dict(usable)
        for char in sorted({c for p in usable for c in p}):
            self.symbols.setdefault(char, len(self.names) + len(self.symbols))
        scores = {p: -model.get_score(i) for p, i in usable.items()}
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values())))}
        merges = sorted(
            (self.symbols[p[:cut]] << 32 | self.symbols[p[cut:]], i, order[scores[p]])
            for p, i in usable.items() for cut in range(1, len(p)) if p[:cut] in self.symbols and p[cut:] in self.symbols
        )
        pairs, made, ranks = zip(*merges)
        self.pairs, self.made, self.ranks = np.array(pairs, np.int64), np.array(made, np.int64), np.array(ranks, np.int32)
        self.slots = np.full(1 << SLOT_BITS, len(merges), np.int32)  # where each pair is in the table, by hash
        for i, at in enumerate(self.slot(self.pairs).tolist()):
            while self.slots[at] < len(merges):
                at = (at + 1) % len(self.slots)
            self.slots[at] = i
        self.pairs, self.made, self.ranks = np.append(self.pairs, NO_PAIR), np.append(self.made, 0), np.append(self.ranks, NEVER)
        self.of_point = np.full(0x110000, -1, np.int32)
        for char, symbol in self.symbols.items():
            if len(char) == 1 and char != SPACE:
                self.of_point[ord(char)] = symbol
        self.of_point[ord(" ")] = self.symbols[SPACE]
        self.raw = [name.replace(SPACE, " ").encode() for name in self.names]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.spelled = {s: tuple(self.bytes[b] for b in c.encode()) for c, s in self.symbols.items() if s >= size}

    @staticmethod
    def slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two symbols form and its rank, ``NEVER`` if they form none."""
        pairs = (left << 32 | right).ravel()
        slot = self.slot(pairs)
        at = self.slots[slot]
        open_ = np.flatnonzero((at < len(self.pairs) - 1) & (self.pairs[at] != pairs))
        while len(open_):  # another pair has the slot, so the next one is tried
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            at[open_] = found = self.slots[slot[open_]]
            open_ = open_[(found < len(self.pairs) - 1) & (self.pairs[found] != pairs[open_])]
        return self.made[at].reshape(left.shape), self.ranks[at].reshape(left.shape)

    def start(self, word: str) -> list[int]:
        """One symbol per character; -1 - code point for those that no piece has and for the space sign itself."""
        return [s if (s := int(self.of_point[ord(c)])) >= 0 else -1 - ord(c) for c in word]

    def ids(self, symbols: list[int]) -> list[int]:
        """Final symbols as ids; characters without a piece of their own become bytes."""
        out: list[int] = []
        for s in symbols:
            if 0 <= s < len(self.names):
                out.append(s)
            else:
                out += self.spelled[s] if s >= 0 else [self.bytes[b] for b in chr(-1 - s).encode("utf-8", "replace")]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ids were made from."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]  # the first space was put there by the encoder


@dataclass
class Ragged:
    """Lists of ids in one array: list i starts at ``starts[i]`` and has ``counts[i]`` of them."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen lists' ids, one list after another."""
        return self.ids[spread(self.starts[which], self.counts[which])]

    def lists(self) -> list[list[int]]:
        flat = self.ids.tolist()
        return [flat[a : a + n] for a, n in zip(self.starts.tolist(), self.counts.tolist())]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def places_of(left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of the places of the candidates that join [left, middle) and [middle, right) of a word."""
    place = (left.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ right.astype(np.uint64)
    return mixed(place + np.uint64(1))


def kept(keys: np.ndarray, places: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the candidates at hashed places take part, by the keys of their words."""
    return mixed(keys ^ places) >= np.uint64(int(dropout * (2**64 - 1)))


def merge_long(pieces: Pieces, word: str, key: int, dropout: float) -> list[int]:
    """Encode one word of any length with an agenda of candidate merges."""
    symbols, n = pieces.start(word), len(word)
    after, before, ends = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    keys = np.array([key], np.uint64)
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(left: np.ndarray) -> None:
        right = np.array([after[i] for i in left.tolist()], np.int64)
        there = right < n
        left, right = left[there], right[there]
        if not len(left):
            return
        stop = np.array([ends[i] for i in right.tolist()], np.int64)
        made, ranks = pieces.look_up(np.array([symbols[i] for i in left.tolist()], np.int64), np.array([symbols[i] for i in right.tolist()], np.int64))
        take = (ranks != NEVER) & kept(keys, places_of(left, right, stop), dropout)
        for item in zip(ranks[take].tolist(), left[take].tolist(), right[take].tolist(), stop[take].tolist(), made[take].tolist()):
            heapq.heappush(agenda, item)

    propose(np.arange(n))
    gone = bytearray(n + 1)
    while agenda:
        _, left, right, stop, made = heapq.heappop(agenda)
        if gone[left] or gone[right] or after[left] != right or ends[right] != stop:
            continue
        symbols[left], gone[right], ends[left], after[left] = made, 1, stop, after[right]
        if after[left] < n:
            before[after[left]] = left
        propose(np.array([i for i in (before[left], left) if i >= 0], np.int64))
    return pieces.ids([s for i, s in enumerate(symbols) if not gone[i]])


def merge_short(pieces: Pieces, words: list[str], keys: np.ndarray, dropout: float, seen: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Encode many words of about equal length together, one merge in each per step.

    Every word is a row.  A merge puts the new symbol in the left one's column and
    unlinks the right one, so a column is also the place in the word.  Returns the
    ids of all words in a row and how many each has.  ``seen`` gets the merges
    made, as arrays of word numbers and hashed places.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max()) + 1  # the last column stands for the word's end
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    alive = np.arange(width) < sizes[:, None]
    symbols = np.full((len(words), width), NO_SYMBOL, np.int64)
    symbols[alive] = np.where(pieces.of_point[points] < 0, -1 - points.astype(np.int64), pieces.of_point[points])
    places = np.broadcast_to(np.arange(width), symbols.shape)
    after, before = np.minimum(places + 1, sizes[:, None]).ravel(), (places - 1).ravel()
    keys = keys.astype(np.uint64)

    def candidates(first, second, line, left, middle, right):
        made, ranks = pieces.look_up(first, second)
        if dropout:
            there = np.nonzero(ranks != NEVER)
            line, left, middle, right = (np.broadcast_to(x, ranks.shape)[there] for x in (line, left, middle, right))
            ranks[there] = np.where(kept(keys[line], places_of(left, middle, right), dropout), ranks[there], NEVER)
        return made, ranks

    made, ranks = np.zeros_like(symbols), np.full(symbols.shape, NEVER, np.int32)
    ends = np.minimum(places[:, :-1] + 2, sizes[:, None])
    made[:, :-1], ranks[:, :-1] = candidates(symbols[:, :-1], symbols[:, 1:], np.arange(len(words))[:, None], places[:, :-1], places[:, 1:], ends)
    symbols, made, alive, rows = symbols.ravel(), made.ravel(), alive.ravel(), np.arange(len(words))
    while len(rows):
        best = ranks.argmin(axis=1)
        busy = ranks[np.arange(len(rows)), best] != NEVER
        if not busy.all():
            rows, ranks, best = rows[busy], ranks[busy], best[busy]
        line, base = np.arange(len(rows)), rows * width
        left = base + best
        gone = after[left]
        right = after[base + gone]
        if seen is not None:
            seen.append((rows, places_of(best, gone, right)))
        symbols[left], after[left], alive[base + gone], before[base + right] = made[left], right, False, best
        ranks[line, gone] = NEVER
        previous = before[left]
        none = previous < 0
        previous[none] = width - 1
        first = np.where(none, NO_SYMBOL, symbols[base + previous])
        for at, a, b, middle, end in (
            (previous, first, symbols[left], best, right),
            (best, symbols[left], symbols[base + right], right, after[base + right]),
        ):
            made[base + at], ranks[line, at] = candidates(a, b, rows, at, middle, end)
    lengths = alive.reshape(-1, width).sum(axis=1)
    final = symbols[alive]
    odd = np.flatnonzero((final < 0) | (final >= len(pieces.names)))
    if not len(odd):
        return final, lengths
    spelled = [pieces.ids([s]) for s in final[odd].tolist()]
    sizes = np.ones(len(final), np.int64)
    sizes[odd] = list(map(len, spelled))
    lengths += np.bincount(np.searchsorted(np.cumsum(lengths), odd, side="right"), sizes[odd] - 1, len(words)).astype(np.int64)
    starts, final = np.cumsum(sizes) - sizes, np.repeat(final, sizes)
    final[spread(starts[odd], sizes[odd])] = list(chain.from_iterable(spelled))
    return final, lengths


def encode_words(pieces: Pieces, words: list[str], keys: np.ndarray, dropout: float, seen: list | None = None) -> Ragged:
    """Ids of words; the keys only matter with dropout.  ``seen`` gets the merges of words up to ``SHORT``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    short = order[: np.searchsorted(sizes[order], SHORT, side="right")]
    ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(short), 4096):
        part, own = short[at : at + 4096], None if seen is None else []
        found, lengths = merge_short(pieces, [words[i] for i in part.tolist()], keys[part], dropout, own)
        ids.append(found)
        counts.append(lengths)
        if own:
            seen += [(part[line], places) for line, places in own]
    for i in order[len(short) :].tolist():
        ids.append(np.array(merge_long(pieces, words[i], int(keys[i]), dropout), np.int64))
        counts.append(np.array([len(ids[-1])]))
    lengths, starts = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    lengths[order] = found = np.concatenate(counts)
    starts[order] = np.cumsum(found) - found
    return Ragged(np.concatenate(ids), starts, lengths)


class Known:
    """Words as they are cut without dropout, and the hashed places of the merges made on the way."""

    def __init__(self):
        self.numbers: dict[str, int] = {}
        none = np.zeros(0, np.int64)
        self.words, self.merges = Ragged(none, none, none), Ragged(none.astype(np.uint64), none, none)

    def learn(self, pieces: Pieces, words: list[str]) -> None:
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.words = joined(self.words, encode_words(pieces, words, np.zeros(len(words), np.uint64), 0.0, seen))
        line, places = map(np.concatenate, zip(*seen)) if seen else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        counts = np.bincount(line, minlength=len(words))
        self.merges = joined(self.merges, Ragged(places[np.argsort(line, kind="stable")], np.cumsum(counts) - counts, counts))

    def passed_over(self, numbers: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """Which occurrences of words have a merge that is passed over."""
        which = np.repeat(np.arange(len(numbers)), self.merges.counts[numbers])
        out = np.zeros(len(numbers), bool)
        out[which[~kept(keys[which], self.merges.take(numbers), dropout)]] = True
        return out


def joined(first: Ragged, second: Ragged) -> Ragged:
    """The lists of both, those of the second after the first's."""
    starts = np.concatenate([first.starts, second.starts + len(first.ids)])
    return Ragged(np.concatenate([first.ids, second.ids]), starts, np.concatenate([first.counts, second.counts]))


def encode_texts(pieces: Pieces, rows: list[tuple[int, str]], seed: int, dropout: float, known: Known) -> Ragged:
    """Ids of each (document key, text); the key, the seed and a word's place in the text choose the merges passed over."""
    found = [WORDS.findall(" " + text) if text else [] for _, text in rows]
    words = list(chain.from_iterable(found))
    if len(known.numbers) > CACHED_WORDS:
        known.__init__()
    if new := list({w for w in words if w not in known.numbers}):
        known.learn(pieces, new)
    numbers = np.fromiter(map(known.numbers.__getitem__, words), np.int64, len(words))
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(counts)
    source = known.words
    if dropout:
        texts_keys = mixed(np.array([key % 2**64 for key, _ in rows], np.uint64) ^ mixed(np.array([seed], np.uint64)))
        place = np.arange(len(words)) - np.repeat(ends - counts, counts) + 1
        keys = mixed(np.repeat(texts_keys, counts) + place.astype(np.uint64))
        long = np.fromiter(map(len, known.numbers), np.int64, len(known.numbers))[numbers] > SHORT
        again = np.flatnonzero(long | known.passed_over(numbers, keys, dropout))
        source = joined(source, encode_words(pieces, [words[i] for i in again.tolist()], keys[again], dropout))
        numbers[again] = len(known.numbers) + np.arange(len(again))
    stops = np.append(0, np.cumsum(source.counts[numbers]))[np.append(0, ends)]
    return Ragged(source.take(numbers), stops[:-1], np.diff(stops))


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(
    docs: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = SEED, decode: bool = False, copy: str | None = None
) -> DataFrame:
    """``doc_id, token_ids`` of every row of ``docs``; with ``decode`` also ``decoded``, the text made of the ids.

    Whole texts are encoded.  A missing text gives no ids, like an empty one,
    and an empty text is a single space piece in the model's own terms, which is
    left out here.  ``copy`` names a column that numbers the copies of a document,
    so that each is cut in its own way; rows equal in it too get equal ids.
    """
    pieces = Pieces(model_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        for part in slices(batches, 256):
            keys = ((i or 0) + (n or 0) * COPY_STEP for i, n in zip(part["doc_id"].to_pylist(), part["copy"].to_pylist()))
            rows = list(zip(keys, texts(part["text"])))
            found = encode_texts(pieces, rows, seed, dropout, known)
            ids = pa.ListArray.from_arrays(np.append(found.starts, len(found.ids)).astype(np.int32), found.ids.astype(np.int32))
            columns = [part["doc_id"], ids]
            if decode:
                columns.append(pa.array([pieces.decode(i) for i in found.lists()], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"][: len(columns)])

    number = (F.col(copy) if copy else F.lit(0)).cast("long").alias("copy")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), number).mapInArrow(
        work, "doc_id long, token_ids array<int>" + ", decoded string" * decode
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every text of ``documents`` as piece ids with merge dropout: doc_id, n_tokens, token_ids, and the decoded text's digest.

    decoded_sha256 equals the digest of the stored text, because decoding loses nothing.
    """
    found = encode(documents(spark, root), model_path(), decode=True)
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
