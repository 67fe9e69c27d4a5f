"""Quality rules for documents: plain counts, and how predictable a text is for its language.

A language model of characters says how surprising a text is on average: its
perplexity.  Noise is far more surprising than the language's other texts, and
endless repetition far less, so each language has a lower and an upper bound.

The model is an interpolated n-gram model with modified Kneser-Ney discounts for
each language, counted over the whole corpus.  It is kept as arrays of n-gram
hashes in order beside their log probabilities.  Such an array is limited in size;
a larger model is cut into several, each of which scores the documents of its
languages for its own n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, slices
from cinegrid.session import stored

ORDER = 5  # characters of an n-gram
START, STOP = "\x02", "\x03"  # around every text; the first fills the context at its start
PART_BYTES = 1 << 20  # text that is worked on at once
HELD_GRAMS = 1 << 21  # n-grams that a task gathers before it passes them on
ARRAY_GRAMS = 8_000_000  # n-grams of the model that a task holds at once
STEP = 0.002  # perplexities are ranked in steps of this size (of the logarithm)
WIDTH = 4.0  # spreads between a language's middle perplexity and its bounds
SHORT = 1000  # characters that add as much to the spread (squared) as the language has
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows
WINDOW = 5  # words
SYMBOLS = b"#*$%&|<>"
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

CHARACTERS = 0x110000  # all that a text can have
MIX = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: list[str], languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the n-gram that ends at every character of some texts and at their ends.

    Also returns where each begins in ``codes`` (the texts' characters in a row),
    ``codes``, and how many each text has.  Letters are lower-cased and digits are all taken for 0.  The
    language is part of the hash, so that languages share no n-grams.
    """
    marked = [START * (ORDER - 1) + t.lower() + STOP for t in texts]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 48) & (codes <= 57)] = 48
    codes[codes == 0] = 1
    lengths = np.array([len(m) for m in marked], np.int64)
    first = np.ones(len(codes), bool)
    first[np.cumsum(lengths)[:, None] - np.arange(1, ORDER)] = False  # n-grams would reach into the next text
    names, which = np.unique(languages, return_inverse=True)
    key, wide = pd.util.hash_array(names.astype(object))[which].repeat(lengths)[: len(codes) - ORDER + 1], codes.astype(np.uint64)
    for place in range(ORDER):
        key = key * MIX + wide[place : len(key) + place]
    key ^= key >> np.uint64(29)
    begins = np.flatnonzero(first)
    return (key * MIX)[begins].view(np.int64), begins, codes, lengths - (ORDER - 1)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of limited text; a longer text is a part of its own."""
    for rows in slices(batches, 1024):
        sizes = np.cumsum(pc.binary_length(rows["text"]).to_numpy())
        cuts = np.unique(np.searchsorted(sizes, np.arange(PART_BYTES, sizes[-1], PART_BYTES))).tolist()
        for start, stop in zip([0, *cuts], [*cuts, rows.num_rows]):
            if stop > start:
                yield rows.slice(start, stop - start)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang, gram, key, n``: how often each n-gram occurs in ``docs`` (lang, text)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {}
        size = 0
        for part in parts(batches):
            languages = np.array(part["lang"].to_pylist(), object)
            texts = np.array(part["text"].to_pylist(), object)
            for lang in set(languages.tolist()):
                own = texts[languages == lang].tolist()
                found, begins, codes, _ = grams(own, [lang] * len(own))
                place, keys = pd.factorize(found)
                first = begins[np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1))]
                held.setdefault(lang, []).append((keys, codes[first[:, None] + np.arange(ORDER)], np.bincount(place)))
                size += len(keys)
            if size >= HELD_GRAMS:
                held = {lang: [summed(found)] for lang, found in held.items()}
                size = sum(len(found[0][0]) for found in held.values())
                if size >= HELD_GRAMS // 2:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows({lang: [summed(found)] for lang, found in held.items()})

    def summed(found: list[tuple]) -> tuple:
        keys, windows, n = (np.concatenate(c) for c in zip(*found))
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return keys, windows[first], np.bincount(place, n).astype(np.int64)

    def rows(held: dict[str, list[tuple]]) -> Iterator[pa.RecordBatch]:
        for lang, [(keys, windows, n)] in held.items():
            for at in range(0, len(keys), 1 << 16):
                cut = slice(at, at + (1 << 16))
                text = np.ascontiguousarray(windows[cut]).view(f"<U{ORDER}").ravel()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text)), pa.array(text.tolist(), pa.string()), pa.array(keys[cut]), pa.array(n[cut])], ["lang", "gram", "key", "n"])

    found = docs.select("lang", "text").mapInArrow(work, "lang string, gram string, key long, n long")
    return found.groupBy("lang", "gram").agg(F.max("key").alias("key"), F.sum("n").alias("n"))


def language_model(counts: DataFrame) -> DataFrame:
    """``lang, key, value``: log10 of the chance of every n-gram's last character after the others.

    Shorter n-grams count the different characters found before them instead of
    their occurrences, except at the start of a text, which nothing precedes.
    What is taken off the counts of a context is the chance of the next shorter one.
    """
    every = F.explode(F.sequence(F.lit(1), F.lit(ORDER))).alias("length")
    tail = "right(gram, length)"
    table = counts.select("lang", "gram", "n", every).groupBy("lang", "length", F.expr(tail).alias("gram")).agg(F.sum("n").alias("n"))
    table = stored(table, "ngram-counts")
    before = table.filter("length > 1").select("lang", (F.col("length") - 1).alias("length"), "gram").withColumn("gram", F.expr(tail))
    before = before.groupBy("lang", "length", "gram").agg(F.count(F.lit(1)).alias("kinds"))
    times = F.when((F.col("length") == ORDER) | F.col("gram").startswith(START), F.col("n")).otherwise(F.col("kinds"))
    table = table.join(before, ["lang", "length", "gram"], "left").select("lang", "length", "gram", times.alias("n"))

    # What is taken off n-grams counted once, twice and more often: one row per language and length.
    seen = table.groupBy("lang", "length").agg(F.array(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).alias("s"))
    share = F.try_divide(F.col("s")[0], F.col("s")[0] + 2 * F.col("s")[1])
    off = [i - (i + 1) * share * F.try_divide(F.col("s")[i], F.col("s")[i - 1]) for i in (1, 2, 3)]
    bounded = [F.coalesce(F.when(o.between(0.05, i - 0.05), o), F.lit(i / 2)) for i, o in enumerate(off, 1)]
    less = F.array(*bounded)[F.least(F.col("n"), F.lit(3)).cast("int") - 1]

    context = Window.partitionBy("lang", "length", F.expr("left(gram, length - 1)"))  # as many rows as characters at most
    whole = F.sum("n").over(context)
    chances = table.join(F.broadcast(seen), ["lang", "length"]).withColumn("less", less).select(
        "lang", "length", "gram", ((F.col("n") - F.col("less")) / whole).alias("own"), (F.sum("less").over(context) / whole).alias("passed")
    )
    asked = counts.select("lang", "key", "gram", every).withColumn("gram", F.expr(tail))
    steps = asked.join(chances, ["lang", "length", "gram"]).groupBy("lang", "key").agg(F.array_sort(F.collect_list(F.struct("length", "own", "passed"))).alias("steps"))
    chance = F.aggregate("steps", F.lit(1 / CHARACTERS), lambda shorter, s: s["own"] + s["passed"] * shorter)
    return steps.select("lang", "key", F.log10(chance).cast("float").alias("value"))


def model_arrays(model: DataFrame) -> Iterator[tuple[Column, np.ndarray, np.ndarray]]:
    """The model in arrays of limited size: which languages' documents need each, its hashes in order, their values."""
    chosen, size, cuts = [], 0, []
    for lang, n in model.groupBy("lang").count().orderBy("lang").toLocalIterator():
        if chosen and size + n > ARRAY_GRAMS:
            cuts.append((chosen, 1))
            chosen, size = [], 0
        if n > ARRAY_GRAMS:
            cuts.append(([lang], -(-n // (ARRAY_GRAMS // 2))))
        else:
            chosen, size = [*chosen, lang], size + n
    cuts += [(chosen, 1)] if chosen else []
    for langs, pieces in cuts:
        own = F.col("lang").isin(*langs)
        for piece in range(pieces):
            rows = model.filter(own & (F.pmod("key", F.lit(pieces)) == piece)).select("key", "value").toArrow()
            keys, values = rows["key"].to_numpy(), rows["value"].to_numpy()
            order = np.argsort(keys)
            yield own, keys[order], values[order]


def dense(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct pairs of two rows of such numbers."""
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def plain_counts(raw: list[bytes]) -> dict[str, np.ndarray]:
    """The rules' counts for some texts."""
    words = [r.split() for r in raw]
    n_words = np.array([len(w) for w in words], np.int64)
    text = np.arange(len(raw)).repeat(n_words)
    ids = dense(pd.factorize(np.array([w for own in words for w in own], object))[0], text)
    repeated = np.zeros(len(ids) + 1, np.int64)
    if len(ids) >= WINDOW:
        two = dense(ids[:-1], ids[1:])
        five = dense(dense(two[:-2], two[2:])[:-1], ids[4:])
        whole = text[4:] == text[:-4]
        again = np.flatnonzero(whole & (np.bincount(five[whole], minlength=five.max() + 1)[five] > 1))
        repeated[again] += 1
        np.subtract.at(repeated, again + WINDOW, 1)
    lines = [[line for line in r.split(b"\n") if line.strip()] for r in raw]
    joined, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])
    in_words = np.bincount(np.arange(len(raw)).repeat(sizes), ~SPACE[joined] & (joined & 0xC0 != 0x80), len(raw))
    return {
        "n_words": n_words,
        "word_chars": in_words.astype(np.int64),
        "n_symbols": np.array([len(r) - len(r.translate(None, SYMBOLS)) for r in raw], np.int64),
        "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines], np.int64),
        "n_repeat_words": np.bincount(text, np.cumsum(repeated[:-1]) > 0, len(raw)).astype(np.int64),
    }


def measure(docs: DataFrame, keys: np.ndarray, values: np.ndarray) -> DataFrame:
    """The rules' counts of every document, its number of n-grams, and the log probability of those found in ``keys``."""
    model = docs.sparkSession.sparkContext.broadcast((keys, values))  # ARRAY_GRAMS at most

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = model.value
        for part in parts(batches):
            texts = part["text"].to_pylist()
            found, _, _, lengths = grams(texts, part["lang"].to_pylist())
            place, distinct = pd.factorize(found)
            at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
            each = np.where(keys[at] == distinct, values[at], 0).astype(float)[place]
            out = {"doc_id": part["doc_id"], "lang": part["lang"], "text_key": part["text_key"]}
            out |= plain_counts([t.encode("utf-8", "surrogatepass") for t in texts])
            out |= {"n_grams": lengths, "score": np.add.reduceat(each, np.cumsum(lengths) - lengths)}
            yield pa.RecordBatch.from_pydict(out)

    kinds = "doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_grams long, score double"
    return docs.select("doc_id", "lang", "text_key", "text").mapInArrow(work, kinds)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def perplexities(docs: DataFrame) -> DataFrame:
    """``doc_id, lang``, the rules' counts and ``surprise`` (log10 of the perplexity of a character) of every document."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    model = stored(language_model(stored(count_grams(rows), "ngram-counts")), "language-model")
    measured = [measure(rows.filter(own), keys, values).withColumn("piece", F.lit(n)) for n, (own, keys, values) in enumerate(model_arrays(model))]
    if not measured:
        measured = [measure(rows, np.zeros(1, np.int64), np.zeros(1, np.float32)).withColumn("piece", F.lit(0))]
    every = measured[0]
    for more in measured[1:]:
        every = every.union(more)
    scores = F.collect_set(F.struct("piece", "score"))  # equal rows have equal ones
    whole = every.groupBy("doc_id", "lang", "text_key").agg(*[F.max(c).alias(c) for c in (*COUNTS, "n_grams")], scores.alias("scores"))
    score = F.aggregate("scores", F.lit(0.0), lambda total, s: total + s["score"])
    return whole.select("doc_id", "lang", *COUNTS, "n_grams", (-score / F.col("n_grams")).alias("surprise"))


def bounds(surprises: DataFrame) -> DataFrame:
    """``lang, middle, spread`` of the surprises (log perplexities) of each language's documents.

    The spread is that of the middle half, so outliers do not widen the bounds
    that are to find them.  Rounded values are counted first: a language takes a
    few hundred rows, however many documents it has.
    """
    ranked = surprises.groupBy("lang", F.round(F.col("surprise") / STEP).cast("long").alias("step")).count()
    quarters = ranked.groupBy("lang").agg(F.percentile("step", F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.col("count")).alias("q"))
    return quarters.select("lang", (F.col("q")[1] * STEP).alias("middle"), (F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(1.0)) * STEP / 1.35).alias("spread"))


def judge(docs: DataFrame) -> DataFrame:
    """Every document of ``docs`` (doc_id, lang, text) with its counts and whether it is worth keeping.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in 5-word windows found twice or more),
    base_failed (too few words, or too many repeated), surprise (log10 of the
    perplexity of a character), lower and upper (its bounds for a text of that
    language and length), and kept: not failed and within the bounds.

    A missing text is empty and a missing language is one of its own.  Rows equal
    in doc_id, language and text give one row.
    """
    found = stored(perplexities(docs), "perplexities")
    reach = F.col("spread") * WIDTH * F.sqrt(1 + SHORT / F.col("n_grams"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = found.join(bounds(found), "lang").withColumns({"base_failed": failed, "lower": F.col("middle") - reach, "upper": F.col("middle") + reach})
    kept = ~F.col("base_failed") & F.col("surprise").between(F.col("lower"), F.col("upper"))
    return rows.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "surprise", "lower", "upper")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for every document of ``documents``."""
    return judge(documents(spark, root))
