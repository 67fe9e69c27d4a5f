"""A text-quality classifier: random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random vector, and a word's meaning
vector is the sum of the random vectors of the words around it.  A document is
the mean of its words' vectors.  A two-layer network turns that into a score,
and a temperature fitted on documents it did not learn from makes the scores
usable as probabilities.

Only fitting uses a sample: at most ``TRAIN_ROWS`` labelled documents, whole
texts, chosen by a hash of their ids.  Scoring reads every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, held_out, slices, texts
from cinegrid.session import stored
from cinegrid.sources.tables import read_table

TRAIN_ROWS = 20_000  # most labelled documents the classifier is fitted on
VOCABULARY = 10_000  # most words with a meaning vector of their own
OTHER_WORDS = 4_096  # shared entries for all other words
DIMENSIONS = 48
FIT_TASKS = 12  # tasks that gather meaning vectors; each sends one table of them to the driver
WINDOW = 2  # neighbours on either side that give a word its meaning
HIDDEN = 32
PRIOR_WORDS = 20  # neutral words that every text is taken to have besides its own
FEATURES = DIMENSIONS + 2
ACCEPT = 0.7  # least score of a document that passes as good
FOLD = 4  # a quarter of the documents, chosen by id, never gives labels

TOKEN = re.compile(r"\w+|[^\w\s]+")


class Vocabulary(dict):
    """Word to entry; words without an entry of their own share the entries after them."""

    def __missing__(self, word: str) -> int:
        return len(self) + zlib.crc32(word.encode("utf-8", "surrogatepass")) % OTHER_WORDS


def entries(text: str, vocabulary: Vocabulary) -> np.ndarray:
    return np.array([vocabulary[w] for w in TOKEN.findall(text)], np.int64)


def random_vectors(n: int) -> np.ndarray:
    """One sparse random vector per entry: six of its components are 1 or -1."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((n, DIMENSIONS), np.float32)
    where = rng.random((n, DIMENSIONS)).argsort(axis=1)[:, :6]
    np.put_along_axis(vectors, where, rng.choice(np.float32([-1, 1]), (n, 6)), axis=1)
    return vectors


@dataclass
class Model:
    """What scoring needs; its size is bounded by the constants above."""

    vocabulary: Vocabulary
    meaning: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(logits(scaled(features, self.centre, self.spread), self.layers) / self.temperature)


def scaled(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features in standard deviations from the mean.

    Means are held to two, or a text of one repeated rare word would be judged by
    the chance direction of that word; the likenesses count in full.
    """
    x = (x - centre) / spread
    return np.hstack([np.clip(x[:, :DIMENSIONS], -2, 2), x[:, DIMENSIONS:]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]


def pooled(text: str, vocabulary: Vocabulary, meaning: np.ndarray) -> np.ndarray:
    """A document as numbers, pooled over its words.

    The mean meaning vector, drawn towards zero for short texts (whose means vary
    most), then two likenesses: how often any two words are equal, and how often
    two neighbours are.  They make stuttering texts stand out however rare their
    words are.
    """
    found = entries(text, vocabulary)
    out = np.zeros(FEATURES, np.float64)
    if len(found):
        which, times = np.unique(found, return_counts=True)
        share = (times / (len(found) + PRIOR_WORDS)).astype(np.float32)
        out[:DIMENSIONS] = share @ meaning[which]
        out[-2] = np.sqrt((times * (times - 1.0)).sum()) / (len(found) + PRIOR_WORDS)
        out[-1] = (found[1:] == found[:-1]).sum() / (len(found) + PRIOR_WORDS)
    return out


def per_text(rows: DataFrame, work: Callable[[str], np.ndarray], name: str, also: tuple[str, ...]) -> DataFrame:
    """``rows``' columns ``also`` and an array column with what ``work`` makes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = pa.array([work(t).tolist() for t in texts(part["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in also), made], [*also, name])

    kinds = dict(rows.dtypes)
    return rows.select(*also, F.col("text").cast("string")).mapInArrow(
        run, ", ".join(f"{c} {kinds[c]}" for c in also) + f", {name} array<double>"
    )


def common_words(rows: DataFrame) -> Vocabulary:
    """The words found in the most training documents, two at least; ties by the word itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for part in slices(batches):
            for text in texts(part["text"]):
                seen.update(set(TOKEN.findall(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counts = rows.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.filter("n > 1").orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    return Vocabulary((r.word, i) for i, r in enumerate(top))


def meaning_vectors(rows: DataFrame, vocabulary: Vocabulary, index: np.ndarray) -> np.ndarray:
    """Unit sums of the neighbours' random vectors for every entry, gathered over the training documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(index.shape, np.float64)
        for part in slices(batches, 64):
            for text in texts(part["text"]):
                found = entries(text, vocabulary)
                near = np.zeros((len(found), DIMENSIONS), np.float32)
                for step in range(1, WINDOW + 1):
                    near[step:] += index[found[:-step]]
                    near[:-step] += index[found[step:]]
                which, place = np.unique(found, return_inverse=True)
                sums = np.zeros((len(which), DIMENSIONS))
                if len(found):
                    order = np.argsort(place, kind="stable")
                    sums = np.add.reduceat(near[order], np.searchsorted(place[order], np.arange(len(which))), axis=0)
                total[which] += sums
        yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})

    parts = rows.select("text").coalesce(FIT_TASKS).mapInArrow(gather, "total binary").collect()
    total = sum((np.frombuffer(r.total, np.float32).reshape(index.shape).astype(float) for r in parts), np.zeros(index.shape))
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on the mean log loss with a light weight penalty."""
    rng = np.random.default_rng(11)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for t in range(1, rounds + 1):
        w1, b1, w2, b2 = layers
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (sigmoid(hidden @ w2 + b2[0]) - y) / len(y)
        back = np.outer(error, w2) * (hidden > 0)
        slopes = [x.T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
        for p, g, m, v in zip(layers, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return tuple(layers)


def fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that gives unseen documents the least log loss."""

    def loss(t: float) -> float:
        p = np.clip(sigmoid(z / t), 1e-12, 1 - 1e-12)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    return float(min(np.geomspace(0.25, 8, 61), key=loss)) if len(y) else 1.0


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A classifier fitted on documents whose ids are outside the held-out quarter.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without either are
    not used.  Without usable labels every score is one half.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(FOLD))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    rows = stored(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # TRAIN_ROWS rows of two numbers at most
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAIN_ROWS)
        .repartition(FIT_TASKS, "doc_id"),
        "labelled-texts",
    )
    vocabulary = common_words(rows)
    index = random_vectors(len(vocabulary) + OTHER_WORDS)
    meaning = meaning_vectors(rows, vocabulary, index)
    data = per_text(rows, lambda t: pooled(t, vocabulary, meaning), "x", ("doc_id", "quality")).toPandas()
    width = FEATURES
    if data.empty:
        zero = (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return Model(vocabulary, meaning, np.zeros(width), np.ones(width), zero, 1.0)
    data = data.sort_values("doc_id", kind="stable")
    x, y = np.stack(data["x"]), data["quality"].to_numpy(float)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = scaled(x, centre, spread)
    aside = np.arange(len(y)) % 5 == 4
    layers = fit_network(x[~aside], y[~aside])
    return Model(vocabulary, meaning, centre, spread, layers, fit_temperature(logits(x[aside], layers), y[aside]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row: the probability (0 to 1) that its text is good.

    Missing and empty texts are scored like any other, as documents without words.
    """

    def work(text: str) -> np.ndarray:
        return model.score(pooled(text, model.vocabulary, model.meaning)[None, :])

    return per_text(docs, work, "scores", ("doc_id",)).select("doc_id", F.col("scores")[0].alias("score"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts score ``accept`` or more."""
    model = fit(docs, labels)

    @F.pandas_udf("double")
    def score(column):
        x = [pooled(t or "", model.vocabulary, model.meaning) for t in column]
        return column.__class__(model.score(np.array(x).reshape(len(x), FEATURES)), dtype="float64")

    return docs.filter(score(F.col("text").cast("string")) >= accept)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels``.

    Returns doc_id, held_out (its label was never used), score, and predicted: 1
    if the score reaches ``ACCEPT``, else 0.
    """
    docs = documents(spark, root)
    scores = score_documents(docs, fit(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out(FOLD).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
