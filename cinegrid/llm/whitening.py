"""Whitening of embeddings, with covariances that are exact.

Components are put on an integer grid.  Each task packs the bits of its numbers
into planes, one row of the table per bit: the cross product of two dimensions is
then the number of bits that two planes share, weighted by the planes' places.
Those sums are whole numbers, so neither their order nor a large common offset
can change them.  They are centred while still integers; only the finished
covariance becomes floating point and is split into eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.sources.tables import read_table

SCALE = 64  # grid points per unit
OFFSET = 1_000_000  # added to every grid value
COMPONENTS = 32
LIMIT = 2.0**62  # grid values beyond it are held at it
LIMB = 32  # bits of the parts in which large totals are added up
PART_ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """What is known of the vectors of one length."""

    n: int
    sums: list[int]
    projection: np.ndarray  # dimensions x components, each over the root of its eigenvalue
    explained: list[float]  # share of the total variance
    identity_error: float


def vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their vectors) for every length in the column, without null or non-finite ones."""
    starts = column.offsets.to_numpy()[:-1]
    lengths = np.diff(column.offsets.to_numpy())
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    there = ~column.is_null().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[there]).tolist():
        rows = np.flatnonzero(there & (lengths == length))
        for part in np.split(rows, range(PART_ROWS, len(rows), PART_ROWS)):
            x = values[starts[part, None] + np.arange(length)]
            whole = np.isfinite(x).all(axis=1)
            yield part[whole], x[whole]


def on_grid(x: np.ndarray, scale: int, offset: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * x), -LIMIT, LIMIT).astype(np.int64) + offset


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums over the rows of every product of two columns of ``x``, as Python integers.

    Columns are shifted to start at zero, so that all planes count positively; the
    shift is taken out again at the end.
    """
    rows, width = x.shape
    low = x.min(axis=0)
    y = x.astype(np.uint64) - low.astype(np.uint64)
    bits = max(1, int(y.max()).bit_length())
    y = np.concatenate([y, np.zeros((-rows % 64, width), np.uint64)])
    y = np.ascontiguousarray(y.T)
    planes = np.stack([np.packbits((y >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    shared = np.zeros((2 * bits - 1, width, width), np.int64)  # by the sum of both planes' places
    for a in range(bits):
        for i in range(width):
            shared[a : a + bits, i, i:] += np.bitwise_count(planes[a, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
    total = sum(s.astype(object) << place for place, s in enumerate(shared))
    total = np.triu(total) + np.triu(total, 1).T
    low, ones = low.astype(object), [sum(int(n) << b for b, n in enumerate(c)) for c in np.bitwise_count(planes).sum(axis=2, dtype=np.int64).T]
    return total + np.outer(low, ones) + np.outer(ones, low) + rows * np.outer(low, low)


def totals(table: DataFrame, scale: int, offset: int) -> dict[int, list[int]]:
    """By length of the vectors: their number, the sums of their grid values and the upper half of all cross products."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, x in vectors(batch["embedding"]):
                if x.size:
                    grid = on_grid(x, scale, offset)
                    products = cross_products(grid)[np.triu_indices(x.shape[1])]
                    own = np.concatenate([[len(rows)], grid.astype(object).sum(axis=0), products])
                    found[x.shape[1]] = found.get(x.shape[1], 0) + own
        out = []
        for length, numbers in found.items():
            for entry, number in enumerate(numbers.tolist()):
                sign, number, place = (-1 if number < 0 else 1), abs(int(number)), 0
                while number:
                    out.append((length, entry, place, sign * (number & ((1 << LIMB) - 1))))
                    number, place = number >> LIMB, place + 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["length", "entry", "place", "part"])

    parts = table.select("embedding").mapInArrow(work, "length long, entry long, place long, part long")
    added: dict[int, list[int]] = {}
    for length, entry, place, part in parts.groupBy("length", "entry", "place").agg(F.sum("part")).collect():
        numbers = added.setdefault(length, [0] * (1 + length + length * (length + 1) // 2))
        numbers[entry] += part << (LIMB * place)
    return added


def fit_one(numbers: list[int], length: int, components: int) -> Whitening:
    n, sums = numbers[0], numbers[1 : 1 + length]
    covariance = np.zeros((length, length))
    for i, j, product in zip(*np.triu_indices(length), numbers[1 + length :]):
        covariance[i, j] = covariance[j, i] = (n * product - sums[i] * sums[j]) / (n * n)  # exact up to the division
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varies = values > length * np.finfo(float).eps * max(values[0], 0)
    projection = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), 0.0)
    error = np.abs(projection.T @ covariance @ projection - np.diag(varies.astype(float))).max()
    whole = np.trace(covariance)
    return Whitening(n, sums, projection, [float(v / whole) if ok else 0.0 for v, ok in zip(values, varies)], float(error))


def fit(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> dict[int, Whitening]:
    """A whitening for each length of vector in ``table`` (embedding), over all of its rows.

    The driver gets one number per pair of dimensions, however many rows there are.
    """
    return {length: fit_one(numbers, length, components) for length, numbers in totals(table, scale, offset).items()}


def deviations(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, list[int | None]]:
    """Rows of grid values minus their mean, and the exact sums of (n * x - sums) squared; null beyond a long."""
    middle = [round(s / n) if abs(s) < 1 << 52 else s // n for s in sums]
    near = x - np.array(middle, np.int64)
    left = [s - n * m for s, m in zip(sums, middle)]
    centred = near - np.array([v / n for v in left])
    reach = n * (int(np.abs(near).max(initial=0)) + 1)
    if reach * reach * x.shape[1] < 1 << 63:
        exact = n * near - np.array(left, np.int64)
        return centred, (exact * exact).sum(axis=1).tolist()
    exact = n * near.astype(object) - np.array(left, object)
    return centred, [v if v < 1 << 63 else None for v in (exact * exact).sum(axis=1).tolist()]


def whiten(table: DataFrame, fits: dict[int, Whitening], scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id, length, deviation, whitened`` (an array, one number per component) of every usable row.

    Rows whose vector is null or holds null or non-finite entries are left out,
    and so are vectors of a length that ``fits`` does not know.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in vectors(batch["embedding"]):
                model = fits.get(x.shape[1])
                if model and len(rows):
                    centred, squares = deviations(on_grid(x, scale, offset), model.n, model.sums)
                    made = centred @ model.projection
                    flat = pa.ListArray.from_arrays(np.arange(0, made.size + 1, made.shape[1], dtype=np.int32), pa.array(made.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(pa.array(rows)), pa.array(np.full(len(rows), x.shape[1], np.int64)), pa.array(squares, pa.int64()), flat],
                        ["vec_id", "length", "deviation", "whitened"],
                    )

    rows = table.select(F.col("vec_id").cast("long"), "embedding")
    return rows.mapInArrow(work, "vec_id long, length long, deviation long, whitened array<double>")


def whitened_components(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector of ``table`` (vec_id, embedding) and component.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted
    on), deviation, whitened, explained (the component's share of the variance)
    and identity_error (how far the covariance of all whitened values is from the
    identity, at most).  Vectors of each length are whitened apart.  A component
    without any variance is 0 everywhere.  Repeated rows count as often as they
    come; an empty table gives no rows.
    """
    fits = fit(table, components)
    known = [(length, m.n, m.identity_error, m.explained) for length, m in fits.items()]
    models = table.sparkSession.createDataFrame(known, "length long, n long, identity_error double, explained array<double>")
    rows = whiten(table, fits).join(F.broadcast(models), "length")  # one row per length of vector
    each = rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"), "identity_error"
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest whitened components of every vector of ``embeddings``."""
    return whitened_components(read_table(spark, root, "embeddings"))
