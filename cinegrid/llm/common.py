"""Helpers that several of the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.sources.tables import read_table

WORD = r"[^ \t-\r]+"  # a word: a run of anything but ASCII white space


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def held_out(divisor: int, remainder: int = 2):
    """Whether a document stays out of training: a fixed share chosen by the checksum of its id.

    A missing id counts as the empty text, so the result is never null.
    """
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor == remainder


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so that working memory follows a piece and not a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(column: pa.Array) -> list[str]:
    """The column's texts; a missing text is empty."""
    return ["" if t is None else t for t in column.to_pylist()]


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node reachable from each of ``n`` nodes over the edges ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if np.array_equal(low, high):
            return label
        np.minimum.at(label, high, low)
        while not np.array_equal(label, up := label[label]):
            label = up
