"""Near duplicates among embeddings through a pivot-permutation index.

Reference vectors (pivots) are sampled from the data and kept apart, so that a
dense group has few of its own, and every vector is described by the pivots
nearest to it.  Vectors pointing almost the same way
have almost the same nearest pivots, so an inverted list per pivot brings them
together.  Two vectors that share enough pivots are candidates, and their exact
cosine decides.

Lists are compared in blocks by matrix products inside the tasks.  A block
reports how many links each vector has and one link that keeps it connected,
never the pairs, so large groups of near copies stay as many rows as vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import local_components
from cinegrid.operators.components import connected_components
from cinegrid.session import stored
from cinegrid.sources.tables import read_table

SIMILARITY = 0.9
NEAREST = 12  # pivots that describe a vector; enough for near copies to share some even among the most pivots
SHARED = 2  # pivots that two vectors must share to be compared
APART = 0.8  # cosine from which a vector is too close to a pivot to become one too
MAX_PIVOTS = 16_384  # most pivots; they are sent to every task
BLOCK = 2_048  # vectors of a list that are compared with as many others at once


def usable(column: str):
    """Whether a vector has a direction: components that are all finite, and one at least that is not zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    there = F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0)
    return F.coalesce(there, F.lit(False))


def unit(rows: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of length one in double precision."""
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=0)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def kept_apart(x: np.ndarray, similarity: float = APART) -> np.ndarray:
    """The rows of ``x`` without those that are close to an earlier one that stays."""
    chosen = x[:0]
    for at in range(0, len(x), 512):
        part = x[at : at + 512]
        part = part[(part @ chosen.T < similarity).all(axis=1)]
        close, free = part @ part.T >= similarity, np.ones(len(part), bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~close[i, i + 1 :]
        chosen = np.concatenate([chosen, part[free]])
    return chosen


def choose_pivots(vectors: DataFrame, size: int) -> np.ndarray:
    """A sample of the distinct vectors, about four times the root of their number, without those close to another.

    Members of a dense group would otherwise find their nearest pivots among
    many inside the group and seldom share them.
    """
    wanted = int(min(MAX_PIVOTS, max(32, 4 * vectors.count() ** 0.5)))
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(wanted).select("embedding").toArrow()
    return kept_apart(unit(rows["embedding"].combine_chunks(), size))


def describe(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """``vectors`` with ``near``: the numbers of the nearest pivots, nearest first."""
    size, count = pivots.shape[1], min(nearest, len(pivots))

    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                likeness = unit(part["embedding"], size) @ pivots.T
                top = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1, kind="stable"), axis=1)
                near = pa.array(top.astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, near], [*part.schema.names, "near"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(work, f"{kinds}, near array<int>")


def compare(pivot: int, left: dict, right: dict, shared: int, similarity: float):
    """Links between two parts of a pivot's list, as a truth matrix.

    A pair belongs to the first pivot that both vectors have, so lists that
    overlap never count it twice.
    """
    pivots = np.unique(np.concatenate([left["near"].ravel(), right["near"].ravel()]))

    def marks(near: np.ndarray) -> np.ndarray:
        out = np.zeros((len(near), len(pivots)), np.float32)
        np.put_along_axis(out, np.searchsorted(pivots, near), 1, axis=1)
        return out

    a, b, earlier = marks(left["near"]), marks(right["near"]), pivots < pivot
    linked = (a @ b.T >= shared) & (a[:, earlier] @ b[:, earlier].T == 0)
    linked &= left["x"] @ right["x"].T >= similarity
    return linked


def find_links(described: DataFrame, size: int, similarity: float = SIMILARITY, shared: int = SHARED) -> DataFrame:
    """``vec_id, links, other``: copies linked to a vector in one block, and a vector it is connected with there."""
    lists = described.select("vec_id", "copies", "embedding", "near", F.explode("near").alias("pivot"))
    parts = described.select(F.explode("near").alias("pivot")).groupBy("pivot").count()
    parts = parts.select("pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    # A long list is cut in parts, and every two parts meet in a block of their own.
    mine = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = lists.join(parts, "pivot").withColumn("part", mine).select("*", met.alias("other_part")).select(
        "vec_id", "copies", "embedding", "near", "pivot", "part",
        F.least("part", "other_part").alias("first"), F.greatest("part", "other_part").alias("second"),
    )

    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pivot, first, second = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, copies, part = (table[c].to_numpy() for c in ("vec_id", "copies", "part"))
        x = unit(table["embedding"].combine_chunks(), size)
        near = table["near"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        for at in range(0, len(left), 512):
            rows = left[at : at + 512]
            own = {"x": x[rows], "near": near[rows]}
            linked = compare(pivot, own, {"x": x[right], "near": near[right]}, min(shared, near.shape[1]), similarity)
            if first == second:
                linked &= rows[:, None] != right[None, :]
            links[rows] += linked @ copies[right]
            if first != second:
                links[right] += copies[rows] @ linked
            a, b = np.nonzero(linked)
            label = local_components(len(ids), label[rows[a]], label[right[b]])[label]
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "other": ids[label[found]]})

    return blocks.groupBy("pivot", "first", "second").applyInArrow(work, "vec_id long, links long, other long")


def near_duplicate_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors at ``similarity`` or more, component_id is
    the smallest vec_id reachable over links, and the vector that names its
    component is kept.  Vectors that are missing or zero or have missing or
    non-finite components link with nothing.  Vectors link with those of their own
    length; each length has an index of its own.  Labels play no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    good = rows.filter(usable("embedding"))
    distinct = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().filter("count > 1").orderBy("size").collect()
    found = distinct.limit(0).select("vec_id", F.col("copies").alias("links"), F.col("vec_id").alias("other"))
    for size in (r["size"] for r in sizes):
        alike = distinct.filter(F.size("embedding") == size)
        described = stored(describe(alike, choose_pivots(alike, size)), "described-vectors")
        found = found.unionByName(stored(find_links(described, size, similarity), "vector-links"))
    parts = connected_components(found.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(counts, "vec_id", "left").join(parts, "vec_id", "left")
        .select(
            F.col("embedding").alias("same"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    matched = rows.join(groups, usable("embedding") & (rows["embedding"] == groups["same"]), "left")
    component = F.coalesce("component", "vec_id")
    return matched.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_groups(read_table(spark, root, "embeddings"))
