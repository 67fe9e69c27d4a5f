"""Connected components of a graph given as an edge table.

Each round replaces the edges by stars around smaller nodes (every node links
its larger neighbours to the least node it knows, then every node passes its
smaller neighbours on to the least of them).  The edge table never grows, the
number of rounds follows the logarithm of the longest chain, and a hub with
many neighbours is an ordinary join key that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (its first two columns are the ends).

    ``component`` is the least node reachable from ``node``.  Loops and repeated
    edges are allowed, edges with a null end are ignored, and a node that only
    has a loop is its own component.  Rounds run until the edges stop changing.
    Every round is written to the shared folder, so a lost executor repeats at
    most one round.
    """
    a, b = edges.columns[:2]
    ends = stored(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct(),
        "edges",
    )
    pairs, before = ends.filter("hi != lo"), None
    while before is None or before[0]:
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        nearest = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        passed_on = wide.join(nearest, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = stored(passed_on.union(nearest).distinct(), "components")
        now = pairs.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    alone = ends.filter("hi = lo").select("hi").distinct().join(pairs.select("hi"), "hi", "left_anti")
    roots = pairs.select("lo").distinct()
    return (
        pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        .union(roots.select("lo", "lo"))
        .union(alone.join(roots, alone["hi"] == roots["lo"], "left_anti").select("hi", "hi"))
    )
