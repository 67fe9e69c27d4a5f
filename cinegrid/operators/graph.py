"""Connected components of the id crosswalk graph.

Nodes are TMDB ids (``tmdb:<id>``) and IMDb ids; every successful lookup is an
edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinegrid.functions.text import blank_to_null
from cinegrid.operators.components import connected_components


def lookup_edges(id_links: DataFrame) -> DataFrame:
    """Edges (src, dst) of the crosswalk graph: a TMDB id and the IMDb id that a lookup gave it."""
    imdb = blank_to_null("imdb_id")
    return id_links.filter((F.col("status") == 200) & imdb.isNotNull()).select(
        F.concat(F.lit("tmdb:"), F.col("tmdb_id").cast("string")).alias("src"), imdb.alias("dst")
    ).distinct()


def resolve_title_clusters(id_links: DataFrame) -> DataFrame:
    """One row per connected node: its cluster (least node) and the cluster size."""
    comps = connected_components(lookup_edges(id_links)).withColumnRenamed("component", "cluster")
    sizes = comps.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "cluster").select("node", "cluster", "cluster_size")
