"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into its lowest-hash neighbour, removing a constant fraction of the
nodes regardless of topology. Long chains converge in a logarithmic number of iterations, and
adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node with an edge (`left`, `right`) to another node.

    Each component is identified by one of its nodes.
    """
    mappings = []
    remaining_edges = materialize(_simplify_edges(edges))
    for seed in count():
        if remaining_edges.isEmpty():
            break
        mapping = materialize(_choose_representatives(remaining_edges, seed))
        mappings.append(mapping)
        contracted = _remap_nodes(
            _remap_nodes(remaining_edges, "left", mapping), "right", mapping
        )
        remaining_edges = materialize(_simplify_edges(contracted))

    # Compose the mappings in reverse, smallest first, to keep total work linear in the node count.
    resolved = remaining_edges.toDF("node", "host")
    for mapping in reversed(mappings):
        resolved = _remap_nodes(mapping, "host", resolved)
    return resolved.select("node", F.col("host").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("left") != F.col("right"))
    return non_loop_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("host"))


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in `column` with their representatives, leaving unmapped nodes unchanged."""
    representatives = mapping.select(
        F.col("node").alias(column), F.col("host").alias("moved_to")
    )
    joined = df.join(representatives, column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
