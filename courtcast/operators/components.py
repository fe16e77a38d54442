"""Connected components of a graph of any size and diameter.

Edges point from the larger node to the smaller, and a node's *parent* is its smallest neighbor.
Each iteration reattaches a node and its other smaller neighbors to the node's grandparent. This
combines the small-star step of Kiveris et al. ("Connected Components in MapReduce and Beyond",
2014) with pointer jumping: it halves long chains, never adds edges, and converges to a star around
each component's smallest node. An iteration is one aggregation and two joins, so a node's neighbors
are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from courtcast.sources.parquet import checkpoint_step


def _rehang(edges: DataFrame, n_edges: int) -> DataFrame:
    """Run one pointer-jumping iteration and flag the edges that changed as ``moved``."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    # Spark's skew join optimization works against a materialized table, but not an aggregation.
    parents = (
        F.broadcast(parents)
        if n_edges <= MAX_BROADCAST_ROWS
        else checkpoint_step(parents)
    )
    joined_df = edges.join(parents, "node").join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    )
    node = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    root = F.coalesce("grandparent", "parent")
    moved = F.bool_or(root != F.col("root")).alias("moved")
    return joined_df.groupBy(node.alias("node"), root.alias("root")).agg(moved)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's smallest node.

    Roots are omitted: a node that is missing from the result is its own root. Edges with a null
    endpoint are ignored. ``links`` is read several times, so it should be materialized.
    """
    endpoints = links.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = endpoints.select(F.greatest("one", "other"), F.least("one", "other")).toDF(
        "node", "root"
    )
    n_edges = n_moved = edges.count()
    while n_moved:
        edges = checkpoint_step(_rehang(edges, n_edges))
        n_edges, n_moved = edges.agg(F.count("*"), F.count_if("moved")).first()
    return edges.drop("moved")


def with_component_roots(
    df: DataFrame, node: str, components: DataFrame, output: str
) -> DataFrame:
    """Add ``output``, the root of column ``node`` according to the materialized ``components``."""
    roots = broadcast_if_small(components.toDF(node, output), components.count())
    return df.join(roots, node, "left").withColumn(output, F.coalesce(output, node))
