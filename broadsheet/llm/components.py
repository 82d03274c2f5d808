"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for long chains. High-degree nodes
are reduced by partial aggregation and split in the joins, so no task holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from broadsheet.llm.rows import checkpoint
from broadsheet.operators.relational import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node that is not the root of its component.

    ``pairs`` is an edge list with two columns of node IDs. A component's root is its smallest node.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = checkpoint(
        pairs.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return min_neighbours.withColumnRenamed("node", join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "node"), ["node"])
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    roles = F.sum(1 - col("is_root")) + F.max("is_root")
    return (
        endpoints.groupBy("end")
        .agg(roles.alias("roles"))
        .filter(col("roles") > 1)
        .count()
        == 0
    )
