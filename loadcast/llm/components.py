"""Connected components for graphs with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from loadcast.operators.joins import join_dimension
from loadcast.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum id, ``root``. Input edges must have ``root < node``.

    Alternates large-star and small-star steps (Kiveris et al. 2014) until every component is a star, which takes about
    log(component size) iterations. Neighbors are reduced with partial aggregation and never collected into lists.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``connected_components`` in memory within a task, reducing the edges while preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[parent]
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = join_dimension(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_dimension(edges, _min_root_per_node(edges), ["node"])
    return joined_df.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    is_unconverged = (bool_or("has_root") & (count("*") > 1)).alias("tangled")
    return (
        endpoints_df.groupBy("member").agg(is_unconverged).filter("tangled").count()
        == 0
    )
