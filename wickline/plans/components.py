"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations is logarithmic in the longest path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from wickline.plans.joins import salted_join
from wickline.session import checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` component assignments from undirected ``(node, other)`` edges.

    The root is the smallest node of a component, and has no row of its own.
    """
    current_edges = checkpoint(
        edges.where(col("node") != col("other"))
        .select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    return current_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges))
        .where(col("other") > col("node"))
        .select(col("other").alias("node"), col("least").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("other") < col("node")).alias("is_leaf"),
        )
        .where(col("is_leaf") & (col("degree") > 1))
        .isEmpty()
    )
