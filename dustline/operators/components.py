"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and a path of length n converges in roughly log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from dustline.operators.groups import with_group_aggregates
from dustline.session import save


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` must have two columns of the same orderable type. Roots and isolated nodes get no output row.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = save(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = save(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", col("root").alias("other"))
    reverse = struct(col("root").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], smallest=F.min("other")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = with_group_aggregates(edges, ["node"], smallest=F.min("root"))
    src_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return neighbours.select(
        src_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("edges"), F.min("other").alias("smallest"))
    )
    return degrees.filter(
        (col("edges") > 1) & (col("smallest") < col("node"))
    ).isEmpty()
