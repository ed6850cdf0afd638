"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes takes about log n iterations instead of n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillmark.operators.skew import with_group_aggregates
from tillmark.scratch import materialize_to_scratch


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Roots have no row of their own in
    the result.
    """
    src_col, dst_col = edges.columns
    edges_df = _deduplicate_edges(
        edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize the result.

    Each remaining edge points from a ``node`` to a smaller ``root``.
    """
    return materialize_to_scratch(edges.filter(col("node") != col("root")).distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], {"lowest": F.min("neighbour")}
    )
    return _deduplicate_edges(
        neighbours_df.filter(col("neighbour") > col("centre")).select(
            col("neighbour").alias("node"), least("centre", "lowest").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(edges, ["node"], {"lowest": F.min("root")})
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _deduplicate_edges(
        neighbours_df.select(src_node.alias("node"), col("lowest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    grouped = _symmetrize_edges(edges).groupBy("centre")
    degrees_df = grouped.agg(
        count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees_df.filter(
        (col("lowest") < col("centre")) & (col("degree") > 1)
    ).isEmpty()
