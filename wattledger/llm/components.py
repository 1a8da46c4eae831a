"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import add_group_aggregates, prepare_skew_join
from wattledger.session import checkpoint_to_shared_dir


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    The smallest node has no row of its own. Neighbours are aggregated to their minimum and never
    collected, so a high-degree node does not overload a task.
    """
    edges_df = checkpoint_to_shared_dir(edges_df.select("node", "root"))
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_to_shared_dir(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) as (centre, neighbour)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats_df.filter("least < centre and degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_node_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.min(F.least("centre", "neighbour")).alias("least"))
    )
    return edges_df.join(
        prepare_skew_join(min_node_df, "centre"), F.expr("root = centre")
    ).selectExpr("node", "least as root")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = add_group_aggregates(edges_df, "node", F.min("root").alias("least"))
    return joined_df.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()
