"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.frames import join_lookup
from loanloom.staging import ScratchDir


def connected_components(edge_list_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node ID in its connected component.

    ``edge_list_df`` has two columns of node IDs. In each iteration, every node takes its smallest neighbour as
    its parent, and edge endpoints are replaced by their parents (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components"). Path lengths halve with each iteration, the edge count never grows,
    and a node's neighbours are never collected in a single task.
    """
    oriented_edges_df = (
        edge_list_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges_df = scratch.store(oriented_edges_df)
    while True:
        parents_df = scratch.store(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        endpoint_parents_df = join_lookup(
            join_lookup(edges_df, parents_df, ["node"]),
            parents_df.toDF("root", "above"),
            ["root"],
        )
        relabelled_df = endpoint_parents_df.selectExpr(
            "IF(root = parent, node, parent) AS a",
            "nvl(above, root) AS b",
            "root != parent OR above IS NOT NULL AS moved",
        )
        if not relabelled_df.filter("moved").count():
            return parents_df.toDF("node", "root")
        next_edges_df = relabelled_df.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
        edges_df = scratch.store(next_edges_df.distinct())
