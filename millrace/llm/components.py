"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from millrace.llm.frames import salted_join
from millrace.session import materialize, materialize_and_count

_NOT_CONVERGED = "smaller > 1 OR (smaller = 1 AND degree > 1)"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is shortcut to
    the grandparent and every other edge moves to the parents of its endpoints (Liu and Tarjan, "Simple Concurrent
    Connected Components Algorithms"), so path lengths shrink geometrically until only star graphs remain.
    Adjacency lists are never collected, and each iteration is materialized in the shared checkpoint directory.
    """
    edges = _ordered(edge_list, *edge_list.columns)
    while True:
        nodes, num_unconverged = materialize_and_count(
            _find_parents(edges), _NOT_CONVERGED
        )
        if not num_unconverged:
            return nodes.select("node", col("parent").alias("component"))
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parents = nodes.select(
                col("node").alias(endpoint),
                col("parent").alias(f"{endpoint}_parent"),
                "degree",
            )
            edges = salted_join(
                edges, parents, endpoint, "degree", col(other_endpoint)
            ).drop("degree")
        new_src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = materialize(
            _ordered(
                edges.withColumn("start", new_src), "start", "low_parent"
            ).distinct()
        )


def _ordered(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's parent (itself if no neighbour is smaller), degree and count of edges to smaller nodes."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"),
        count("*").alias("degree"),
        count_if(col("low") < col("node")).alias("smaller"),
    )
