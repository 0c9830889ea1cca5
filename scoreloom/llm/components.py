"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from collections.abc import Iterable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from scoreloom.sources.runs import Run


def local_roots(
    n_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each node in range(n_nodes) to the smallest node in its component. Edges are streamed, not retained."""
    roots = np.arange(n_nodes)
    for left, right in edges:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    return roots


def connected_components(edges: DataFrame, run: Run) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Edges are (high, low), high > low.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014). The edge
    count never grows, and a path of length n takes about log(n) iterations. Each one is checkpointed to `run`.
    """
    current_edges = run.table("links", lambda: edges)
    for iteration in count():
        if _is_star_forest(current_edges):
            return current_edges.select(
                col("high").alias("node"), col("low").alias("root")
            )
        current_edges = run.table(
            f"links_{iteration}", _small_star(_large_star(current_edges)).distinct
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("n_links"), F.max("links_down").alias("links_down")
    )
    return nodes.filter((col("links_down") == 1) & (col("n_links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that one."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), col("least").alias("low")
    )


def _with_min_neighbour(edges: DataFrame, key: str) -> DataFrame:
    """Add a `least` column: the minimum of the smaller neighbours of the endpoint in column `key`.

    The minimum is partially aggregated before its shuffle. Adding the node's hash to the join key forces a
    dedicated shuffle on both sides, which AQE needs to split the skewed partition at a huge component's root.
    """
    min_df = edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("least"))
    return edges.withColumn("hash", F.hash(key)).join(
        min_df.withColumn("hash", F.hash(key)), [key, "hash"], "left"
    )
