"""Connected components by alternating large-star and small-star steps (Kiveris et al.)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tabclass.runtime import get_shuffle_partitions, stored


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` has two node columns. The edge count never grows, and the iteration count is logarithmic
    in component size. Each iteration is materialized, so executor loss only recomputes the latest.
    """
    src, dst = edges_df.columns
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("other")]
    directed_df = stored(edges_df.select(*endpoints).filter("node > other").distinct())
    while not _is_star_forest(directed_df):
        large_star_df = (
            _with_min_neighbour(_symmetrize_edges(directed_df))
            .filter("other > node")
            .select(col("other").alias("node"), col("smallest").alias("other"))
        )
        child = when(col("other") == col("smallest"), col("node")).otherwise(
            col("other")
        )
        small_star_df = _with_min_neighbour(large_star_df.distinct()).select(
            child.alias("node"), col("smallest").alias("other")
        )
        directed_df = stored(small_star_df.distinct())
    return directed_df.withColumnRenamed("other", "root")


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add `smallest`, the minimum of each node and its neighbours. Salt the join to reduce skew."""
    n_salts = get_shuffle_partitions(edges_df.sparkSession)
    salted_df = edges_df.withColumn("salt", pmod(xxhash64("other"), lit(n_salts)))
    by_node_df = salted_df.groupBy("node").agg(
        least("node", F.min("other")).alias("smallest"),
        collect_set("salt").alias("salts"),
    )
    min_neighbour_df = by_node_df.select(
        "node", "smallest", explode("salts").alias("salt")
    )
    return salted_df.join(min_neighbour_df, ["node", "salt"])


def _is_star_forest(directed_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    nodes_df = (
        _symmetrize_edges(directed_df)
        .groupBy("node")
        .agg(not_converged.alias("is_unsettled"))
    )
    return nodes_df.filter("is_unsettled").isEmpty()
