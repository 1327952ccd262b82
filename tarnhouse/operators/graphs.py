"""Connected components for graphs of any depth, in a number of iterations logarithmic in the depth."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from tarnhouse.operators.combining import skew_aware_join
from tarnhouse.sources.scratch import materialise, release
from tarnhouse.sources.shipping import ship_library

# Number of edges one task holds in memory: about 10 MB if node IDs are hashes.
EDGES_PER_TASK = 50_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for every non-root node, where `root` is the smallest node in its connected component.

    `edges_df` has the columns `source` and `target`. Each iteration prunes the leaves, which eliminates hubs in one
    step, and shortens the remaining paths with the large-star and small-star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Each task then contracts its own partition. Once the remaining edges fit
    in a single task, that task resolves them, and the pruned leaves are reattached in reverse order.
    """
    endpoints = greatest("source", "target").alias("node"), least(
        "source", "target"
    ).alias("root")
    links_df = materialise(
        edges_df.where("source <> target").select(*endpoints).distinct()
    )
    pruned_leaf_dfs, num_partitions = [], 0
    while num_partitions != 1:
        previous_df = links_df
        if links_df.count() >= edges_per_task:
            marked_df = materialise(_mark_leaves(links_df))
            pruned_leaf_dfs.append(marked_df.where("is_leaf").drop("is_leaf"))
            links_df = marked_df.where("NOT is_leaf").drop("is_leaf")
        num_partitions = links_df.count() // edges_per_task + 1
        shortened_df = (
            _small_star(_large_star(links_df)) if num_partitions > 1 else links_df
        )
        links_df = materialise(
            _contract_within_partitions(
                shortened_df.repartition(num_partitions, "node", "root")
            ).distinct()
        )
        release(previous_df)

    for leaves_df in reversed(pruned_leaf_dfs):
        resolved_df = leaves_df.join(
            links_df.toDF("root", "final_root"), "root", "left"
        )
        previous_df = links_df
        links_df = materialise(
            links_df.union(resolved_df.select("node", coalesce("final_root", "root")))
        )
        release(previous_df)
    return links_df


def _mark_leaves(edges_df: DataFrame) -> DataFrame:
    """Add `is_leaf`, true if the edge's `node` has degree 1 and so can be pruned without disconnecting other nodes."""
    degrees_df = (
        edges_df.select(explode(array("node", "root")).alias("node"))
        .groupBy("node")
        .count()
    )
    internal_nodes_df = degrees_df.where("count > 1")
    return skew_aware_join(edges_df, internal_nodes_df, "node").select(
        "node", "root", col("count").isNull().alias("is_leaf")
    )


def _get_min_roots(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    with_min_root_df = skew_aware_join(
        edges_df, _get_min_roots(edges_df, "root"), "root"
    )
    return with_min_root_df.select(
        "node", coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest root, and connect its other roots to that root."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root_df = skew_aware_join(
        edges_df, _get_min_roots(edges_df, "node"), "node", "inner"
    )
    return with_min_root_df.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def find_component_roots(edges: np.ndarray, nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0; `edges` has one pair per row."""
    roots = np.arange(nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that have the same connected components."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        codes, node_ids = pd.factorize(pd.concat(frames).to_numpy().ravel(), sort=True)
        roots = find_component_roots(codes.reshape(-1, 2), len(node_ids))
        is_non_root = roots != np.arange(len(node_ids))
        yield pd.DataFrame(
            {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
        )

    ship_library(edges_df.sparkSession)
    return edges_df.mapInPandas(contract_partition, edges_df.schema)
