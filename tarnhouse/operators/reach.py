"""Ancestor counts and depths for a directed graph, without materialising its transitive closure.

Runs a breadth-first search (BFS) from every node, in blocks of 64 sources that share one bitset per node (Then et al.,
"The More the Merrier: Efficient Multi-Source Graph Traversal", 2014). Each block outputs only aggregates such as counts
and depths. A small enough graph is broadcast, and each task searches its blocks to completion; a larger graph is
traversed with one join per hop.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    length,
    lit,
    rtrim,
    when,
)

from tarnhouse.operators.combining import union_all
from tarnhouse.sources.scratch import materialise, release
from tarnhouse.sources.shipping import ship_library

# Maximum combined node and edge count to broadcast. A graph of this size takes about 50 MB per task.
BROADCAST_THRESHOLD = 2_000_000

_BITSET_WIDTH = 64
_PARTIAL_RESULT_SCHEMA = (
    "node long, ancestors long, max_hops int, in_cycle boolean, lowest_ancestor long"
)


def summarise_ancestors(
    edges_df: DataFrame, nodes: int, broadcast_threshold: int = BROADCAST_THRESHOLD
) -> DataFrame:
    """Return ancestor statistics for each `node` with an incoming edge (`source`, `target`).

    Node IDs range from 0 to `nodes` - 1. `ancestors` counts the other nodes with a path to the node, and `max_hops` is
    the length of the longest of their shortest paths. `in_cycle` is true if the node has a path to itself.
    `lowest_ancestor` is the smallest ID with a path to the node, including its own if it is in a cycle.
    """
    if nodes + edges_df.count() <= broadcast_threshold:
        spark = edges_df.sparkSession
        ship_library(spark)
        graph = spark.sparkContext.broadcast(
            edges_df.select("source", "target").toArrow().sort_by("source")
        )
        partial_results_df = spark.range(0, nodes, _BITSET_WIDTH).mapInArrow(
            partial(_search_in_task, graph=graph, nodes=nodes), _PARTIAL_RESULT_SCHEMA
        )
    else:
        partial_results_df = _search_by_joins(edges_df)
    return partial_results_df.groupBy("node").agg(
        F.sum("ancestors").alias("ancestors"),
        F.max("max_hops").alias("max_hops"),
        bool_or("in_cycle").alias("in_cycle"),
        F.min("lowest_ancestor").alias("lowest_ancestor"),
    )


def _search_in_task(
    batches: Iterator[pa.RecordBatch], graph: Broadcast, nodes: int
) -> Iterator[pa.RecordBatch]:
    targets = graph.value["target"].to_numpy()
    edge_offsets = np.searchsorted(
        graph.value["source"].to_numpy(), np.arange(nodes + 1)
    )
    ancestor_counts = np.zeros(nodes, np.int64)
    lowest_ancestor = np.full(nodes, nodes)
    max_hops = np.zeros(nodes, np.int32)
    in_cycle = np.zeros(nodes, bool)

    for block_start in (
        node_id for batch in batches for node_id in batch["id"].to_pylist()
    ):
        frontier = np.arange(block_start, min(block_start + _BITSET_WIDTH, nodes))
        self_bits = np.zeros(nodes, np.uint64)
        visited_bits = np.zeros(nodes, np.uint64)
        self_bits[frontier] = bits = np.uint64(1) << (frontier - block_start).astype(
            np.uint64
        )
        for hops in count(1):
            out_degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
            if not out_degrees.any():
                break
            edge_indices = np.arange(out_degrees.sum()) + np.repeat(
                edge_offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees
            )
            neighbours, neighbour_indices = np.unique(
                targets[edge_indices], return_inverse=True
            )
            incoming_bits = np.zeros(len(neighbours), np.uint64)
            np.bitwise_or.at(
                incoming_bits, neighbour_indices, np.repeat(bits, out_degrees)
            )
            incoming_bits &= ~visited_bits[neighbours]
            frontier = neighbours[incoming_bits > 0]
            bits = incoming_bits[incoming_bits > 0]

            visited_bits[frontier] |= bits
            new_ancestor_counts = np.bitwise_count(bits & ~self_bits[frontier])
            ancestor_counts[frontier] += new_ancestor_counts
            max_hops[frontier] = np.maximum(
                max_hops[frontier], hops * (new_ancestor_counts > 0)
            )
            in_cycle[frontier] |= bits & self_bits[frontier] > 0
            lowest_ancestor[frontier] = np.minimum(
                lowest_ancestor[frontier],
                block_start + np.bitwise_count(~bits & bits - 1).astype(int),
            )

    stats = {
        "ancestors": ancestor_counts,
        "max_hops": max_hops,
        "in_cycle": in_cycle,
        "lowest_ancestor": lowest_ancestor,
    }
    yield pa.record_batch({"node": np.arange(nodes)} | stats).filter(
        lowest_ancestor < nodes
    )


def _search_by_joins(edges_df: DataFrame) -> DataFrame:
    def get_block_start(node_col: str) -> Column:
        return col(node_col) - col(node_col) % _BITSET_WIDTH

    def get_bitmask(node_col: str) -> Column:
        return call_function(
            "shiftleft",
            lit(1).cast("long"),
            (col(node_col) % _BITSET_WIDTH).cast("int"),
        )

    target_node = col("target").alias("node")
    visited_bits = col("seen")
    self_bit = when(
        get_block_start("node") == col("first"), get_bitmask("node")
    ).otherwise(0)
    previous_bits, incoming_bits = (
        coalesce(bit_or(name), lit(0)) for name in ("seen", "bits")
    )
    new_bits = incoming_bits.bitwiseAND(bitwise_not(previous_bits))

    messages_df = edges_df.select(
        target_node,
        get_block_start("source").alias("first"),
        get_bitmask("source").alias("bits"),
    )
    state_df = messages_df.limit(0).select(
        "node", "first", col("bits").alias("seen"), lit(0).alias("max_hops")
    )
    for hops in count(1):
        max_hops = when(
            new_bits.bitwiseAND(bitwise_not(self_bit)) != 0, hops
        ).otherwise(F.max("max_hops"))
        grouped = union_all([state_df.drop("bits"), messages_df]).groupBy(
            "node", "first"
        )
        updated_df = grouped.agg(
            previous_bits.bitwiseOR(incoming_bits).alias("seen"),
            new_bits.alias("bits"),
            max_hops.alias("max_hops"),
        )
        previous_df = state_df
        state_df = materialise(updated_df)
        release(previous_df)
        if (frontier_df := state_df.filter("bits <> 0")).isEmpty():
            break
        messages_df = frontier_df.join(edges_df, col("node") == col("source")).select(
            target_node, "first", "bits"
        )

    trailing_zeros = length(F.bin(visited_bits)) - length(
        rtrim(F.bin(visited_bits), lit("0"))
    )
    return state_df.select(
        "node",
        bit_count(visited_bits.bitwiseAND(bitwise_not(self_bit))).alias("ancestors"),
        coalesce("max_hops", lit(0)).alias("max_hops"),
        (visited_bits.bitwiseAND(self_bit) != 0).alias("in_cycle"),
        (col("first") + trailing_zeros).alias("lowest_ancestor"),
    )
