"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size and finds local components in each. Every
node is assigned its lowest-hash leader across all partitions, and the edges between different leaders form
the next, smaller graph. The hash is reseeded on each iteration, so chains shrink geometrically regardless
of node IDs. Partitioning by edge spreads high-degree nodes across tasks without special handling.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buildtally.operators.frames import with_columns, summarize
from buildtally.operators.joins import salted_join
from buildtally.workspace import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each non-isolated `node` to a representative node as its `component`."""
    mappings = []
    for seed in count():
        edges = checkpoint(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        num_partitions = max(1, ceil(edges.count() / edges_per_task))
        mappings.append(checkpoint(_select_leaders(edges, num_partitions, seed)))
        if num_partitions == 1:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1], spread_by="b"),
            "b",
            mappings[-1],
            spread_by="a",
        )
    components = mappings.pop()
    while mappings:
        components = checkpoint(
            _relabel_nodes(mappings.pop(), "component", components, spread_by="node")
        )
    return components.selectExpr("node", "component")


def with_component(
    nodes: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    """Add `component` to a DataFrame with one row per node. An isolated node is its own component."""
    return _relabel_nodes(
        with_columns(nodes, component=node_column),
        "component",
        components,
        spread_by=node_column,
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _target")
    joined = salted_join(df, lookup, [column], spread_by, "left", salts=1)
    return with_columns(joined, **{column: f"coalesce(_target, {column})"}).drop(
        "_target"
    )


def _select_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        endpoints = (
            pa.chunked_array(partition["a"].chunks + partition["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[node_indices] = np.concatenate(
            [partition["rank_a"].to_numpy(), partition["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        a, b = np.argsort(rank_order)[node_indices].reshape(2, -1)

        leader = np.arange(len(rank))
        while (a != b).any():
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            a, b = leader[a], leader[b]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leader)})

    node_type = edges.schema["a"].dataType.simpleString()
    rank_exprs = (
        f"xxhash64({endpoint}, {seed}) AS rank_{endpoint}" for endpoint in "ab"
    )
    partitioned = (
        edges.repartition(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_leaders = partitioned.selectExpr("a", "b", *rank_exprs).mapInArrow(
        find_local_components, f"node {node_type}, leader {node_type}"
    )
    return summarize(
        local_leaders, ["node"], component=f"min_by(leader, xxhash64(leader, {seed}))"
    )
