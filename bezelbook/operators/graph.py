"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.operators.joins import lookup
from bezelbook.staging import stage

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` and component `size`, given edges (`a`, `b`).

    A component is identified by its smallest node. A node with only a self-loop is a singleton.

    Each iteration assigns every node a leader, the node with the lowest random rank that it is
    known to be connected to, and contracts the graph onto those leaders. The graph shrinks by a
    constant factor per iteration in expectation, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    leaders_by_iteration = []
    edges = stage(edges.select("a", "b"))
    while True:
        leaders = stage(_elect_leaders(edges, seed=len(leaders_by_iteration)))
        leaders_by_iteration.append(leaders)
        edges = stage(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    labels = leaders_by_iteration.pop()
    for leaders in reversed(leaders_by_iteration):
        resolved_leaders = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        final_leader = F.coalesce("final", "leader").alias("leader")
        labels = stage(
            lookup(leaders, resolved_leaders, ["leader"]).select("node", final_leader)
        )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, ["leader"]).drop("leader")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    proposals = ranked.mapInPandas(
        _propose_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return proposals.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
    endpoints = F.col("a_leader"), F.col("b_leader")
    return (
        edges.where(endpoints[0] != endpoints[1])
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .distinct()
    )


def _propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable within each bounded chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoint_indices, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        ranks = np.empty(len(nodes), np.int64)
        ranks[endpoint_indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        roots = find_component_roots(
            *np.split(np.argsort(rank_order)[endpoint_indices], 2), len(nodes)
        )
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges `src[i]`-`dst[i]`."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
