"""Connected components over the edges produced by a similarity join."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.staging import Stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, stage: Stage, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node of a two-column edge list, excluding each component's smallest node.

    Each iteration contracts the edges within each partition, then merges across partitions with a large-star and a
    small-star step (Kiveris et al., 2014). The iteration count is logarithmic in component size. No step collects a
    node's adjacency list: each is a min aggregation and a join.
    """
    endpoint_columns = input_edges.columns
    edges = stage(
        input_edges.select(
            F.greatest(*endpoint_columns).alias("node"),
            F.least(*endpoint_columns).alias("component"),
        ).distinct()
    )
    previous_state = None
    while True:
        state = edges.selectExpr(
            "count(*) AS n_edges", "bit_xor(xxhash64(node, component))"
        ).first()
        if state == previous_state or state.n_edges == 0:
            return edges
        n_partitions = math.ceil(state.n_edges / edges_per_task)
        edges = stage(
            edges.repartition(n_partitions).mapInArrow(
                _contract_edges, "node long, component long"
            )
        )
        if n_partitions == 1:
            return edges
        edges = stage(_small_star(stage(_large_star(edges, stage)), stage))
        previous_state = state


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["component"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots}).filter(
            nodes != roots
        )


def _smallest_neighbours(edges: DataFrame, stage: Stage) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("component").alias("smallest")))


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges, stage).withColumnRenamed(
        "node", "component"
    )
    return edges.join(min_neighbours, "component", "left").selectExpr(
        "node", "nvl(smallest, component) AS component"
    )


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return (
        edges.join(_smallest_neighbours(edges, stage), "node")
        .selectExpr(
            "if(component = smallest, node, component) AS node", "smallest AS component"
        )
        .distinct()
    )
