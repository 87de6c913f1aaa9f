"""Connected components over 64-bit node IDs, using union-find within each partition.

Each task reduces its edges to a forest, with one edge from each node to the root of its local component. Edges are then
repartitioned by child, which merges the trees of a node with several parents and avoids skew from high-degree roots.
Once every node has one parent, pointer jumping flattens the trees. Roots are chosen in hash order, so both phases
converge quickly even on chains. This suits graphs of many small, dense components, which most tasks resolve at once.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from marginloom.operators.skew import salted_join
from marginloom.workspace import materialize_with_metrics, ship_library

EDGES_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]

# Multiplying by an odd number permutes the 64-bit integers, so the hash is invertible.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))


def _contract_to_stars(edge_batches: list[Edges]) -> Edges:
    endpoints = np.concatenate(
        [edges[side] for side in (0, 1) for edges in edge_batches]
    ).view(np.uint64)
    ids, inverse = np.unique(endpoints * _HASH_MULTIPLIER, return_inverse=True)
    (left, right), parents = np.split(inverse, 2), np.arange(len(ids))
    while (needs_union := left != right).any():
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    ids, children = (ids * _HASH_MULTIPLIER_INVERSE).view(np.int64), np.flatnonzero(
        parents != np.arange(len(ids))
    )
    return ids[children], ids[parents[children]]


def build_spanning_forest(edge_batches: Iterable[Edges]) -> Edges:
    """Return child-to-root edges with the same connectivity as the input. Memory scales with nodes, not edges."""
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    n_pending = 0
    for edges in edge_batches:
        buffer.append(edges)
        n_pending += len(edges[0])
        if n_pending > max(EDGES_PER_TASK, len(buffer[0][0])):
            buffer = [_contract_to_stars(buffer)]
            n_pending = 0
    return _contract_to_stars(buffer)


def _merge_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    ]
    if edge_batches:
        nodes, roots = build_spanning_forest(edge_batches)
        # A node that appears only as a parent in this partition may have its own parent in another partition.
        is_moved = ~np.isin(
            nodes, np.concatenate([children for children, _ in edge_batches])
        )
        yield pa.record_batch({"node": nodes, "root": roots, "moved": is_moved})


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize one iteration's edges and return them with the total and ``moved`` edge counts."""
    materialized_df, metrics = materialize_with_metrics(
        edges, links=count("*"), moved=count_if("moved")
    )
    return materialized_df.drop("moved"), metrics["links"], metrics["moved"]


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to its component's ``root``, given edges between ``node`` and ``root``. Roots get no output row."""
    ship_library(edges.sparkSession)
    forest, n_edges, n_moved = _materialize_edges(
        edges.select("node", "root", lit(True).alias("moved"))
    )
    while n_moved:
        df = forest.repartition(math.ceil(n_edges / edges_per_task), "node")
        forest, n_edges, n_moved = _materialize_edges(
            df.mapInArrow(_merge_trees, "node long, root long, moved boolean")
        )
    n_moved = n_edges
    while n_moved:
        parents_df = forest.toDF("root", "higher")
        compressed_df = salted_join(
            forest, parents_df, ["root"], ["node"], "left"
        ).select(
            "node",
            coalesce("higher", "root").alias("root"),
            col("higher").isNotNull().alias("moved"),
        )
        forest, n_edges, n_moved = _materialize_edges(compressed_df)
    return forest
