"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never exceeds
that of the input, and long chains collapse in a logarithmic number of iterations. Edges always point
from the larger id (`node`) to the smaller id (`parent`).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.operators.joins import salted_join, union_by_name
from tillhouse.operators.projection import aggregate, project
from tillhouse.operators.skew import find_hot_keys
from tillhouse.runtime import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `num_nodes` - 1."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [
        column.combine_chunks() for column in pa.Table.from_batches(batches).columns
    ]
    node_ids = pc.unique(pa.concat_arrays(endpoints)).sort()
    root = local_connected_components(
        len(node_ids),
        *(pc.index_in(column, node_ids).to_numpy() for column in endpoints),
    )
    child_idx = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids.take(child_idx), "parent": node_ids.take(root[child_idx])}
    )


def _contract_local_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract the components in each chunk of about `chunk_size` edges to stars, saving iterations without a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    edges = edges.select("node", "parent")
    return edges.mapInArrow(contract_partition, ", ".join(map(" ".join, edges.dtypes)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest neighbour, if that is smaller than the parent."""
    min_parents = aggregate(edges, "node", least="min(parent)").withColumnRenamed(
        "node", "parent"
    )
    joined = salted_join(
        edges,
        min_parents,
        "parent",
        "left",
        find_hot_keys(edges, "parent")["parent"],
        "node",
    )
    return project(joined, "node", parent="coalesce(least, parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one.

    After `_contract_local_edges` a node has at most one parent per chunk, so this join has no hot keys.
    """
    joined = edges.join(aggregate(edges, "node", least="min(parent)"), "node")
    return project(
        joined, node="if(parent = least, node, parent)", parent="least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = union_by_name(
        [project(edges, "node", is_child="true"), project(edges, node="parent")]
    )
    degrees = aggregate(endpoints, "node", parents="count(is_child)", edges="count(*)")
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()


def find_component_roots(
    df: DataFrame, src_column: str, dst_column: str, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each `node` in an edge list of string or numeric ids to the smallest id in its component, as `parent`.

    Roots and isolated nodes are omitted. Each task holds at most roughly `edges_per_task` edges at a time.
    """
    endpoints = f"{src_column}, {dst_column}"
    edges = materialize(
        project(
            df.filter(f"{src_column} != {dst_column}"),
            node=f"greatest({endpoints})",
            parent=f"least({endpoints})",
        )
    )
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    edges = materialize(
        _contract_local_edges(edges.coalesce(num_tasks), edges_per_task)
    )
    while num_tasks > 1 and not _is_star_forest(edges):
        edges = materialize(
            _contract_local_edges(_small_star(_large_star(edges)), edges_per_task)
        )
    return edges
