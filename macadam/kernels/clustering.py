"""Partition one region of the graph into cells of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import values


def partition_region(
    vertices: pa.Table, edges: pa.Table, max_vertices: int
) -> pa.Table:
    """Return ``(node_id, cell_id)`` for a region's vertices, which must have consecutive ``position`` values.

    Pairs of clusters that are each other's highest-affinity neighbour are merged repeatedly, up to
    ``max_vertices`` per cluster. The clusters are then bin-packed in position order (next fit), so any
    two consecutive cells together exceed ``max_vertices``.
    """
    vertices = vertices.sort_by("position")
    offset = values(vertices, "position")[0]
    num_vertices = vertices.num_rows
    src = values(edges, "position_a") - offset
    dst = values(edges, "position_b") - offset
    cluster = np.arange(num_vertices)
    rng = np.random.default_rng(0)
    while True:
        sizes = np.bincount(cluster, minlength=num_vertices)
        can_merge = (cluster[src] != cluster[dst]) & (
            sizes[cluster[src]] + sizes[cluster[dst]] <= max_vertices
        )
        src = cluster[src[can_merge]]
        dst = cluster[dst[can_merge]]
        if not len(src):
            break
        pairs, edge_counts = np.unique(
            np.minimum(src, dst) * num_vertices + np.maximum(src, dst),
            return_counts=True,
        )
        low, high = np.divmod(pairs, num_vertices)
        affinity = edge_counts * (sizes[low] ** -0.5 + sizes[high] ** -0.5)
        rank = np.argsort(np.lexsort((rng.random(len(pairs)), affinity)))
        best_rank = np.full(num_vertices, -1)
        np.maximum.at(best_rank, np.concatenate([low, high]), np.tile(rank, 2))
        is_mutual_best = (best_rank[low] == rank) & (best_rank[high] == rank)
        merge_map = np.arange(num_vertices)
        merge_map[high[is_mutual_best]] = low[is_mutual_best]
        cluster = merge_map[cluster]

    cell_ids = np.zeros(num_vertices, np.int64)
    remaining_capacity = 0
    for cluster_id in np.flatnonzero(sizes):
        if sizes[cluster_id] > remaining_capacity:
            current_cell = offset + cluster_id
            remaining_capacity = max_vertices
        cell_ids[cluster_id], remaining_capacity = (
            current_cell,
            remaining_capacity - sizes[cluster_id],
        )
    return pa.table(
        {"node_id": vertices.column("node_id"), "cell_id": cell_ids[cluster]}
    )
