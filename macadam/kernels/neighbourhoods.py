"""Compute the k-hop neighbourhood of each vertex, using only one cell and its surrounding vertices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import (
    to_list_array,
    expand_ranges,
    factorize_endpoints,
    find_positions,
    values,
)
from macadam.kernels.packing import pack_arcs, unpack_arcs

# If a batch averages more arcs per neighbourhood than this, the neighbourhoods over the limit are skipped.
MAX_LISTED_ARCS = 16_384
_BATCH_VERTICES = 256
_LANE_VERTICES = 4_096


def pack_surroundings(vertices: pa.Table) -> pa.Table:
    """Pack ``(node_id, home, successors)`` rows into one ``(cell, lane, arrays)`` row, replicated per lane of work."""
    successors = vertices.column("successors").combine_chunks()
    cell = values(vertices, "cell")[0]
    nodes = values(vertices, "node_id")
    is_local = values(vertices, "home") == cell
    ids, tails, heads = factorize_endpoints(
        np.repeat(nodes, successors.value_lengths()), successors.flatten().to_numpy()
    )
    order = np.lexsort((heads, tails))
    zero_weights = np.zeros((len(tails), 1), np.int64)
    packed = pack_arcs(
        ids,
        np.isin(ids, nodes[is_local]),
        tails[order],
        heads[order],
        zero_weights,
        ids[:0],
    )
    lanes = np.arange(-(-is_local.sum() // _LANE_VERTICES))
    return pa.table(
        {
            "cell": np.full(len(lanes), cell),
            "lane": lanes,
            "arrays": [packed] * len(lanes),
        }
    )


def list_neighbourhoods(
    max_hops: int, lanes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(node_id, members)`` for each lane's vertices. ``members`` is null if too large or incomplete locally."""
    for batch in lanes:
        for lane, packed in zip(
            batch.column("lane").to_pylist(), batch.column("arrays"), strict=True
        ):
            ids, is_local, tails, heads, *_ = unpack_arcs(packed.as_py())
            # Large neighbourhoods cluster together, so permute the vertices to avoid skew between lanes.
            permuted = np.random.default_rng(0).permutation(np.flatnonzero(is_local))
            lane_vertices = permuted[
                lane * _LANE_VERTICES : (lane + 1) * _LANE_VERTICES
            ]
            degrees = np.bincount(tails, minlength=len(ids))
            for offset in range(0, len(lane_vertices), _BATCH_VERTICES):
                centres = lane_vertices[offset : offset + _BATCH_VERTICES]
                members, sizes = _expand_neighbourhoods(
                    degrees, heads, centres, max_hops
                )
                yield pa.record_batch(
                    {
                        "node_id": ids[centres],
                        "members": to_list_array(ids[members], sizes, sizes == 0),
                    }
                )


def _expand_neighbourhoods(
    degrees: np.ndarray, heads: np.ndarray, centres: np.ndarray, max_hops: int
) -> tuple[np.ndarray, ...]:
    """Run a breadth-first search from each centre, and return the concatenated members and the size of each group.

    The size is 0 if a neighbourhood cannot be listed in full. Every vertex is one of its own successors, so a
    degree of 0 marks a vertex whose arcs are not available locally.
    """
    num_centres = len(centres)
    num_vertices = len(degrees)
    arc_offsets = np.cumsum(degrees) - degrees
    visited = frontier = np.arange(num_centres) * num_vertices + centres
    is_incomplete = np.zeros(num_centres, bool)
    arc_counts = np.zeros(num_centres)
    for _ in range(max_hops):
        centre, vertex = np.divmod(frontier, num_vertices)
        arc_counts += np.bincount(centre, degrees[vertex], num_centres)
        if arc_counts.mean() > MAX_LISTED_ARCS:
            is_incomplete |= arc_counts > MAX_LISTED_ARCS
        is_incomplete[centre[degrees[vertex] == 0]] = True
        centre, vertex = centre[~is_incomplete[centre]], vertex[~is_incomplete[centre]]
        frontier_index, arc_index = expand_ranges(arc_offsets[vertex], degrees[vertex])
        reached = np.sort(centre[frontier_index] * num_vertices + heads[arc_index])
        reached = reached[np.diff(reached, prepend=-1) > 0]
        frontier = reached[find_positions(visited, reached) < 0]
        visited = np.sort(np.concatenate([visited, frontier]), kind="stable")
    centre, vertex = np.divmod(visited, num_vertices)
    return vertex[~is_incomplete[centre]], np.bincount(centre) * ~is_incomplete
