"""Block-local kernels for connected components, minimum spanning forests and pointer jumping."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from macadam.kernels.arrays import (
    is_interior_vertex,
    factorize_endpoints,
    find_positions,
    values,
)


def join_block(links: pa.Table) -> pa.Table:
    """Return ``(node_id, root)``, mapping each endpoint to the smallest id in its block-local connected component."""
    ids, a, b = factorize_endpoints(values(links, "node_a"), values(links, "node_b"))
    return pa.table(
        {"node_id": ids, "root": ids[label_connected_components(len(ids), a, b)]}
    )


def find_strong_component_links(arcs: pa.Table) -> pa.Table:
    """Return ``(node_a, node_b)``, linking the smallest vertex of each strongly connected component to the others."""
    ids, tails, heads = factorize_endpoints(values(arcs, "src"), values(arcs, "dst"))
    num_vertices = len(ids)
    is_two_way = np.isin(tails * num_vertices + heads, heads * num_vertices + tails)
    group = label_connected_components(
        num_vertices, tails[is_two_way], heads[is_two_way]
    )
    is_cross_group = group[tails] != group[heads]
    component = _label_strong_components(
        num_vertices, group[tails[is_cross_group]], group[heads[is_cross_group]]
    )
    root = label_connected_components(
        num_vertices, np.arange(num_vertices), component[group]
    )
    is_merged = root != np.arange(num_vertices)
    return pa.table({"node_a": ids[root[is_merged]], "node_b": ids[is_merged]})


def peel_block(links: pa.Table) -> pa.Table:
    """Add ``through``, which is true for links in the block's 2-core: those left after repeatedly pruning leaves."""
    _, a, b = factorize_endpoints(values(links, "node_a"), values(links, "node_b"))
    endpoints = np.concatenate([a, b])
    in_core = np.ones(len(a), bool)
    degree = np.bincount(endpoints)
    # Track the XOR of each vertex's link indices. At degree 1, it equals the index of the remaining link.
    link_xor = np.zeros(len(degree), np.int64)
    np.bitwise_xor.at(link_xor, endpoints, np.tile(np.arange(len(a)), 2))
    while len(leaf_links := np.unique(link_xor[endpoints[degree[endpoints] == 1]])):
        in_core[leaf_links], endpoints = False, np.concatenate(
            [a[leaf_links], b[leaf_links]]
        )
        np.subtract.at(degree, endpoints, 1)
        np.bitwise_xor.at(link_xor, endpoints, np.concatenate([leaf_links, leaf_links]))
    return links.append_column("through", pa.array(in_core))


def grow_forest(links: pa.Table) -> pa.Table:
    """Run Boruvka's algorithm on the trees whose links all lie in this block.

    ``tree_a`` and ``tree_b`` identify the trees that a link connects. Returns the links ``chosen`` for the
    spanning forest, and the minimum-weight link between each pair of remaining trees.
    """
    links = links.sort_by(
        [(name, "ascending") for name in ("dist_mm", "node_a", "node_b")]
    )
    ids, a, b = factorize_endpoints(values(links, "tree_a"), values(links, "tree_b"))
    is_interior = is_interior_vertex(links, "tree_a", "tree_b", a, b)
    # Index boundary trees first, so that a merged tree keeps an id that other blocks reference.
    order = np.argsort(is_interior, kind="stable")
    new_index = np.argsort(order)
    first_interior = np.count_nonzero(~is_interior)
    ids, a, b = ids[order], new_index[a], new_index[b]
    is_chosen = np.zeros(len(a), bool)
    active = np.arange(len(a))
    while True:
        min_link = np.full(len(ids), len(a))
        np.minimum.at(
            min_link, np.concatenate([a[active], b[active]]), np.tile(active, 2)
        )
        new_links = min_link[first_interior:][min_link[first_interior:] < len(a)]
        if not len(new_links):
            break
        is_chosen[new_links] = True
        root = label_connected_components(len(ids), a[new_links], b[new_links])
        a[active], b[active] = root[a[active]], root[b[active]]
        active = active[a[active] != b[active]]
    pair_keys = np.minimum(a[active], b[active]) * len(ids) + np.maximum(
        a[active], b[active]
    )
    out_rows = np.concatenate(
        [np.flatnonzero(is_chosen), active[np.unique(pair_keys, return_index=True)[1]]]
    )
    link_columns = {
        name: links.column(name).take(out_rows)
        for name in ("node_a", "node_b", "dist_mm", "place")
    }
    return pa.table(
        {
            **link_columns,
            "tree_a": ids[a[out_rows]],
            "tree_b": ids[b[out_rows]],
            "chosen": is_chosen[out_rows],
        }
    )


def jump_pointers(rows: pa.Table, sums: Sequence[str], xors: Sequence[str]) -> pa.Table:
    """Advance each row's ``next`` to the first id outside the block, accumulating the ``sums`` and ``xors`` columns."""
    rows = rows.sort_by("id")
    next_pos = find_positions(values(rows, "id"), values(rows, "next", 0))
    next_pos[rows.column("next").is_null().to_numpy()] = -1
    last_pos = np.arange(len(next_pos))
    totals = {name: values(rows, name).copy() for name in (*sums, *xors)}
    for _ in range(len(next_pos).bit_length()):
        active = np.flatnonzero(next_pos >= 0)
        target = next_pos[active]
        for name, total in totals.items():
            total[active] = (np.add if name in sums else np.bitwise_xor)(
                total[active], total[target]
            )
        last_pos[active], next_pos[active] = last_pos[target], next_pos[target]
    if (next_pos >= 0).any():
        raise ValueError("The pointers form a cycle")
    pointers = {name: rows.column(name).take(last_pos) for name in ("next", "root")}
    return pa.table(
        {"id": rows.column("id"), "place": rows.column("place"), **pointers, **totals}
    )


def label_connected_components(
    num_vertices: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component, given the links ``(a, b)``."""
    root = np.arange(num_vertices)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def _label_strong_components(
    num_vertices: int, tails: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Label each vertex with a representative of its strongly connected component, using Kosaraju's algorithm."""
    label = np.arange(num_vertices)
    postorder = [
        vertex
        for _, vertex in _dfs_postorder(
            num_vertices, tails, heads, np.unique(tails).tolist()
        )
    ]
    for start, vertex in _dfs_postorder(
        num_vertices, heads, tails, reversed(postorder)
    ):
        label[vertex] = start
    return label


def _dfs_postorder(num_vertices: int, tails: np.ndarray, heads: np.ndarray, starts):
    """Run a depth-first search from each start, yielding ``(start, vertex)`` in postorder."""
    order = np.argsort(tails)
    offsets = np.searchsorted(tails[order], np.arange(num_vertices + 1)).tolist()
    targets = heads[order].tolist()
    visited = bytearray(num_vertices)
    for start in starts:
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex < 0:
                yield start, ~vertex
            elif not visited[vertex]:
                visited[vertex] = True
                stack += [~vertex, *targets[offsets[vertex] : offsets[vertex + 1]]]
