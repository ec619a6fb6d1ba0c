"""Conversions between Arrow columns and NumPy arrays, and indexing helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def values(table: pa.Table, name: str, default=None) -> np.ndarray:
    """Return a column as a NumPy array, filling nulls with ``default`` if given."""
    column = table.column(name)
    return (column if default is None else column.fill_null(default)).to_numpy()


def not_null_mask(table: pa.Table, name: str) -> np.ndarray:
    """Return a boolean mask of the rows where a column is not null."""
    return table.column(name).is_valid().to_numpy()


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Return a new table with the given columns added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def to_list_array(
    items: np.ndarray | pa.Array,
    sizes: Sequence[int],
    is_null: np.ndarray | None = None,
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, items, mask=None if is_null is None else pa.array(is_null)
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index, and its value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(sizes) + sizes)[range_idx],
    )


def factorize_endpoints(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids of two columns, and both columns encoded as indices into those ids."""
    ids, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return ids, codes[: len(src)], codes[len(src) :]


def find_positions(sorted_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    """Return the index of each query id in ``sorted_ids``, or -1 if not found."""
    if not len(sorted_ids):
        return np.full(len(query_ids), -1)
    positions = np.minimum(np.searchsorted(sorted_ids, query_ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[positions] == query_ids, positions, -1)


def find_pair_positions(
    src: np.ndarray, dst: np.ndarray, *query_columns: np.ndarray
) -> np.ndarray:
    """Return the index of each queried id pair among the ``(src, dst)`` pairs, or -1 if not found."""
    ids, src_idx, dst_idx = factorize_endpoints(src, dst)
    keys, (query_src, query_dst) = src_idx * len(ids) + dst_idx, (
        find_positions(ids, col) for col in query_columns
    )
    order = np.argsort(keys)
    matches = find_positions(
        keys[order],
        np.where(
            np.minimum(query_src, query_dst) < 0, -1, query_src * len(ids) + query_dst
        ),
    )
    return np.append(order, -1)[matches]


def is_interior_vertex(
    block: pa.Table,
    src_col: str,
    dst_col: str,
    src_idx: np.ndarray,
    dst_idx: np.ndarray,
) -> np.ndarray:
    """Return a mask of the vertices whose edges are all in the block. Requires ``<endpoint>_degree`` columns."""
    local_degree = np.bincount(np.concatenate([src_idx, dst_idx]))
    total_degree = np.empty(len(local_degree), np.int64)
    total_degree[src_idx], total_degree[dst_idx] = values(
        block, f"{src_col}_degree"
    ), values(block, f"{dst_col}_degree")
    return local_degree == total_degree


def make_blockwise_mapper(
    kernel: Callable[[pa.Table], pa.Table], max_rows: int
) -> Callable:
    """Return a ``mapInArrow`` function that applies a kernel to blocks of at most ``max_rows`` consecutive rows."""

    def map_batches(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= max_rows:
                table = pa.Table.from_batches(buffer)
                buffer = table[max_rows:].to_batches()
                yield from kernel(table[:max_rows]).to_batches()
        if sum(map(len, buffer)):
            yield from kernel(pa.Table.from_batches(buffer)).to_batches()

    return map_batches
