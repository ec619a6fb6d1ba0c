"""Utilities for running NumPy operations over Arrow batches in slices of bounded size."""

import typing
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each cover about ``size`` bytes of text or list items. Values are never split."""
    length_func = (
        pc.list_value_length if isinstance(values, pa.ListArray) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_slices` to one column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch.column(column), size)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``size`` bytes of one text column, regardless of the input batching.

    Each text counts as its length plus one byte, so that empty strings also fill a batch. Texts are never split.
    """
    pending, remaining_bytes = [], size
    for batch in batches:
        offsets = np.cumulative_sum(
            np.diff(flatten_bytes(batch.column(column))[1]) + 1, include_initial=True
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining_bytes, start = [], size, stop
        if start < len(batch):
            # Copy the remaining rows, since a slice would keep the whole batch in memory.
            pending.append(batch.take(np.arange(start, len(batch))))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def map_column(
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function to slices of a column as an Arrow UDF. ``func_factory`` creates the function once per task."""

    def map_slices(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        func = func_factory()
        for values in batches:
            for row_slice in iter_slices(values):
                yield func(values[row_slice])

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use of its result.
    return arrow_udf(map_slices, return_type).asNondeterministic()(column)


def to_python_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Invert :func:`flatten_bytes` for items of any width. Offsets are in items, not bytes."""
    byte_offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays."""
    return pa.record_batch(fields).to_struct_array()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))
