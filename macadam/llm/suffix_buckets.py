"""Suffix sorting for a size-limited block using bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram. A suffix's *bucket pointer* is the index in the suffix
array where its bucket starts, so comparing two pointers compares all the bytes sorted so far. Each bucket
is refined by sorting its members by the pointers at later offsets. Pointers are updated in place and reused
when recursing into sub-buckets, which triples the sorted depth at each level.
"""

from __future__ import annotations

import numpy as np

from macadam.llm.batches import is_run_start

# A 64-bit sort key holds either three pointers or one q-gram.
_POINTER_BITS = 21
_GRAM_BYTES = 8

MAX_BLOCK_BYTES = (1 << _POINTER_BITS) - 1


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    Suffixes of at least ``depth`` bytes share a pointer if and only if their first ``depth`` bytes are equal.
    """
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} bytes")
    gram_bytes = min(_GRAM_BYTES, depth)
    padded = np.append(data, np.zeros(_GRAM_BYTES, np.uint8))
    grams = np.ndarray(len(data), ">u8", padded, strides=1) >> 8 * (
        _GRAM_BYTES - gram_bytes
    )
    suffixes = np.argsort(grams)
    pointers = np.zeros(len(data) + depth, np.int64)
    tied_indices = _assign_bucket_pointers(
        suffixes, pointers, np.arange(len(data)), grams[suffixes]
    )
    _refine_buckets(suffixes, pointers, tied_indices, gram_bytes, depth)
    return suffixes, pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    indices: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Recursively refine the buckets at the given suffix array ``indices`` from ``sorted_depth`` to ``depth`` bytes."""
    if sorted_depth == depth or not len(indices):
        return
    near_offset, far_offset = (
        min(multiple * sorted_depth, depth - sorted_depth) for multiple in (1, 2)
    )
    members = suffixes[indices]
    keys = (
        pointers[members] << _POINTER_BITS | pointers[near_offset:][members]
    ) << _POINTER_BITS | pointers[far_offset:][members]
    order = np.argsort(keys, kind="stable")
    suffixes[indices] = members[order]
    tied_indices = _assign_bucket_pointers(suffixes, pointers, indices, keys[order])
    _refine_buckets(suffixes, pointers, tied_indices, far_offset + sorted_depth, depth)


def _assign_bucket_pointers(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign one bucket pointer per run of equal keys, and return the indices in non-singleton buckets."""
    is_bucket_start = is_run_start(keys)
    pointers[suffixes[indices]] = np.maximum.accumulate(indices * is_bucket_start)
    return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]
