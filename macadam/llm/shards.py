"""Batched shuffle utilities for sums and lookups over billions of 64-bit keys.

Shuffling one row per key would take several times the key's size and dominate the runtime. Instead, each
*block* sorts its distinct keys and sends one *packet* of fixed-width records to each *shard* of the key range.
Responses preserve record order. Keys are hashes and are deduplicated per block, which avoids hot keys and
skewed shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from macadam.llm.batches import unflatten_bytes, flatten_bytes, is_run_start, run_starts

PACKET_SCHEMA = "block bigint, shard bigint, records binary"


def to_records(**fields: np.ndarray) -> np.ndarray:
    """Combine equal-length arrays into one structured array."""
    return np.rec.fromarrays(list(fields.values()), names=list(fields)).view(np.ndarray)


def encode_packets(
    block_id: int, records: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Split records into one packet per shard. The records must be sorted by ``key``."""
    shard_ids = assign_shards(records["key"], num_shards)
    shard_starts = run_starts(shard_ids)
    packets = unflatten_bytes(records, np.append(shard_starts, len(records)))
    return pa.record_batch(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shard_ids[shard_starts],
            "records": packets,
        }
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID, partitioning the key space into ``num_shards`` equal ranges."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def decode_packets(packets: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Decode packets into a single array of records."""
    return flatten_bytes(packets.column("records"))[0].view(record_dtype)


def build_responses(
    packets: pa.Table, record_dtype: np.dtype, results: np.ndarray
) -> pa.Table:
    """Build response packets by replacing each request record with its result."""
    offsets = flatten_bytes(packets.column("records"))[1] // record_dtype.itemsize
    return packets.select(["block", "shard"]).append_column(
        "records", unflatten_bytes(results, offsets)
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    # np.sort is much faster than np.argsort, so pack each index into the low bits of its key. The stable
    # argsort then only has to reorder the few keys whose high bits are identical.
    index_bits = len(keys).bit_length()
    order = (
        np.sort(
            keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
        )
        & (1 << index_bits) - 1
    ).view(np.int64)
    sorted_keys = keys[order]
    fixup_order = np.argsort(sorted_keys, kind="stable")
    order = order[fixup_order]
    sorted_keys = sorted_keys[fixup_order]
    is_first = is_run_start(sorted_keys)
    codes = np.empty(len(keys), np.intp)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], codes


def compress_integers(integers: np.ndarray) -> bytes:
    """Compress non-negative integers, byte-shuffling them first because bytes of equal significance are similar."""
    byte_width = max((int(integers.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = integers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes), 1
    )


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(
        zstandard.decompress(memoryview(compressed)[1:]), np.uint8
    ).reshape(compressed[0], -1)
    integer_bytes = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        integer_bytes[:, byte_index] = plane
    return integer_bytes.view("<u8").ravel()


def delta_encode(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys sorted in ascending order."""
    return compress_integers(np.diff(keys, prepend=np.uint64(0)))


def delta_decode(compressed: bytes) -> np.ndarray:
    """Restore the sorted keys from the output of :func:`delta_encode`."""
    return np.cumsum(decompress_integers(compressed))
