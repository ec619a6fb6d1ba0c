"""Serialize a cell's arcs compactly, since a cell is shuffled once per lane in every step that visits it.

Adjacent vertices tend to have close ids, and an arc's weight tends to match both its reverse arc's and its own in
the previous scenario. Delta and XOR encoding make such data compress well, and are lossless for any other data.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa


def pack_arcs(
    ids: np.ndarray,
    home_cells: np.ndarray,
    tails: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
    closed_in: np.ndarray,
) -> bytes:
    """Serialize sorted ``ids`` with their cells, and sorted arcs (indices into ``ids``) with 64-bit attributes."""
    reverse_arcs, forward_arcs = _find_reverse_arcs(tails, heads, len(ids))
    weight_bits = weights.view(np.int64).copy()
    weight_bits[reverse_arcs] ^= weight_bits[forward_arcs]
    weight_bits[:, 1:] ^= weight_bits[:, :-1].copy()
    arrays = {
        "ids": np.diff(ids, prepend=0),
        "homes": home_cells,
        "degrees": np.bincount(tails, minlength=len(ids)),
        "heads": heads - tails,
        "weights": weight_bits[np.argsort(tails > heads, kind="stable")].T,
        "closed_in": np.diff(closed_in, prepend=0),
    }
    uncompressed = io.BytesIO()
    compressed = pa.BufferOutputStream()
    np.savez(
        uncompressed,
        weight_type=weights[:0],
        **{name: _encode_byte_planes(array) for name, array in arrays.items()},
    )
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(uncompressed.getbuffer())
    return compressed.getvalue().to_pybytes()


def unpack_arcs(packed: bytes) -> tuple[np.ndarray, ...]:
    """Deserialize the output of :func:`pack_arcs` and return its original arguments."""
    with np.load(
        io.BytesIO(pa.CompressedInputStream(pa.BufferReader(packed), "zstd").read())
    ) as archive:
        weight_type = archive["weight_type"].dtype
        ids, home_cells, degrees, heads, weight_deltas, closed_in = (
            _decode_byte_planes(archive[name])
            for name in ("ids", "homes", "degrees", "heads", "weights", "closed_in")
        )
    tails = np.repeat(np.arange(len(ids)), degrees)
    heads += tails
    weight_bits = np.empty((len(tails), len(weight_deltas) // len(tails)), np.int64)
    weight_bits[np.argsort(tails > heads, kind="stable")] = weight_deltas.reshape(
        -1, len(tails)
    ).T
    np.bitwise_xor.accumulate(weight_bits, axis=1, out=weight_bits)
    reverse_arcs, forward_arcs = _find_reverse_arcs(tails, heads, len(ids))
    weight_bits[reverse_arcs] ^= weight_bits[forward_arcs]
    return (
        np.cumsum(ids),
        home_cells.astype(np.int32),
        tails,
        heads,
        weight_bits.view(weight_type),
        np.cumsum(closed_in),
    )


def _find_reverse_arcs(
    tails: np.ndarray, heads: np.ndarray, num_vertices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of arcs that reverse an earlier arc, and the indices of those earlier arcs."""
    reverse_arcs = np.flatnonzero(tails > heads)
    forward_arcs = np.searchsorted(
        tails * num_vertices + heads,
        heads[reverse_arcs] * num_vertices + tails[reverse_arcs],
    )
    is_match = (tails[forward_arcs] == heads[reverse_arcs]) & (
        heads[forward_arcs] == tails[reverse_arcs]
    )
    return reverse_arcs[is_match], forward_arcs[is_match]


def _encode_byte_planes(integers: np.ndarray) -> np.ndarray:
    """Zigzag-encode integers and split them into one row per significant byte, least significant first."""
    signed = integers.astype(np.int64).ravel()
    zigzag = ((signed << 1) ^ (signed >> 63)).astype("<u8")
    byte_width = (int(zigzag.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(zigzag.view(np.uint8).reshape(-1, 8)[:, :byte_width].T)


def _decode_byte_planes(planes: np.ndarray) -> np.ndarray:
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        padded[:, byte_index] = plane
    zigzag = padded.view("<u8").ravel()
    return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
