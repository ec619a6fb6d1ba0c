"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

Entry ``i`` of a text's prefix array is the polynomial hash of its first ``i`` code points, modulo a prime.
The difference of two entries is the hash of the span between them, so any two spans can be compared in
constant time, and a binary search finds the longest common extension from any two positions.

Four 31-bit primes are combined, giving a collision probability of about ``2 ** -124`` for non-adversarial
input. The bases are public, so this is not a cryptographic hash.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from macadam.functions.columns import ColumnOrName
from macadam.llm.batches import to_python_list, map_column
from macadam.llm.frames import text_or_empty, expand_struct

# The four largest primes below 2 ** 31, and an arbitrary base for each.
_PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)
_BASES = (911_382_323, 972_663_749, 1_357_911_131, 1_618_033_989)
_MODULI = np.array(_PRIMES, np.uint64)[:, None]
# Hash in chunks of this many code points, so terms can be summed before modular reduction without overflow.
_STRIDE = 4_096

_COMPARISON_TYPE = pa.struct(
    {
        "n_chars": pa.int64(),
        "fingerprint": pa.string(),
        "common_prefix": pa.int64(),
        "common_suffix": pa.int64(),
        "likeness": pa.float64(),
    }
)
_COMPARISON_DDL = "n_chars: bigint, fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double"


def _precompute_powers() -> np.ndarray:
    powers = np.ones((len(_PRIMES), 1), np.uint64)
    while powers.shape[1] < _STRIDE:
        next_power = powers[:, -1:] * np.array(_BASES, np.uint64)[:, None] % _MODULI
        powers = np.hstack([powers, powers * next_power % _MODULI])
    return powers


_POWERS = _precompute_powers()


def _modular_powers(exponent: int) -> list[int]:
    """Return each base raised to ``exponent``, modulo its prime."""
    if exponent < _STRIDE:
        return _POWERS[:, exponent].tolist()
    return [
        pow(base, exponent, prime) for base, prime in zip(_BASES, _PRIMES, strict=True)
    ]


class PrefixHashes:
    """The prefix hash arrays of one text. Positions are zero-based code point offsets."""

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.size = len(code_points)
        self.prefixes = np.zeros((len(_PRIMES), self.size + 1), np.uint32)
        for start in range(0, self.size, _STRIDE):
            chunk = code_points[start : start + _STRIDE] + np.uint64(1)
            sums = np.cumsum(chunk * _POWERS[:, : len(chunk)], axis=1) % _MODULI
            if start:
                sums = (
                    sums * np.array(_modular_powers(start), np.uint64)[:, None]
                    + self.prefixes[:, start, None]
                ) % _MODULI
            self.prefixes[:, start + 1 : start + 1 + _STRIDE] = sums

    def fingerprint(self) -> str:
        """Return the hash of the whole text as 32 hexadecimal digits."""
        return self.prefixes[:, -1].astype(">u4").tobytes().hex()

    def spans_equal(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        """Return whether two spans of the given length are both in bounds and equal."""
        in_bounds = (
            min(
                start,
                other_start,
                length,
                self.size - start - length,
                other.size - other_start - length,
            )
            >= 0
        )
        return in_bounds and not self._differs_after(start, other, other_start)(length)

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int, backwards: bool = False
    ) -> int:
        """Count the matching code points after two positions, or before them if ``backwards``.

        Returns 0 if either position is out of bounds.
        """
        if not (0 <= start <= self.size and 0 <= other_start <= other.size):
            return 0
        if backwards:
            offsets = range(-1, -min(start, other_start) - 1, -1)
        else:
            offsets = range(1, min(self.size - start, other.size - other_start) + 1)
        return bisect_left(
            offsets, True, key=self._differs_after(start, other, other_start)
        )

    def _differs_after(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> Callable[[int], bool]:
        """Build a predicate that tests whether the spans from the two positions to a signed offset differ."""
        # A span's hash includes a factor of base ** start, so scale the earlier span to align the exponents.
        scales = _modular_powers(max(other_start - start, 0)), _modular_powers(
            max(start - other_start, 0)
        )
        start_hashes = (
            self.prefixes[:, start].tolist(),
            other.prefixes[:, other_start].tolist(),
        )
        hash_params = list(enumerate(zip(_PRIMES, *scales, *start_hashes, strict=True)))
        get_prefix = self.prefixes.item
        get_other_prefix = other.prefixes.item

        def differs(offset: int) -> bool:
            for i, (
                prime,
                scale,
                other_scale,
                start_hash,
                other_start_hash,
            ) in hash_params:
                span_hash = get_prefix(i, start + offset) - start_hash
                other_span_hash = (
                    get_other_prefix(i, other_start + offset) - other_start_hash
                )
                if (span_hash * scale - other_span_hash * other_scale) % prime:
                    return True
            return False

        return differs


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace ``fingerprint``, a deterministic hash of ``text``. Null text is treated as empty.

    Each row is hashed independently and in full, so duplicates are preserved and empty input gives empty output.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [PrefixHashes(text).fingerprint() for text in to_python_list(texts)],
            pa.string(),
        )

    return documents.withColumn(
        "fingerprint",
        map_column(text_or_empty("text"), lambda: fingerprint_batch, "string"),
    )


def compare_texts(documents: DataFrame, **other_columns: ColumnOrName) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with other text columns, such as later versions.

    Adds or replaces ``n_chars``, ``fingerprint`` and one struct column per keyword argument. Each struct holds
    the other text's ``n_chars`` and ``fingerprint``, the ``common_prefix`` length, the non-overlapping
    ``common_suffix`` length, and ``likeness``: the fraction of the longer text that prefix and suffix cover.
    ``likeness`` is 1 only for equal texts, including empty ones. Null text is treated as empty. Each row is
    compared independently and in full, so duplicates are preserved and empty input gives empty output.
    """
    return_type = pa.struct(
        {
            "n_chars": pa.int64(),
            "fingerprint": pa.string(),
            **dict.fromkeys(other_columns, _COMPARISON_TYPE),
        }
    )

    def compare_row(text: pa.Scalar, *versions: pa.Scalar) -> tuple:
        hashes = PrefixHashes(text.as_py())
        return (
            hashes.size,
            hashes.fingerprint(),
            *(
                _compare_hashes(hashes, PrefixHashes(version.as_py()))
                for version in versions
            ),
        )

    def compare_batch(*texts: pa.Array) -> pa.Array:
        return pa.array(list(map(compare_row, *texts)), return_type)

    schema = "n_chars bigint, fingerprint string" + "".join(
        f", `{name}` struct<{_COMPARISON_DDL}>" for name in other_columns
    )
    text_columns = map(text_or_empty, ["text", *other_columns.values()])
    return expand_struct(
        documents, arrow_udf(compare_batch, schema).asNondeterministic()(*text_columns)
    )


def spans_equal(text: ColumnOrName, other: ColumnOrName, spans: ColumnOrName) -> Column:
    """For each ``(start, other_start, length)`` in ``spans``, return whether the two texts' spans are equal.

    Out-of-bounds spans are unequal. Null text is treated as empty, and any other null yields null.
    """
    return _run_hash_queries(
        PrefixHashes.spans_equal, text, other, spans, pa.bool_(), "boolean"
    )


def longest_common_extensions(
    text: ColumnOrName, other: ColumnOrName, positions: ColumnOrName
) -> Column:
    """For each ``(start, other_start)`` in ``positions``, count the matching code points from those offsets.

    Out-of-bounds positions yield 0. Null text is treated as empty, and any other null yields null.
    """
    return _run_hash_queries(
        PrefixHashes.common_extension, text, other, positions, pa.int64(), "bigint"
    )


def _compare_hashes(hashes: PrefixHashes, other: PrefixHashes) -> tuple:
    min_len, max_len = sorted([hashes.size, other.size])
    prefix_len = hashes.common_extension(0, other, 0)
    suffix_len = min(
        hashes.common_extension(hashes.size, other, other.size, backwards=True),
        min_len - prefix_len,
    )
    return (
        other.size,
        other.fingerprint(),
        prefix_len,
        suffix_len,
        (prefix_len + suffix_len) / max_len if max_len else 1.0,
    )


def _run_hash_queries(
    method: Callable,
    text: ColumnOrName,
    other: ColumnOrName,
    queries: ColumnOrName,
    result_type: pa.DataType,
    ddl: str,
) -> Column:
    """Hash both texts once per row, then evaluate ``method`` for each element of ``queries``."""

    def query_row(
        left: pa.Scalar, right: pa.Scalar, row_queries: pa.Scalar
    ) -> list | None:
        if not row_queries.is_valid:
            return None
        left, right = PrefixHashes(left.as_py()), PrefixHashes(right.as_py())
        query_args = [
            list(query.values()) if query else [None] for query in row_queries.as_py()
        ]
        return [
            None if None in args else method(left, args[0], right, *args[1:])
            for args in query_args
        ]

    def query_batch(
        left: pa.Array, right: pa.Array, batch_queries: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(map(query_row, left, right, batch_queries)), pa.list_(result_type)
        )

    return arrow_udf(query_batch, f"array<{ddl}>")(
        text_or_empty(text), text_or_empty(other), queries
    )
