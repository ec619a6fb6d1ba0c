"""Word tokenization, and hashing of words and n-grams."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macadam.llm.batches import to_python_list, unflatten_bytes, flatten_bytes

# An odd number with evenly mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Byte lookup tables for two definitions of a word character. Both include all non-ASCII characters.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9a-z\x80-\xFF]")


def split_words(
    texts: pa.Array, byte_table: bytes
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into ASCII-lowercased words, returning a flat word array and each text's offsets into it."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word, is_word_start = _mark_words(data, offsets, byte_table)
    word_bytes = data[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def count_words(texts: pa.Array, byte_table: bytes) -> np.ndarray:
    """Count the words in each text, as tokenized by :func:`split_words`."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    _, is_word_start = _mark_words(data, offsets, byte_table)
    return np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def _mark_words(
    data: np.ndarray, offsets: np.ndarray, byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes that are inside a word and the bytes that start one."""
    in_word = np.frombuffer(data.tobytes().translate(byte_table), bool)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    return in_word, in_word & after_boundary[:-1]


def hash_vocabulary(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each input word's index into them."""
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(encoded.dictionary)), np.uint64
    )
    return hashes, encoded.indices.to_numpy()


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes, indices = hash_vocabulary(words)
    return hashes[indices]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each n-gram of ``length`` consecutive word hashes."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, length):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


def rolling_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def valid_window_mask(
    offsets: np.ndarray, window_size: int, num_positions: int
) -> np.ndarray:
    """Flag which of the first ``num_positions`` positions in concatenated texts start a window within a single text."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    bounds = np.clip(
        np.column_stack([offsets[:-1], offsets[:-1] + window_counts, offsets[1:]]),
        0,
        num_positions,
    )
    return np.repeat(
        np.tile([True, False], len(window_counts)), np.diff(bounds).ravel()
    )
