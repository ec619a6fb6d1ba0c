"""Statistical features that distinguish prose from low-quality text in any language with space-delimited words."""

from __future__ import annotations

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from macadam.llm.batches import to_python_list, map_column, run_starts
from macadam.llm.frames import text_or_empty
from macadam.llm.words import NON_SPACE, hash_ngrams, hash_words, split_words

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "punctuation": b".,;:?'\"-()",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in _BYTE_CLASSES.values()
    ],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "compressed_size",
    "byte_concentration",
)


def with_text_features(documents: DataFrame) -> DataFrame:
    """Add or replace ``features``, computed from each row's full ``text`` in :data:`FEATURE_NAMES` order.

    The value is null if the text has no words.
    """
    return documents.withColumn(
        "features",
        map_column(
            text_or_empty("text"), lambda: _extract_batch_features, "array<float>"
        ),
    )


def _extract_batch_features(texts: pa.Array) -> pa.ListArray:
    words, offsets = split_words(texts, NON_SPACE)
    word_hashes = hash_words(words)
    compressor = zstandard.ZstdCompressor(1)
    features = [
        (
            _extract_text_features(data, word_hashes[start:stop], compressor)
            if stop > start
            else None
        )
        for data, (start, stop) in zip(
            to_python_list(texts.cast(pa.binary())),
            pairwise(offsets.tolist()),
            strict=True,
        )
    ]
    return pa.array(features, pa.list_(pa.float32()))


def _extract_text_features(
    data: bytes, word_hashes: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[float]:
    byte_frequencies = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(
        data
    )
    word_counts = np.diff(run_starts(np.sort(word_hashes)), append=len(word_hashes))
    trigrams = np.sort(hash_ngrams(word_hashes, 3))
    lines = data.splitlines()
    return [
        *(_BYTE_CLASS_MATRIX @ byte_frequencies).tolist(),
        math.log(len(word_hashes)),
        math.log(len(data) / len(word_hashes)),
        len(word_counts) / len(word_hashes),
        (word_counts.max() - 1) / len(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(word_hashes),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / len(data),
        min(len(compressor.compress(data)) / len(data), 1),
        byte_frequencies @ byte_frequencies,
    ]
