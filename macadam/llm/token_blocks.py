"""Tokenize a corpus once into blocks of whole documents, from which n-grams of any order are cheap to derive."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, StructType

from macadam.kernels.arrays import to_list_array
from macadam.llm.batches import rebatch_by_size, run_starts
from macadam.llm.frames import store, text_or_empty
from macadam.llm.shards import (
    factorize_keys,
    compress_integers,
    delta_encode,
    decompress_integers,
    delta_decode,
)
from macadam.llm.words import HASH_MULTIPLIER, NON_SPACE, hash_vocabulary, split_words

# Hashes of the start and end tokens. Vocabularies are sorted, so these are also their indices in every block.
START, END = 0, 1


@dataclass(frozen=True)
class TokenBlock:
    """Concatenated tokenized documents, each delimited by a start and an end token.

    Attributes:
        number: The block id.
        vocabulary: The sorted hashes of the block's distinct tokens.
        tokens: The vocabulary index of each token.
    """

    number: int
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> TokenBlock:
        """Deserialize a block from one output row of :func:`tokenize`."""
        block_id, vocabulary, tokens = (
            row.column(name)[0].as_py() for name in ("block", "vocabulary", "tokens")
        )
        return cls(
            block_id,
            delta_decode(vocabulary),
            decompress_integers(tokens).view(np.int64),
        )

    def grams(self, order: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token. Documents are left-padded with start tokens."""
        keys = token_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            keys = np.roll(keys, 1)
            keys *= HASH_MULTIPLIER
            keys += token_hashes
            keys[self.tokens == START] = START
        return keys

    def distinct_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys of the given order and their counts."""
        if order == 1:
            return self.vocabulary, np.bincount(self.tokens)
        keys = np.sort(self.grams(order))
        first_indices = run_starts(keys)
        return keys[first_indices], np.diff(first_indices, append=len(keys))

    def gram_positions(self, order: int) -> np.ndarray:
        """Return the index of each token's n-gram in the sorted distinct keys."""
        return self.tokens if order == 1 else factorize_keys(self.grams(order))[1]


def tokenize(
    documents: DataFrame, keep_cols: Sequence[str], block_bytes: int
) -> DataFrame:
    """Tokenize ``text`` and store one row per block of about ``block_bytes``, with ``keep_cols`` nested in ``rows``."""
    if block_bytes < 1:
        raise ValueError("A block holds at least one byte")
    texts = documents.select(
        struct(*keep_cols).alias("row"), text_or_empty("text").alias("text")
    )
    schema = StructType.fromDDL(
        "n_tokens bigint, n_words bigint, vocabulary binary, tokens binary"
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", block_bytes):
            words, offsets = split_words(batch.column("text"), NON_SPACE)
            hashes, word_indices = hash_vocabulary(words)
            vocabulary, token_ids = factorize_keys(
                np.append(hashes, np.array([START, END], np.uint64))
            )
            tokens = np.insert(
                token_ids[word_indices],
                np.repeat(offsets, 2)[1:-1],
                np.tile([START, END], len(batch)),
            )
            yield pa.record_batch(
                {
                    "n_tokens": [len(tokens) - len(batch)],
                    "n_words": [len(vocabulary)],
                    "vocabulary": [delta_encode(vocabulary)],
                    "tokens": [compress_integers(tokens)],
                    "rows": to_list_array(batch.column("row"), [len(batch)]),
                }
            )

    blocks = texts.mapInArrow(
        build_blocks, schema.add("rows", ArrayType(texts.schema["row"].dataType))
    )
    return store(blocks.withColumn("block", monotonically_increasing_id()))


def map_blocks(
    blocks: DataFrame,
    func: Callable[[TokenBlock, pa.RecordBatch], pa.RecordBatch],
    schema,
    *extra_cols: str,
) -> DataFrame:
    """Apply ``func`` to each block and its stored row, reading only the block's own columns and ``extra_cols``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        )
        return (func(TokenBlock.read(row), row) for row in rows)

    return blocks.select("block", "vocabulary", "tokens", *extra_cols).mapInArrow(
        process_batches, schema
    )
