"""Byte-level BPE encoding and decoding with a tokenizer in the JSON format of the ``tokenizers`` library.

Each word starts as a doubly linked list of bytes. A min-heap holds the merge rank of every adjacent
pair; the lowest rank is merged first, and entries invalidated by earlier merges are skipped when
popped. This takes ``O(n log n)`` time for a word of length ``n``. Each task encodes a distinct word
once, and Arrow copies its token ids to all occurrences.
"""

from __future__ import annotations

import json
from array import array
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from macadam.functions.columns import ColumnOrName
from macadam.kernels.arrays import to_list_array
from macadam.llm.batches import (
    to_python_list,
    to_struct_array,
    unflatten_bytes,
    flatten_bytes,
    map_column,
)
from macadam.llm.frames import text_or_empty, expand_struct

# Byte-level pre-tokenization pattern. Merges never cross the boundaries of the words it matches.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lookup table of the UTF-8 lead bytes that can never start a whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Approximate memory limit of each task's token id cache.
_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_BYTES = 120


@dataclass(frozen=True)
class BytePairTokenizer:
    """A BPE vocabulary and its ranked merges. Sent to every executor, and about the size of its source file.

    Attributes:
        tokens: The bytes of each token, indexed by id.
        byte_ids: The token id of each single byte.
        merges: ``(left, right, merged)`` ids, ordered by rank.
        special_ids: The ids of special tokens, which are always encoded as a single token.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokenizer from a JSON file on the driver.

        Raises:
            ValueError: If the file does not define a plain byte-level BPE tokenizer.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = config["model"]["vocab"]
        raw_merges = config["model"]["merges"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        return cls(
            tokens=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[
                vocabulary[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            merges=np.array(merges, np.int64).reshape(-1, 3),
            special_ids=special_ids,
        )

    def encode(self, documents: DataFrame, verify: bool = False) -> DataFrame:
        """Tokenize ``text`` and add or replace ``token_ids``. No extra tokens, truncation or padding are applied.

        Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved
        and empty input gives empty output. With ``verify``, the ids are also decoded, and the job fails
        unless every text round-trips.
        """

        def make_encode_fn() -> Callable[[pa.Array], pa.ListArray]:
            encoder, decoder = _Encoder(self), _Decoder(self)

            def encode_batch(texts: pa.Array) -> pa.ListArray:
                ids = encoder.encode(texts)
                if verify and not decoder.decode(ids).cast(texts.type).equals(texts):
                    raise ValueError(
                        "The tokenizer does not decode its own ids to the text that they came from"
                    )
                return ids

            return encode_batch

        return documents.withColumn(
            "token_ids", map_column(text_or_empty("text"), make_encode_fn, "array<int>")
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace ``decoded_text``, the concatenated vocabulary strings of each row's ``token_ids``.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        ids = coalesce("token_ids", F.array())
        return encoded_df.withColumn(
            "decoded_text", map_column(ids, lambda: _Decoder(self).decode, "string")
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in a single step, using one Python worker instead of two.

        Adds or replaces ``packed_ids``, the ids as little-endian unsigned 32-bit integers, and ``decoded_text``.
        """

        def make_round_trip_fn() -> Callable[[pa.Array], pa.StructArray]:
            encoder, decoder = _Encoder(self), _Decoder(self)

            def round_trip_batch(texts: pa.Array) -> pa.StructArray:
                ids = encoder.encode(texts)
                packed = unflatten_bytes(
                    ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
                )
                return to_struct_array(
                    packed_ids=packed, decoded_text=decoder.decode(ids)
                )

            return round_trip_batch

        schema = "packed_ids binary, decoded_text string"
        return expand_struct(
            documents, map_column(text_or_empty("text"), make_round_trip_fn, schema)
        )

    def count_tokens(self, text: ColumnOrName) -> Column:
        """Return the number of tokens that :meth:`encode` produces for ``text``."""
        return map_column(text_or_empty(text), lambda: _Encoder(self).count, "bigint")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(map(model.get, unsupported_options))
        )
        and not any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in config.get("added_tokens", [])
        )
    )


class _Encoder(dict):
    """Per-task encoder that also acts as a cache from text chunks to their packed token ids."""

    def __init__(self, tokenizer: BytePairTokenizer):
        left_ids, right_ids, self.merged = tokenizer.merges.T.tolist()
        # A pair's rank is ranks[left][right]. Symbols that start no pair, including -1, share one empty dict.
        ranks_by_left, empty_ranks = defaultdict(dict), {}
        for rank, (left, right) in enumerate(zip(left_ids, right_ids, strict=True)):
            ranks_by_left[left][right] = rank
        self.ranks = [
            ranks_by_left.get(symbol, empty_ranks)
            for symbol in range(len(tokenizer.tokens) + 1)
        ]
        self.byte_ids = tokenizer.byte_ids
        self.special_ids = tokenizer.special_ids
        special_pattern = "|".join(
            map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self.split_specials = regex.compile(f"({special_pattern or '(?!)'})").split
        self.find_words = regex.compile(_WORD_PATTERN).findall
        self.room = _CACHE_BYTES

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        # A space followed by non-whitespace always starts a word, so chunks split there encode independently.
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[_IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = unflatten_bytes(data, boundaries).dictionary_encode()
        packed = pa.array(
            list(map(self.__getitem__, to_python_list(chunks.dictionary))), pa.binary()
        )
        ids, byte_offsets = flatten_bytes(packed.take(chunks.indices))
        return to_list_array(
            ids.view(np.int32),
            np.diff(byte_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pc.list_value_length(self.encode(texts)).cast(pa.int64())

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if text in self.special_ids:
            packed = array("i", [self.special_ids[text]]).tobytes()
        elif len(words := self._split(text)) == 1:
            packed = array("i", self._merge(chunk)).tobytes()
        else:
            packed = b"".join([self[word.encode()] for word in words])
        if self.room > 0:
            self[chunk] = packed
            self.room -= _CACHE_ENTRY_BYTES + len(chunk) + len(packed)
        return packed

    def _split(self, text: str) -> list[str]:
        for special_token in self.special_ids:
            if special_token in text:
                return self.split_specials(text)
        return [text] if text.removeprefix(" ").isalpha() else self.find_words(text)

    def _merge(self, word: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked pair, leftmost first on ties, until no merge applies."""
        ranks = self.ranks
        merged_ids = self.merged
        byte_ids = self.byte_ids
        size = len(word)
        # -1 is the sentinel for both ends of the linked list, and the tombstone for merged-away symbols.
        symbols = [byte_ids[byte] for byte in word] + [-1]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        # Heap entries are packed as rank * size + position, since ints compare faster than tuples.
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry // size, entry % size
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbol = symbols[left] = merged_ids[rank]
            symbols[right] = -1
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(symbol)) is not None:
                heappush(heap, rank * size + prev_pos)
            if (rank := ranks[symbol].get(symbols[next_pos])) is not None:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol >= 0]


class _Decoder:
    def __init__(self, tokenizer: BytePairTokenizer):
        self.unknown = len(tokenizer.tokens)
        self.strings = pa.array([*tokenizer.tokens, b""], pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, byte_offsets = flatten_bytes(
            self.strings.take(
                np.where(ids < 0, self.unknown, np.minimum(ids, self.unknown))
            )
        )
        offsets = id_lists.offsets.to_numpy()
        texts = to_python_list(
            unflatten_bytes(data, byte_offsets[offsets - offsets[0]])
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
