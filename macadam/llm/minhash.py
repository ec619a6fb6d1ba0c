"""MinHash signatures and an inverted-index similarity join within a size-bounded group.

Two sets agree on each coordinate of their signatures with a probability equal to their Jaccard
similarity (Broder, 1997). Similar texts therefore *collide* in many posting lists of an index from
``(coordinate, value)`` to texts. Collisions are counted as in Li, Lu and Lu (2008): only a text's short
posting lists, its *prefix*, are merged, and the long ones are probed only for the resulting candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from macadam.kernels.arrays import to_list_array, expand_ranges, values
from macadam.llm.batches import to_struct_array, is_run_start
from macadam.llm.words import NON_SPACE, hash_ngrams, hash_words, split_words

# A posting key packs the coordinate into the lowest byte of an integer and the hash value into the rest.
_COORDINATE_BITS = 8
_MAX_COORDINATES = 1 << _COORDINATE_BITS
_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 1 << 64, _MAX_COORDINATES, np.uint64) | 1
)
# Batch sizes for hashing shingles and for probing skipped posting lists.
_SHINGLE_STRIDE = 512
_LIST_STRIDE = 48


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash estimation parameters.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text forms a single shingle.
        min_percent: The minimum Jaccard similarity, in percent, for two sets to be linked.
        coordinates: The signature length.
        miss_rate: The maximum probability that a similar pair has too few collisions to be compared.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        in_range = (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and 0 < self.coordinates <= _MAX_COORDINATES
        )
        if not in_range or not 0 < self.min_collisions <= self.coordinates:
            raise ValueError(f"No threshold of collisions suits {self}")

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct 64-bit shingle hashes of each text."""
        words, offsets = split_words(texts, NON_SPACE)
        word_hashes = hash_words(words)
        ngram_hashes = hash_ngrams(word_hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(offsets.tolist()):
            if stop - start < self.shingle_words:
                sets.append(hash_ngrams(word_hashes[start:stop], max(stop - start, 1)))
            else:
                shingles = np.sort(ngram_hashes[start : stop - self.shingle_words + 1])
                sets.append(shingles[is_run_start(shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the signature of each shingle set as a row of posting keys."""
        multipliers = _MULTIPLIERS[: self.coordinates]
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_STRIDE):
                np.minimum(
                    row,
                    (shingles[start : start + _SHINGLE_STRIDE, None] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return (min_hashes >> _COORDINATE_BITS << _COORDINATE_BITS).view(
            np.int64
        ) | np.arange(self.coordinates)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        return to_struct_array(
            n_shingles=np.fromiter(map(len, sets), np.int64),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=to_list_array(
                self.signatures(sets).ravel(), np.full(len(sets), self.coordinates)
            ),
        )

    def link(self, group: pa.Table) -> pa.Table:
        """Return enough verified ``(node_a, node_b)`` edges to connect all similar texts in a group.

        Input rows are ``(node, text, prefix, component, tile)``. Texts already in the same component are not
        compared. If the group spans two tiles, only cross-tile pairs are compared.
        """
        sets = self.shingle_sets(group.column("text"))
        index = _InvertedIndex(self.signatures(sets))
        overlap_counter = _ExactOverlapCounter(sets)
        components = values(group, "component").copy()
        tiles = values(group, "tile")
        join_sides = tiles if tiles.min() < tiles.max() else np.arange(len(tiles))
        threshold, edges = self.min_collisions, []
        for probe, prefix_keys in enumerate(group.column("prefix").to_numpy()):
            is_eligible = (components != components[probe]) & (
                join_sides != join_sides[probe]
            )
            candidates = index.colliding(
                probe, prefix_keys % _MAX_COORDINATES, is_eligible, threshold
            )
            batch_size = 1
            # One edge to a component lets us skip its other members, so verify the likeliest candidates first.
            while len(candidates):
                for match in overlap_counter.similar(
                    probe, candidates[:batch_size], self.min_percent
                ).tolist():
                    if components[match] != components[probe]:
                        components[components == components[match]] = components[probe]
                        edges.append((match, probe))
                candidates = candidates[batch_size:]
                batch_size = 16 * batch_size
                candidates = candidates[components[candidates] != components[probe]]
        endpoints = values(group, "node")[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node_a": endpoints[:, 0], "node_b": endpoints[:, 1]})


class _InvertedIndex:
    """Maps each ``(coordinate, value)`` to an ascending posting list of the signatures that contain it."""

    def __init__(self, signatures: np.ndarray):
        sort_order = np.argsort(signatures, axis=None, kind="stable")
        positions = np.arange(len(sort_order))
        list_starts = np.maximum.accumulate(
            positions * is_run_start(signatures.ravel()[sort_order])
        )
        self.signatures = signatures
        self.members = sort_order // signatures.shape[1]
        self.heads = np.empty_like(signatures)
        self.earlier = np.empty_like(signatures)
        self.heads.flat[sort_order], self.earlier.flat[sort_order] = (
            list_starts,
            positions - list_starts,
        )

    def colliding(
        self, probe: int, prefix: np.ndarray, is_eligible: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return indices of eligible earlier signatures with at least ``threshold`` collisions, highest count first."""
        _, posting_positions = expand_ranges(
            self.heads[probe, prefix], self.earlier[probe, prefix]
        )
        counts = (
            np.bincount(self.members[posting_positions], minlength=len(is_eligible))
            * is_eligible
        )
        candidates = np.flatnonzero(counts)
        remaining_coords = np.delete(np.arange(self.signatures.shape[1]), prefix)
        while len(
            candidates := candidates[
                counts[candidates] + len(remaining_coords) >= threshold
            ]
        ) and len(remaining_coords):
            batch_coords = remaining_coords[:_LIST_STRIDE]
            remaining_coords = remaining_coords[_LIST_STRIDE:]
            is_collision = (
                self.signatures[candidates][:, batch_coords]
                == self.signatures[probe, batch_coords]
            )
            counts[candidates] += np.count_nonzero(is_collision, axis=1)
        return candidates[np.argsort(-counts[candidates], kind="stable")]


class _ExactOverlapCounter:
    """Computes the exact overlap between one full shingle set and many candidate sets."""

    def __init__(self, sets: list[np.ndarray]):
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self.sizes = np.fromiter(map(len, sets), np.int64)
        self.sets = np.split(
            encoded.indices.to_numpy().astype(np.intp), np.cumsum(self.sizes)[:-1]
        )
        self.in_probe = np.zeros(len(encoded.dictionary), np.int32)

    def similar(
        self, probe: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe is at least ``min_percent`` percent."""
        sizes = self.sizes[candidates]
        self.in_probe[self.sets[probe]] = 1
        shingles = np.concatenate(
            [self.sets[candidate] for candidate in candidates.tolist()]
        )
        intersection_sizes = np.add.reduceat(
            self.in_probe[shingles], np.cumsum(sizes) - sizes, dtype=np.int32
        ).astype(np.int64)
        self.in_probe[self.sets[probe]] = 0
        return candidates[
            100 * intersection_sizes
            >= min_percent * (sizes + self.sizes[probe] - intersection_sizes)
        ]
