"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram and keeps the minimum hash of each
sliding window. Two texts that share a full window select the same fingerprint for it, so no shared span
of that length is missed, while only about two in seven k-grams take part in the join.

Document fingerprints are joined with benchmark fingerprints. Each candidate is expanded from its k-gram
to the full windows that selected it, those windows are verified against the benchmark word for word, and
the matches are merged into maximal spans.

Thousands of items may start with the same instruction, and any number of documents may quote it. To avoid
that join fan-out, a match references its window's *family* (the set of items containing the window) instead
of individual items. Item ids are collected once per distinct set of families, regardless of how often or
where the windows occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    sha2,
    size,
    sort_array,
    unhex,
)

from macadam.kernels.arrays import to_list_array, expand_ranges
from macadam.llm.batches import slice_batches, is_run_start, map_column
from macadam.llm.frames import (
    merge_spans,
    total_span_length,
    store,
    text_or_empty,
    left_join_results,
)
from macadam.llm.words import (
    ALPHANUMERIC,
    count_words,
    hash_ngrams,
    hash_words,
    rolling_extreme,
    split_words,
    valid_window_mask,
)
from macadam.operators.skew import semi_join_on_keys, lookup
from macadam.scratch import discard

WINDOW_WORDS = 10

# Maximum number of 64-bit slots in the benchmark fingerprint bitmap (16 MB).
_MAX_BITMAP_SLOTS = 1 << 21
# Order-independent 128-bit hash of a set of distinct items. XOR allows partial aggregation.
_FAMILY_HASH_SQL = "struct(bit_xor(xxhash64(1, item_id)) AS high, bit_xor(xxhash64(2, item_id)) AS low) AS family"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Flag the spans of each document's ``text`` that match a window of a benchmark item ``(item_id, text)``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; matching is case-insensitive for
    A to Z only. A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.

    Adds or replaces ``n_words``, ``hit_spans`` (half-open ranges of word positions), ``n_hit``, the sorted
    ``item_ids`` and ``contaminated``. All rows are preserved, including duplicates, and texts are never
    truncated. Null or empty text has no words in either input, and an empty benchmark matches nothing.
    An item with a null id still flags spans but is omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        col("item_id").alias("key"), text_or_empty("text").alias("text")
    )
    item_windows = store(
        _expand_to_windows(_winnow_items(items, window_words)).withColumnRenamed(
            "key", "item_id"
        )
    )
    window_lengths = [
        length for (length,) in item_windows.select("length").distinct().collect()
    ]

    digest = unhex(sha2(text_or_empty("text"), 256))
    texts = documents.select(digest.alias("key"), text_or_empty("text").alias("text"))
    fingerprints = _winnow_documents(
        texts, window_lengths, _broadcast_bitmap_filter(item_windows)
    )
    candidates = semi_join_on_keys(fingerprints, item_windows, "fingerprint", "length")
    window_item_pairs = item_windows.select("window", "item_id").distinct()
    families = store(window_item_pairs.groupBy("window").agg(expr(_FAMILY_HASH_SQL)))
    matches = lookup(_expand_to_windows(candidates), families, "window")
    matches = store(
        matches.selectExpr(
            "key", "family", "start", "start + length AS stop"
        ).distinct()
    )

    matched_items = _collect_matched_items(matches, families, window_item_pairs)
    results = store(
        merge_spans(matches, "key")
        .withColumnRenamed("spans", "hit_spans")
        .join(matched_items, "key")
    )
    discard(item_windows, families, matches)
    spans = coalesce("hit_spans", array())
    n_words = map_column(text_or_empty("text"), lambda: _count_words, "bigint")
    return left_join_results(
        documents.withColumn("n_words", n_words), digest, results
    ).withColumns(
        {
            "hit_spans": spans,
            "item_ids": coalesce("item_ids", array()),
            "n_hit": total_span_length(spans),
            "contaminated": size(spans) > 0,
        }
    )


def _collect_matched_items(
    matches: DataFrame, families: DataFrame, window_item_pairs: DataFrame
) -> DataFrame:
    """Return ``(key, item_ids)`` with the items of every family that each text matched."""
    representative_windows = families.groupBy("family").agg(
        F.min("window").alias("window")
    )
    family_items = lookup(window_item_pairs, representative_windows, "window").drop(
        "window"
    )
    text_families = (
        matches.groupBy("key")
        .agg(sort_array(collect_set("family")).alias("families"))
        .withColumn("mix", expr("unhex(sha2(string(families), 256))"))
    )
    family_sets = (
        text_families.select("mix", "families")
        .distinct()
        .select("mix", explode("families").alias("family"))
    )
    items_by_set = (
        lookup(family_sets, family_items, "family")
        .groupBy("mix")
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return lookup(text_families.select("key", "mix"), items_by_set, "mix").drop("mix")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(count_words(texts, ALPHANUMERIC))


def _winnow_items(items: DataFrame, window_words: int) -> DataFrame:
    """Fingerprint each benchmark item, capping the window length at the item's word count."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            window_lengths = np.minimum(
                count_words(batch.column("text"), ALPHANUMERIC), window_words
            )
            for length in np.unique(window_lengths[window_lengths > 0]).tolist():
                yield from _compute_fingerprints(
                    batch.filter(window_lengths == length), [length]
                )

    return items.mapInArrow(winnow, _fingerprint_schema(items))


def _winnow_documents(
    texts: DataFrame, window_lengths: Sequence[int], bitmap: Broadcast
) -> DataFrame:
    """Fingerprint each text at every window length, dropping fingerprints absent from the benchmark bitmap."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield from _compute_fingerprints(
                batch, window_lengths, partial(_is_in_bitmap, bitmap.value)
            )

    return texts.mapInArrow(winnow, _fingerprint_schema(texts))


def _fingerprint_schema(texts: DataFrame) -> str:
    key_type = texts.schema["key"].dataType.simpleString()
    return f"key {key_type}, fingerprint bigint, length bigint, start bigint, context array<string>"


def _compute_fingerprints(
    batch: pa.RecordBatch, window_lengths: Sequence[int], prefilter=None
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same fingerprint, with the words the run spans."""
    words, offsets = split_words(batch.column("text"), ALPHANUMERIC)
    hashes = hash_words(words)
    for length in window_lengths:
        ngram_size = (length + 1) // 2
        min_hashes = rolling_extreme(
            np.minimum, hash_ngrams(hashes, ngram_size), length - ngram_size + 1
        )
        window_starts = np.flatnonzero(
            valid_window_mask(offsets, length, len(min_hashes))
        )
        row_indices = np.repeat(
            np.arange(len(batch)), np.maximum(np.diff(offsets) - length + 1, 0)
        )
        run_starts = np.flatnonzero(
            is_run_start(min_hashes[window_starts]) | is_run_start(row_indices)
        )
        sizes = np.diff(run_starts, append=len(window_starts)) + length - 1
        if prefilter:
            mask = prefilter(min_hashes[window_starts[run_starts]])
            run_starts, sizes = run_starts[mask], sizes[mask]
        yield pa.record_batch(
            {
                "key": batch.column("key").take(row_indices[run_starts]),
                "fingerprint": min_hashes[window_starts[run_starts]].view(np.int64),
                "length": np.full(len(run_starts), length),
                "start": window_starts[run_starts] - offsets[row_indices[run_starts]],
                "context": to_list_array(
                    words.take(expand_ranges(window_starts[run_starts], sizes)[1]).cast(
                        pa.string()
                    ),
                    sizes,
                ),
            }
        )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    windows_sql = "transform(sequence(1, int(size(context) - length + 1)), i -> array_join(slice(context, i, length), ' '))"
    exploded = fingerprints.selectExpr(
        "* EXCEPT (context)", f"posexplode({windows_sql}) AS (shift, window)"
    )
    return exploded.selectExpr(
        "key", "fingerprint", "length", "start + shift AS start", "window"
    )


def _broadcast_bitmap_filter(item_windows: DataFrame) -> Broadcast:
    """Broadcast a bitmap with one bit set per fingerprint.

    It only prunes the join input, so false positives do not affect the result.
    """
    n_slots = min(max(4 * item_windows.count(), 1), _MAX_BITMAP_SLOTS)
    slots = (
        item_windows.groupBy(
            expr(f"shiftrightunsigned(fingerprint, 6) % {n_slots} AS slot")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_slots, np.int64)
    bitmap[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _is_in_bitmap(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return (
        bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63) & 1
    ).astype(bool)
