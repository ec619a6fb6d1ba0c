"""Exact substring deduplication of a corpus using a partitioned suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* is its minimizer: the minimum hash
of the shorter q-grams it contains. Equal windows have equal anchors, so suffixes can be partitioned by anchor
and each partition sorted independently. Consecutive windows with the same anchor are shuffled together as one
*piece* of text. A piece whose anchor is unique cannot contain a repeat and is filtered out before that shuffle.

Each task sorts the suffixes of its pieces by bucket-pointer refinement. A window is repeated if its final
bucket has more than one member. An anchor with too many pieces for one block is salted into chunks, and
buckets are then merged across chunks by a 128-bit fingerprint of their bytes.

Repeated word sequences are found the same way, after replacing each word with a fixed-width hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    length,
    lit,
    substring,
    transform,
    when,
    zip_with,
)

from macadam.kernels.arrays import expand_ranges, values
from macadam.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    is_run_start,
    map_column,
    run_starts,
)
from macadam.llm.frames import (
    merge_spans,
    total_span_length,
    store,
    materialize_with_row_ids,
    text_or_empty,
    join_row_results,
)
from macadam.llm.suffix_buckets import MAX_BLOCK_BYTES, sort_suffixes
from macadam.llm.words import (
    HASH_MULTIPLIER,
    NON_SPACE,
    hash_words,
    rolling_extreme,
    split_words,
    valid_window_mask,
)
from macadam.operators.skew import lookup
from macadam.scratch import discard
from macadam.session import get_shuffle_partitions

MIN_BYTES = 400
CHUNK_BYTES = 1 << 18

_MAX_WINDOW_BYTES = 10_000
_HASH_BYTES = 8
# Number of windows hashed at a time, regardless of text length.
_SCAN_WINDOWS = 1 << 16
# Record emitted by a chunk for each bucket: its fingerprint and the location of its only window.
_BUCKET_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("row", "<i8"), ("start", "<i4")]
)
# Sentinel value of ``start`` for a bucket that is already known to be repeated.
_RESOLVED = -1

_PIECES_SCHEMA = "row bigint, anchor bigint, start int, length int, recurs boolean"
_SPANS_SCHEMA = "row bigint, start bigint, stop bigint"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` bytes long and occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches are computed
    on the original input and never cross text boundaries. ``chunk_bytes`` is the approximate maximum number of
    bytes sorted at once and does not affect the result.

    Adds or replaces ``n_bytes``, ``removed_spans`` (maximal half-open ranges of UTF-8 bytes), ``n_removed``,
    ``kept_bytes`` and ``kept_text``. ``kept_text`` also drops any character split by a span boundary. Each row is
    treated as a separate text, so duplicate rows match each other and no ID column is required. A null text has
    zero bytes and stays null. Texts are never truncated, and an empty input produces an empty result.

    A repeated passage of many short words may fall below ``min_bytes``. To report these too, set ``min_words`` to
    add ``n_repeated_words``: the number of input words covered by a sequence of ``min_words`` words that occurs
    more than once. Texts are tokenized on ASCII whitespace, with ASCII letters lowercased. This requires a second
    pass over the corpus and does not affect what is removed.
    """
    if (
        not 1 <= min_bytes <= _MAX_WINDOW_BYTES
        or not 1 <= chunk_bytes <= MAX_BLOCK_BYTES // 7
    ):
        raise ValueError(
            f"min_bytes must be 1 to {_MAX_WINDOW_BYTES}, and chunk_bytes 1 to {MAX_BLOCK_BYTES // 7}"
        )
    if min_words is not None and not 1 <= min_words <= _MAX_WINDOW_BYTES // _HASH_BYTES:
        raise ValueError(f"min_words must be 1 to {_MAX_WINDOW_BYTES // _HASH_BYTES}")
    indexed_df, row_id_col = materialize_with_row_ids(documents)
    texts = indexed_df.select(col(row_id_col).alias("row"), "text")
    data = coalesce(col("text").cast("binary"), lit(b""))
    results = _find_repeated_spans(texts, data, min_bytes, chunk_bytes).toDF(
        "row", "removed_spans"
    )
    spans = coalesce("removed_spans", array())
    output_columns = {
        "removed_spans": spans,
        "n_bytes": length(data).cast("bigint"),
        "n_removed": total_span_length(spans),
        "kept_bytes": _remove_spans(data, spans),
        "kept_text": when(
            col("text").isNotNull(),
            _remove_spans(data, spans, whole_characters=True).cast("string"),
        ),
    }
    if min_words is not None:
        results = results.join(
            _count_repeated_words(texts, min_words, chunk_bytes), "row", "full"
        )
        output_columns["n_repeated_words"] = coalesce("n_repeated_words", lit(0))
    return join_row_results(indexed_df, row_id_col, results).withColumns(output_columns)


def _count_repeated_words(
    texts: DataFrame, min_words: int, chunk_bytes: int
) -> DataFrame:
    """Return ``(row, n_repeated_words)`` for the texts ``(row, text)`` that contain a repeated word sequence."""
    hashes = map_column(text_or_empty("text"), lambda: _word_hashes, "binary")
    spans = _find_repeated_spans(texts, hashes, min_words * _HASH_BYTES, chunk_bytes)
    # Hashes of different words can share a prefix or suffix, so a span may partially cover adjacent words.
    word_count_expr = f"span.stop div {_HASH_BYTES} - (span.start + {_HASH_BYTES - 1}) div {_HASH_BYTES}"
    return spans.selectExpr(
        "row",
        f"aggregate(spans, 0L, (total, span) -> total + {word_count_expr}) AS n_repeated_words",
    )


def _word_hashes(texts: pa.Array) -> pa.BinaryArray:
    """Return the concatenated word hashes of each text."""
    words, offsets = split_words(texts, NON_SPACE)
    return unflatten_bytes(hash_words(words), offsets)


def _find_repeated_spans(
    texts: DataFrame, data: Column, min_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Return ``(row, spans)`` for the texts ``(row, text)`` whose ``data`` bytes contain a repeated window."""
    pieces = store(
        texts.select("row", data.alias("data"))
        .filter(length("data") >= min_bytes)
        .mapInArrow(partial(_split_into_pieces, min_bytes), _PIECES_SCHEMA)
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(
            expr(
                f"if(count(*) > 1 OR bool_or(recurs), ceil(sum(length) / {chunk_bytes}), 0) AS chunks"
            )
        )
        .filter("chunks > 0")
    )
    candidate_pieces = store(
        lookup(pieces.drop("recurs"), repeated_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("row")
        .agg(expr("collect_list(struct(anchor, chunks, start, length)) AS pieces"))
    )
    discard(pieces)
    chunk_results = store(
        texts.join(candidate_pieces, "row")
        .withColumn("data", data)
        .selectExpr("row", "data", "inline(pieces)")
        .selectExpr(
            "row",
            "anchor",
            "chunks",
            "start",
            "substring(data, start + 1, length) AS data",
        )
        .withColumn(
            "chunk", expr("xxhash64(anchor, pmod(xxhash64(row, start), chunks))")
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(
            partial(_sort_chunks, min_bytes, chunk_bytes),
            f"{_SPANS_SCHEMA}, shard bigint, buckets binary",
        )
    )
    cross_chunk_spans = (
        chunk_results.select("shard", "buckets")
        .filter("shard IS NOT NULL")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_merge_buckets, min_bytes), _SPANS_SCHEMA)
    )
    within_chunk_spans = chunk_results.select("row", "start", "stop").filter(
        "row IS NOT NULL"
    )
    spans = store(merge_spans(within_chunk_spans.unionByName(cross_chunk_spans), "row"))
    discard(candidate_pieces, chunk_results)
    return spans


def _split_into_pieces(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces by anchor. ``recurs`` is true if the anchor may occur more than once in its piece."""
    gram_bytes = max(min_bytes // 3, 1)
    grams_per_window = min_bytes - gram_bytes + 1
    powers = np.cumprod(np.full(_SCAN_WINDOWS + min_bytes, HASH_MULTIPLIER))
    inverse_powers = np.cumprod(
        np.full(len(powers), pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
    )
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch.column("data"))
        anchor_runs = []
        for scan_start in range(0, len(data) - min_bytes + 1, _SCAN_WINDOWS):
            segment = data[scan_start : scan_start + _SCAN_WINDOWS + min_bytes - 1]
            prefix_sums = np.cumulative_sum(
                segment * powers[: len(segment)], include_initial=True
            )
            gram_hashes = (
                prefix_sums[gram_bytes:] - prefix_sums[:-gram_bytes]
            ) * inverse_powers[: len(prefix_sums) - gram_bytes]
            gram_hashes = (gram_hashes ^ gram_hashes >> 32) * HASH_MULTIPLIER
            is_valid = valid_window_mask(
                offsets - scan_start, min_bytes, len(gram_hashes) - grams_per_window + 1
            )
            starts, *run_fields = _find_anchor_runs(
                gram_hashes, is_valid, grams_per_window
            )
            anchor_runs.append((starts + scan_start, *run_fields))
        starts, window_counts, anchors, recurs = map(
            np.concatenate, zip(*anchor_runs, strict=True)
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "row": batch.column("row").take(text_indices),
                "anchor": anchors.view(np.int64),
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "length": (window_counts + min_bytes - 1).astype(np.int32),
                "recurs": recurs,
            }
        )


def _find_anchor_runs(
    gram_hashes: np.ndarray, is_valid: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length and anchor of each run of up to ``width`` windows, and whether the anchor recurs."""
    anchors = rolling_extreme(np.minimum, gram_hashes, width)
    starts = np.flatnonzero(is_run_start(anchors) | is_run_start(is_valid))
    starts, lengths = (
        starts[is_valid[starts]],
        np.diff(starts, append=len(anchors))[is_valid[starts]],
    )
    run_ids, part_ids = expand_ranges(
        np.zeros_like(starts), (lengths + width - 1) // width
    )
    starts = starts[run_ids] + part_ids * width
    lengths = np.minimum(lengths[run_ids] - part_ids * width, width)
    minimizers = np.sort(
        gram_hashes[
            gram_hashes
            == rolling_extreme(np.maximum, np.pad(anchors, width - 1), width)
        ]
    )
    occurrences = np.searchsorted(
        minimizers, anchors[starts], "right"
    ) - np.searchsorted(minimizers, anchors[starts])
    return starts, lengths, anchors[starts], occurrences > 1


def _sort_chunks(
    min_bytes: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in each chunk, plus bucket records for anchors salted across multiple chunks."""
    for block in _rebatch_by_chunk(batches, chunk_bytes):
        encoded = block.column("data").dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, offsets = flatten_bytes(encoded.dictionary)
        _, pointers = sort_suffixes(data, min_bytes)

        window_codes, window_starts = expand_ranges(
            offsets[:-1], np.diff(offsets) - min_bytes + 1
        )
        buckets = pointers[window_starts]
        local_offsets = window_starts - offsets[window_codes]
        is_repeated = (
            np.bincount(buckets, np.bincount(codes)[window_codes])[buckets] > 1
        )
        # All windows in a piece overlap, so its first and last repeated windows bound a single span.
        first = np.minimum.reduceat(
            np.where(is_repeated, local_offsets, min_bytes), run_starts(window_codes)
        )[codes]
        last = np.maximum.reduceat(
            np.where(is_repeated, local_offsets, -1), run_starts(window_codes)
        )[codes]
        row_ids = values(block, "row")
        starts = values(block, "start")
        chunk_counts = values(block, "chunks")
        spans = pa.table(
            {"row": row_ids, "start": starts + first, "stop": starts + last + min_bytes}
        ).filter(last >= 0)

        piece_indices = np.unique(codes, return_index=True)[1][window_codes]
        salted_indices = np.flatnonzero(chunk_counts[piece_indices] > 1)
        salted_indices = np.sort(
            salted_indices[np.unique(buckets[salted_indices], return_index=True)[1]]
        )
        records = _fingerprint_buckets(
            data.tobytes(), window_starts[salted_indices], min_bytes
        )
        piece_indices = piece_indices[salted_indices]
        records["row"] = row_ids[piece_indices]
        records["start"] = np.where(
            is_repeated[salted_indices],
            _RESOLVED,
            starts[piece_indices] + local_offsets[salted_indices],
        )
        shard_ids = (
            values(block, "anchor")[piece_indices]
            + records["low"].view(np.int64) % chunk_counts[piece_indices]
        )
        yield from pa.concat_tables(
            [spans, _partition_by_shard(records, shard_ids)], promote_options="default"
        ).to_batches()


def _rebatch_by_chunk(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces into blocks of complete chunks. The input must be sorted by chunk."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        chunk_starts = run_starts(values(pieces, "chunk"))
        boundaries = chunk_starts[
            is_run_start(
                flatten_bytes(pieces.column("data"))[1][chunk_starts] // block_bytes
            )
        ].tolist()
        yield from (
            pieces[start:stop]
            for start, stop in zip(boundaries, boundaries[1:], strict=False)
        )
        pending = [pieces[start:] for start in boundaries[-1:]]
    yield from pending


def _fingerprint_buckets(data: bytes, starts: np.ndarray, min_bytes: int) -> np.ndarray:
    fingerprints = b"".join(
        [
            xxhash.xxh3_128_digest(data[start : start + min_bytes])
            for start in starts.tolist()
        ]
    )
    records = np.empty(len(starts), _BUCKET_DTYPE)
    records["high"], records["low"] = (
        np.frombuffer(fingerprints, np.uint64).reshape(-1, 2).T
    )
    return records


def _partition_by_shard(records: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = run_starts(shard_ids[order])
    packed = unflatten_bytes(records.take(order), np.append(shard_starts, len(order)))
    return pa.table({"shard": shard_ids[order[shard_starts]], "buckets": packed})


def _merge_buckets(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans for windows whose bucket occurs in multiple chunks, deduplicating fingerprints incrementally."""
    pending_records = np.empty(0, _BUCKET_DTYPE)
    pending_shard_ids = np.empty(0, np.int64)
    for batch in slice_batches(batches, "buckets", 16 << 20):
        data, offsets = flatten_bytes(batch.column("buckets"))
        records = np.concatenate([pending_records, data.view(_BUCKET_DTYPE)])
        shard_ids = np.append(
            pending_shard_ids,
            np.repeat(
                values(batch, "shard"), np.diff(offsets) // _BUCKET_DTYPE.itemsize
            ),
        )
        fingerprints = np.column_stack([records["high"], records["low"]]).ravel()
        buckets = (
            unflatten_bytes(fingerprints, np.arange(0, len(fingerprints) + 1, 2))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(buckets)[buckets] > 1
        yield _windows_to_spans(
            records[is_repeated & (records["start"] != _RESOLVED)], min_bytes
        )
        records["start"][is_repeated] = _RESOLVED
        pending_indices = np.flatnonzero(shard_ids == shard_ids[-1])
        pending_indices = pending_indices[
            np.unique(buckets[pending_indices], return_index=True)[1]
        ]
        pending_records = records[pending_indices]
        pending_shard_ids = shard_ids[pending_indices]


def _windows_to_spans(windows: np.ndarray, min_bytes: int) -> pa.RecordBatch:
    order = np.lexsort([windows["start"], windows["row"]])
    row_ids = windows["row"][order]
    starts = windows["start"][order].astype(np.int64)
    first_indices = np.flatnonzero(
        is_run_start(row_ids) | (np.diff(starts, prepend=0) > min_bytes)
    )
    stops = np.maximum.reduceat(starts, first_indices) + min_bytes
    return pa.record_batch(
        {"row": row_ids[first_indices], "start": starts[first_indices], "stop": stops}
    )


def _remove_spans(
    data: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the sorted ``spans``, dropping partial UTF-8 characters if ``whole_characters``."""
    starts = array_prepend(spans.stop, lit(0).cast("bigint"))
    stops = array_append(spans.start, length(data).cast("bigint"))

    def concat_gaps(text_bytes: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            start, stop = start.cast("int"), stop.cast("int")
            if whole_characters:
                start = _character_boundary(text_bytes, start, 1)
                stop = _character_boundary(text_bytes, stop, -1)
            return substring(text_bytes, start + 1, stop - start).cast("string")

        return array_join(zip_with(starts, stops, extract_gap), "")

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per gap.
    return transform(array(data), concat_gaps)[0].cast("binary")


def _character_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the offset of the nearest UTF-8 character boundary in the given direction."""

    def boundary_or_null(offset: Column) -> Column:
        is_continuation = substring(data, offset + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when((offset == 0) | ~is_continuation, offset)

    return coalesce(
        *(boundary_or_null(position + direction * step) for step in range(4)), position
    )
