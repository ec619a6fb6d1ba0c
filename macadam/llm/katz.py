"""An n-gram language model with Katz backoff, stored in partitioned tables.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended per document. Each
order has a table of all its n-grams, partitioned by a 64-bit hash of the whole n-gram, so even the most
frequent word or context is spread across all shards. Nothing is pruned, and no table is broadcast.

Fitting aggregates the per-block counts by shard and returns the totals to the blocks, which then emit
the backoff weight terms for each context. Scoring looks up the counts and weights of a block's n-grams
in the shards, and evaluates the recursion in :mod:`macadam.llm.discounting` for every token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from macadam.kernels.arrays import with_columns
from macadam.llm.discounting import Discounts, count_of_counts, log_backoff
from macadam.llm.frames import (
    PARQUET_OPTIONS,
    read_summary,
    store,
    union_all,
    write_summary,
)
from macadam.llm.shards import (
    PACKET_SCHEMA,
    to_records,
    factorize_keys,
    compress_integers,
    delta_encode,
    decode_packets,
    build_responses,
    encode_packets,
    assign_shards,
    decompress_integers,
    delta_decode,
)
from macadam.llm.token_blocks import END, START, TokenBlock, map_blocks, tokenize
from macadam.scratch import discard

BLOCK_BYTES = 6 << 20

# Assumed token size, used to size shards so that each receives about as many n-grams as a block holds.
_BYTES_PER_TOKEN = 6
# The largest shuffles are split into this many sequential passes, reducing peak scratch space by that factor.
_NUM_PASSES = 4

_LOOKUP_DTYPE = np.dtype([("key", "<u8")])
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_BACKOFF_TERMS_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "<u4"), ("freed", "<f4"), ("covered", "<f8")]
)
_ENTRY_DTYPE = np.dtype([("count", "<i8"), ("backoff", "<f4")])

_TABLE_SCHEMA = "shard bigint, keys binary, counts binary, backoffs binary"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    Attributes:
        tables: One table per order, starting at 1, with a row of n-gram keys, counts and backoff weights per shard.
        shards: The number of shards in each table.
        discounts: The Good-Turing discounts and the corpus totals.
    """

    tables: list[DataFrame]
    shards: list[int]
    discounts: Discounts

    @classmethod
    def fit(
        cls, documents_df: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
    ) -> KatzModel:
        """Fit a model on the full ``text`` of every row, including duplicates. Null text is treated as empty.

        A model fit on an empty table has an empty vocabulary and scores every text as 0. ``block_bytes`` is the
        approximate amount of text that a task processes at once.
        """
        with cls._fitting(
            documents_df.select("text", lit(0).alias("id")), order, ["id"], block_bytes
        ) as (model, _):
            return model

    @classmethod
    def fit_and_score(
        cls,
        documents_df: DataFrame,
        order: int = 3,
        keep_cols: Sequence[str] = ("doc_id",),
        block_bytes: int = BLOCK_BYTES,
    ) -> tuple[KatzModel, DataFrame]:
        """Run :meth:`fit` and :meth:`score` on the same documents, reusing the counts fetched during fitting."""
        with cls._fitting(documents_df, order, keep_cols, block_bytes) as (
            model,
            block_counts_df,
        ):
            discounts = model.discounts

            def compute_scores(
                block: TokenBlock, row: pa.RecordBatch
            ) -> pa.RecordBatch:
                return _score_block(
                    discounts, block, row, _read_stored_counts(block, row, order), {}
                )

            return model, store(
                _flatten_scores(
                    map_blocks(
                        block_counts_df,
                        compute_scores,
                        _build_scored_schema(block_counts_df),
                        "rows",
                        *_count_columns(order),
                    )
                )
            )

    @classmethod
    @contextmanager
    def _fitting(
        cls,
        documents_df: DataFrame,
        order: int,
        keep_cols: Sequence[str],
        block_bytes: int,
    ) -> Iterator[tuple[KatzModel, DataFrame]]:
        """Yield the fitted model and the training blocks with their counts. The blocks are discarded on exit."""
        if order < 1:
            raise ValueError("The order is at least 1")
        blocks_df = tokenize(documents_df, keep_cols, block_bytes)
        totals_df = blocks_df.selectExpr(
            "count(*)", "coalesce(sum(n_words), 0)", "coalesce(sum(n_tokens), 0)"
        )
        num_blocks, num_words, num_tokens = totals_df.first()
        shard_counts = [
            max(math.ceil(num_records * _BYTES_PER_TOKEN / block_bytes), 1)
            for num_records in [num_words] + [num_tokens] * (order - 1)
        ]

        ngram_count_dfs = [
            _count_ngrams(blocks_df, n, shard_counts[n - 1], is_top=n == order)
            for n in range(1, order + 1)
        ]
        discounts = Discounts.estimate(
            num_tokens, [_sum_count_of_counts(df) for df in ngram_count_dfs]
        )
        block_count_dfs = _with_counts(
            blocks_df,
            ngram_count_dfs,
            passes=min(max(num_blocks, 1), shard_counts[-1], _NUM_PASSES),
        )
        discard(blocks_df, *ngram_count_dfs[:-1])

        lower_order_dfs = [
            _compute_backoff_weights(
                union_all(block_count_dfs), n, shard_counts[n - 1], discounts
            )
            for n in range(order - 1, 0, -1)
        ]
        top_order_df = (
            ngram_count_dfs[-1]
            .filter("block IS NULL")
            .selectExpr("shard", "keys", "counts", "binary(NULL) AS backoffs")
        )
        yield cls(
            [*reversed(lower_order_dfs), top_order_df], shard_counts, discounts
        ), union_all(block_count_dfs)
        discard(*block_count_dfs)

    def score(
        self,
        documents_df: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Score the full ``text`` of every row. Null or empty text is scored as just the end token.

        Returns ``keep_cols`` plus ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10
        probability) and ``base_score`` (the same under an add-half unigram model). These overwrite any ``keep_cols``
        of the same name. Duplicate rows are each scored, and an empty input gives an empty output.
        """
        blocks_df = tokenize(documents_df, keep_cols, block_bytes)
        discounts = self.discounts
        orders = range(1, len(self.tables) + 1)
        response_dfs = [
            _look_up_ngrams(blocks_df, n, self.tables[n - 1], self.shards[n - 1])
            for n in orders
        ]

        def compute_scores(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock.read(row)
            counts = {}
            backoffs = {}
            for order in orders:
                entries = _decode_responses(responses, order, _ENTRY_DTYPE)
                positions = block.gram_positions(order)
                counts[order], backoffs[order] = (
                    entries["count"][positions],
                    entries["backoff"][positions],
                )
            return pa.table(_score_block(discounts, block, row, counts, backoffs))

        cogrouped = blocks_df.groupBy("block").cogroup(
            _union_responses(response_dfs).groupBy("block")
        )
        return _flatten_scores(
            cogrouped.applyInArrow(compute_scores, _build_scored_schema(blocks_df))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        for order, table_df in enumerate(self.tables, 1):
            table_df.write.options(**PARQUET_OPTIONS).parquet(
                f"{path}/grams/order={order}"
            )
        summary = {"shards": self.shards, "discounts": asdict(self.discounts)}
        write_summary(self.tables[0].sparkSession, summary, f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        summary = read_summary(spark, f"{path}/summary")
        table_paths = [
            f"{path}/grams/order={order}"
            for order in range(1, len(summary["shards"]) + 1)
        ]
        tables = [
            spark.read.schema(_TABLE_SCHEMA).parquet(table_path)
            for table_path in table_paths
        ]
        return cls(tables, summary["shards"], Discounts(**summary["discounts"]))


def _count_ngrams(
    blocks_df: DataFrame, order: int, num_shards: int, is_top: bool
) -> DataFrame:
    """Materialize corpus-wide n-gram counts as responses to the blocks, plus one summary row per shard.

    The summary row has a null ``block`` and holds the shard's count-of-counts. For the highest order, which
    needs no backoff weights, it also holds the shard's n-gram table.
    """

    def count_block(block: TokenBlock, _: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = block.distinct_grams(order)
        return encode_packets(
            block.number, to_records(key=keys, count=counts.astype("<u4")), num_shards
        )

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        records = decode_packets(packets, _COUNT_DTYPE)
        keys, group_ids = factorize_keys(records["key"].copy())
        counts = np.bincount(group_ids, records["count"]).astype(np.int64)
        summary_row = {
            "shard": packets.column("shard")[:1],
            "spectrum": [count_of_counts(counts[keys != START])],
            "keys": [delta_encode(keys) if is_top else b""],
            "counts": [compress_integers(counts) if is_top else b""],
        }
        return pa.concat_tables(
            [
                build_responses(packets, _COUNT_DTYPE, counts[group_ids]),
                pa.table(summary_row),
            ],
            promote_options="default",
        )

    schema = f"{PACKET_SCHEMA}, spectrum array<bigint>, keys binary, counts binary"
    return store(
        map_blocks(blocks_df, count_block, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
    )


def _sum_count_of_counts(ngram_counts_df: DataFrame) -> list[int]:
    indices = range(len(count_of_counts(np.empty(0, np.int64))))
    return list(
        ngram_counts_df.selectExpr(
            *(f"coalesce(sum(spectrum[{i}]), 0)" for i in indices)
        ).first()
    )


def _with_counts(
    blocks_df: DataFrame, ngram_count_dfs: Sequence[DataFrame], passes: int
) -> list[DataFrame]:
    """Materialize the blocks with the corpus counts of each word and of the longer n-grams ending at each token."""
    count_cols = _count_columns(len(ngram_count_dfs))

    def attach_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = TokenBlock.read(row)
        compressed_counts = {}
        for order, name in enumerate(count_cols, 1):
            counts = _decode_responses(responses, order, np.dtype("<i8"))
            compressed_counts[name] = [
                compress_integers(
                    counts if order == 1 else counts[block.gram_positions(order)]
                )
            ]
        return with_columns(row, **compressed_counts)

    schema = StructType(
        [
            *blocks_df.schema,
            *StructType.fromDDL(", ".join(f"{name} binary" for name in count_cols)),
        ]
    )
    pass_filters = [
        f"pmod(xxhash64(block), {passes}) = {pass_index}"
        for pass_index in range(passes)
    ]
    grouped_pairs = [
        [
            df.filter(pass_filter).groupBy("block")
            for df in (blocks_df, _union_responses(ngram_count_dfs))
        ]
        for pass_filter in pass_filters
    ]
    return [
        store(blocks.cogroup(responses).applyInArrow(attach_counts, schema))
        for blocks, responses in grouped_pairs
    ]


def _count_columns(order: int) -> list[str]:
    return [f"counts_{n}" for n in range(1, order + 1)]


def _read_stored_counts(
    block: TokenBlock, row: pa.RecordBatch, order: int
) -> dict[int, np.ndarray]:
    counts = [
        decompress_integers(row.column(name)[0].as_py()).view(np.int64)
        for name in _count_columns(order)
    ]
    return dict(enumerate([counts[0][block.tokens], *counts[1:]], 1))


def _compute_backoff_weights(
    block_counts_df: DataFrame, order: int, num_shards: int, discounts: Discounts
) -> DataFrame:
    """Materialize a lower-order table, including each n-gram's backoff weight when used as a context."""
    num_passes = 1 if order == 1 else min(num_shards, _NUM_PASSES)

    def emit_backoff_terms(
        pass_index: int, block: TokenBlock, row: pa.RecordBatch
    ) -> pa.RecordBatch:
        keys = block.grams(order)
        positions = np.flatnonzero(
            assign_shards(keys, num_shards) * num_passes // num_shards == pass_index
        )
        keys, group_ids = (
            (block.vocabulary, block.tokens)
            if order == 1
            else factorize_keys(keys[positions])
        )
        has_next = block.tokens[positions] != END
        freed_mass, covered_mass = discounts.backoff_terms(
            order + 1,
            positions[has_next] + 1,
            _read_stored_counts(block, row, order + 1),
        )
        records = to_records(
            key=keys,
            count=np.bincount(group_ids).astype("<u4"),
            freed=np.bincount(group_ids[has_next], freed_mass, len(keys)).astype("<f4"),
            covered=np.bincount(group_ids[has_next], covered_mass, len(keys)).astype(
                "<f8"
            ),
        )
        return encode_packets(block.number, records, num_shards)

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        records = decode_packets(packets, _BACKOFF_TERMS_DTYPE)
        keys, group_ids = factorize_keys(records["key"].copy())
        counts, freed_mass, covered_mass = (
            np.bincount(group_ids, records[name])
            for name in ("count", "freed", "covered")
        )
        backoffs = (
            log_backoff(counts, freed_mass, covered_mass).astype("<f4").view("<u4")
        )
        encoded_columns = {
            "keys": [delta_encode(keys)],
            "counts": [compress_integers(counts)],
            "backoffs": [compress_integers(backoffs)],
        }
        return pa.table({"shard": packets.column("shard")[:1], **encoded_columns})

    packet_dfs = (
        map_blocks(
            block_counts_df,
            partial(emit_backoff_terms, pass_index),
            PACKET_SCHEMA,
            *_count_columns(order + 1),
        )
        for pass_index in range(num_passes)
    )
    return union_all(
        store(packets_df.groupBy("shard").applyInArrow(aggregate_shard, _TABLE_SCHEMA))
        for packets_df in packet_dfs
    )


def _look_up_ngrams(
    blocks_df: DataFrame, order: int, table_df: DataFrame, num_shards: int
) -> DataFrame:
    """Materialize the table entries for each block's distinct n-grams, with zeros for unseen n-grams."""

    def build_requests(block: TokenBlock, _: pa.RecordBatch) -> pa.RecordBatch:
        return encode_packets(
            block.number, to_records(key=block.distinct_grams(order)[0]), num_shards
        )

    def look_up_entries(packets: pa.Table, shard_table: pa.Table) -> pa.Table:
        lookup_keys = decode_packets(packets, _LOOKUP_DTYPE)["key"]
        entries = np.zeros(len(lookup_keys), _ENTRY_DTYPE)
        for shard in shard_table.to_pylist() if len(lookup_keys) else []:
            keys = delta_decode(shard["keys"])
            positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            is_found = keys[positions] == lookup_keys
            entries["count"] = (
                decompress_integers(shard["counts"])[positions] * is_found
            )
            if shard["backoffs"]:
                entries["backoff"] = (
                    decompress_integers(shard["backoffs"])
                    .astype("<u4")
                    .view("<f4")[positions]
                    * is_found
                )
        return build_responses(packets, _LOOKUP_DTYPE, entries)

    requests_by_shard = map_blocks(blocks_df, build_requests, PACKET_SCHEMA).groupBy(
        "shard"
    )
    return store(
        requests_by_shard.cogroup(table_df.groupBy("shard")).applyInArrow(
            look_up_entries, PACKET_SCHEMA
        )
    )


def _union_responses(response_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        packets_df.filter("block IS NOT NULL").select(
            "block", "shard", "records", lit(order).alias("order")
        )
        for order, packets_df in enumerate(response_dfs, 1)
    )


def _decode_responses(responses: pa.Table, order: int, dtype: np.dtype) -> np.ndarray:
    """Decode one response record for each of a block's sorted distinct n-grams."""
    return decode_packets(
        responses.filter(pc.equal(responses.column("order"), order)).sort_by("shard"),
        dtype,
    )


def _score_block(
    discounts: Discounts, block: TokenBlock, row, counts: dict, backoffs: dict
) -> pa.RecordBatch:
    is_start = block.tokens == START
    positions = np.flatnonzero(~is_start)
    start_positions = np.flatnonzero(is_start)
    doc_offsets = start_positions - np.arange(len(start_positions))
    word_counts = counts[1][positions]
    return pa.record_batch(
        {
            "row": row.column("rows")[0].values,
            "n_tokens": np.diff(doc_offsets, append=len(positions)),
            "n_known": np.add.reduceat(word_counts > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(discounts.baseline(word_counts), doc_offsets),
            "score": np.add.reduceat(
                discounts.log_probabilities(len(counts), positions, counts, backoffs),
                doc_offsets,
            ),
        }
    )


def _build_scored_schema(blocks_df: DataFrame) -> StructType:
    row_schema = StructType().add("row", blocks_df.schema["rows"].dataType.elementType)
    return StructType([*row_schema, *StructType.fromDDL(_SCORES_SCHEMA)])


def _flatten_scores(scored_df: DataFrame) -> DataFrame:
    _, *score_cols = scored_df.columns
    keep_cols = [
        name
        for name in scored_df.schema["row"].dataType.names
        if name.lower() not in score_cols
    ]
    return scored_df.select(
        *(col("row")[name].alias(name) for name in keep_cols), *score_cols
    )
