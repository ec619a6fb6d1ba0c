"""Test the partitioned Katz backoff model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macadam.kernels.arrays import find_positions
from macadam.llm.discounting import (
    RESERVED_MASS,
    count_of_counts,
    good_turing_discounts,
)
from macadam.llm.jobs import read_table, score_likelihood
from macadam.llm.katz import KatzModel
from macadam.llm.shards import (
    factorize_keys,
    compress_integers,
    decompress_integers,
    delta_decode,
)
from macadam.llm.token_blocks import START, TokenBlock, tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


def tokens_of(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def build_reference_model(texts: list[str | None], order: int):
    """Fit a reference model and return a function mapping a text to ``(n_tokens, n_known, base_score, score)``."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        padded = ["start"] * (order - 1) + tokens_of(text)
        return [
            (tuple(padded[i - order + 1 : i]), padded[i])
            for i in range(order - 1, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, word in (ngram for text in texts for ngram in extract_ngrams(text)):
        for start in range(order):
            counts_by_context[context[start:]][word] += 1
    counts_by_length = [[] for _ in range(order)]
    for context, word_counts in counts_by_context.items():
        counts_by_length[len(context)] += word_counts.values()
    discounts = [
        good_turing_discounts(count_of_counts(np.array(counts)).tolist())
        for counts in counts_by_length
    ]
    totals = {
        context: word_counts.total()
        for context, word_counts in counts_by_context.items()
    }

    def probability(context: tuple, word) -> float:
        if count := counts_by_context[context][word]:
            return (count - discounts[len(context)][min(count, 7)]) / totals[context]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    @cache
    def backoff_weight(context: tuple) -> float:
        lower_order_mass = (
            sum(probability(context[1:], word) for word in counts_by_context[context])
            if context
            else 0
        )
        return (
            1 - sum(probability(context, word) for word in counts_by_context[context])
        ) / (1 - lower_order_mass)

    def score(text: str | None) -> tuple:
        counts = [counts_by_context[()][word] for word in tokens_of(text)]
        base_score = sum(
            math.log10(
                (count + 0.5) / (totals[()] + 0.5 * (len(counts_by_context[()]) + 1))
            )
            for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text)),
        )

    return score


def zipf_texts(seed: int, num_texts: int, max_words: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(
            f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, max_words))
        )
        for _ in range(num_texts)
    ]


def assert_scores(result_df, rows: list[tuple], reference_model) -> None:
    actual_rows = result_df.collect()
    assert Counter(row.doc_id for row in actual_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    texts = dict(rows)
    for row in actual_rows:
        scores = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert scores == pytest.approx(reference_model(texts[row.doc_id]), rel=1e-6)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_key_factorization_and_compression_round_trip(values):
    keys = np.array(values, np.uint64)
    unique_keys, codes = factorize_keys(keys)
    assert unique_keys.tolist() == sorted(set(values))
    assert (
        unique_keys[codes].tolist()
        == decompress_integers(compress_integers(keys)).tolist()
        == values
    )


def test_discounted_mass_equals_singleton_count():
    frequency_spectrum = [0, 1000, 300, 140, 80, 50, 35, 200]
    discounts = good_turing_discounts(frequency_spectrum)
    assert np.dot(discounts[:6], frequency_spectrum[:6]) == pytest.approx(1000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert good_turing_discounts([0, 3, 9, 0, 0, 0, 0, 1])[1:] == [RESERVED_MASS] * 7


@pytest.mark.parametrize("order, block_bytes", [(3, 9_000), (1, 9_000), (4, 1 << 20)])
def test_scores_match_reference_model(spark, tmp_path, order, block_bytes):
    texts = [
        *zipf_texts(1, 300),
        *EDGE_CASE_TEXTS,
        " ".join(zipf_texts(2, 400)),
        *["always the same words"] * 150,
    ]
    train_rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    test_rows = list(
        enumerate(
            [
                *zipf_texts(3, 80),
                *EDGE_CASE_TEXTS,
                "always the same thing",
                "quite new",
                texts[5],
            ]
        )
    )
    reference_model = build_reference_model([text for _, text in train_rows], order)
    model, scores_df = KatzModel.fit_and_score(
        make_documents(spark, train_rows), order, block_bytes=block_bytes
    )
    assert_scores(scores_df, train_rows, reference_model)
    model.save(str(tmp_path / "model"))
    loaded_model = KatzModel.load(spark, str(tmp_path / "model"))
    result_df = loaded_model.score(
        make_documents(spark, test_rows, "score"),
        ["doc_id", "row", "score"],
        block_bytes // 4,
    )
    assert result_df.columns == [
        "doc_id",
        "row",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_scores(result_df, test_rows, reference_model)


def test_stored_probabilities_sum_to_one_per_context(spark):
    texts = [*zipf_texts(4, 150, 30), *["a b c"] * 20]
    model = KatzModel.fit(make_documents(spark, list(enumerate(texts))))
    assert model.discounts.cuts[1][1] > RESERVED_MASS
    next_words = [*{word for text in texts for word in text.split()}, "unknown", ""]
    contexts = ["", "W1", "W1 W1", "a b", "c W2", "new W3", "W3 new"]
    probes_df = make_documents(
        spark,
        list(
            enumerate(
                f"{context} {word}" for context in contexts for word in next_words
            )
        ),
    )
    block = TokenBlock.read(
        tokenize(probes_df.coalesce(1), ["doc_id"], 1 << 30).toArrow()
    )
    counts, backoffs = {}, {}
    for order, table in enumerate(model.tables, 1):
        (shard,) = table.collect()
        key_indices = find_positions(delta_decode(shard["keys"]), block.grams(order))
        counts[order] = decompress_integers(shard.counts).astype(int)[key_indices] * (
            key_indices >= 0
        )
        if shard.backoffs:
            backoffs[order] = decompress_integers(shard.backoffs).astype("<u4").view(
                "<f4"
            )[key_indices] * (key_indices >= 0)
    positions = np.flatnonzero(block.tokens == START) + np.repeat(
        [len(text.split()) + 1 for text in contexts], len(next_words)
    )
    probabilities = 10 ** model.discounts.log_probabilities(
        3, positions, counts, backoffs
    )
    assert probabilities.reshape(len(contexts), -1).sum(axis=1) == pytest.approx(
        1, abs=1e-6
    )


def test_empty_tables(spark):
    model, scores_df = KatzModel.fit_and_score(make_documents(spark, []))
    assert scores_df.collect() == model.score(make_documents(spark, [])).collect() == []
    assert model.score(make_documents(spark, [(1, "any words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_job_matches_reference_model_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result_df = score_likelihood(spark, sample_dir)
    held_out = {
        row.doc_id: row.train_tokens for row in result_df.filter("held_out").collect()
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out]
    assert set(held_out.values()) == {sum(len(tokens_of(text)) for text in train_texts)}
    assert_scores(result_df, rows, build_reference_model(train_texts, 3))
