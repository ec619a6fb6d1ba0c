"""Test byte-level BPE and the length histogram against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
from dataclasses import replace

import pytest

from macadam.llm.bpe import BytePairTokenizer
from macadam.llm.jobs import read_table, report_round_trip, report_token_lengths
from macadam.llm.lengths import LengthHistogram
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_documents,
    random_text,
)

TEXT_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x1f\x85\xa0 \u3000\u200b\u180e\ufeff",
    *"aaeSst1²٣'.!é漢😀\u0301",
]
TEXT_FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>", "<|endof", "2024", "..."]


def test_encode_and_decode_match_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(4_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        " " * 999 + "x",
        random_text(1, 30_000).replace(" ", ""),
        random_text(2, 400_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    result = tokenizer.decode(
        tokenizer.encode(make_documents(spark, rows, "token_ids", "decoded_text"))
    ).collect()
    assert_rows_preserved(result, rows)
    for row in result:
        assert (
            row.token_ids
            == library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded_text == (row.text or "")


def test_decode_handles_invalid_token_ids(spark, tokenizer, library_tokenizer):
    rng = random.Random(2)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [], [None, -1, 64]]],
        "token_ids array<int>",
    )
    for ids, text in tokenizer.decode(encoded_df).collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == library_tokenizer.decode(valid_ids, skip_special_tokens=False)


def test_verify_accepts_edge_cases_and_detects_corrupt_vocabulary(spark, tokenizer):
    documents_df = make_documents(
        spark,
        list(enumerate([*EDGE_CASE_TEXTS, *TEXT_FRAGMENTS, random_text(1, 400_000)])),
    )
    assert (
        tokenizer.encode(documents_df, verify=True).collect()
        == tokenizer.encode(documents_df).collect()
    )
    # Simulate a corrupt vocabulary by shifting every token by one ID.
    corrupt_tokenizer = replace(tokenizer, tokens=[b"", *tokenizer.tokens])
    with pytest.raises(Exception, match="does not decode its own ids"):
        corrupt_tokenizer.encode(documents_df, verify=True).collect()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_histogram_statistics_match_sorted_lengths(spark, tokenizer, library_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed % 17) for seed in range(60)),
        *["a tie"] * 30,
        random_text(0, 30_000),
    ]
    lengths = sorted(len(library_tokenizer.encode(text or "").ids) for text in texts)
    histogram = LengthHistogram.of_texts(
        make_documents(spark, [(None, text) for text in texts], "n_tokens"), tokenizer
    )
    assert (histogram.total_docs, histogram.total_tokens) == (100, sum(lengths))
    assert histogram.quantiles([n / 100 for n in range(101)]) == {
        n / 100: lengths[max(n - 1, 0)] for n in range(101)
    }
    limits = [*range(70), 2_048, lengths[-1], 10**12]
    assert histogram.truncated_totals(limits) == {
        limit: sum(min(n, limit) for n in lengths) for limit in limits
    }


def test_empty_table(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(make_documents(spark, []))).collect() == []
    histogram = LengthHistogram.of_texts(make_documents(spark, []), tokenizer)
    assert (
        histogram.table.collect(),
        histogram.total_docs,
        histogram.total_tokens,
    ) == ([], 0, 0)
    assert (histogram.quantiles([0.5]), histogram.truncated_totals([8])) == (
        {0.5: None},
        {8: 0},
    )


def test_reports_match_library_on_sample_data(spark, sample_dir, library_tokenizer):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, ids in sorted(ids_by_doc.items()):
        payloads = struct.pack(f"<{len(ids)}I", *ids), texts[doc_id].encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(report_round_trip(spark, sample_dir).collect()) == expected

    lengths = list(map(len, ids_by_doc.values()))
    report = report_token_lengths(spark, sample_dir).collect()
    assert sorted(row.n_tokens for row in report) == sorted(set(lengths))
    for row in report:
        assert (row.n_docs, row.total_docs, row.total_tokens) == (
            lengths.count(row.n_tokens),
            len(texts),
            sum(lengths),
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert math.isclose(
            row.quantile,
            sum(length <= row.n_tokens for length in lengths) / len(lengths),
        )
