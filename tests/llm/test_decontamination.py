"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from macadam.llm import decontamination
from macadam.llm.decontamination import find_contamination
from macadam.llm.frames import store
from macadam.llm.jobs import report_contamination
from macadam.llm.statements import CONTAMINATION_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    assert_rows_preserved,
    make_documents,
    random_text,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def assert_matches_reference(
    spark, rows: list[tuple], items: list[tuple], window_size: int = 10
) -> list:
    benchmark_df = spark.createDataFrame(
        items, "item_id bigint, text string"
    ).selectExpr("*", "'x' AS key")
    result = find_contamination(
        make_documents(spark, rows, "n_hit", "item_ids"), benchmark_df, window_size
    ).collect()
    assert_rows_preserved(result, rows)
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for row in result:
        words, matched_ids = split_words(row.text), set()
        mask = bytearray(len(words))
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    mask[start : start + length] = b"x" * length
                    matched_ids |= item_ids
        assert row.hit_spans == [match.span() for match in re.finditer(b"x+", mask)]
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            mask.count(b"x"),
            bool(matched_ids),
        )
        assert row.item_ids == sorted(matched_ids - {None})
    return result


def test_edge_cases_and_threshold_boundary(spark):
    item_words = random_text(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[15:])),
        (2, "Tiny, item!"),
        (3, None),
    ]
    items += [(4, "?!"), (None, random_text(2, 12)), (5, "漢字")]
    texts = [
        " ".join(item_words[3:13]),
        " ".join(item_words[3:12]),
        " ".join(item_words[12:20]),
        "a TINY_item",
        "tiny items",
    ]
    texts += [f"{random_text(3, 50_000)} {', '.join(item_words)}", random_text(2, 12)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), *[(None, texts[0])] * 2]
    hit_counts = {
        row.text: row.n_hit for row in assert_matches_reference(spark, rows, items)
    }
    assert [hit_counts[text] for text in texts] == [10, 0, 0, 2, 0, 30, 12]


@pytest.mark.parametrize("size", [10, 3])
def test_ngram_ties_cause_no_false_negatives(spark, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("aab", k=rng.randint(7, 40))) for _ in range(100)]
    assert any(
        row.contaminated
        for row in assert_matches_reference(
            spark, list(enumerate(texts[8:])), list(enumerate(texts[:8])), size
        )
    )


def test_shared_instruction_does_not_cause_join_explosion(spark, monkeypatch):
    stored_row_counts = []

    def counting_store(df):
        stored_df = store(df)
        stored_row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(decontamination, "store", counting_store)
    instruction = random_text(1, 20)
    items = [
        (item_id, f"{instruction} {random_text(item_id, 5)}")
        for item_id in range(100, 400)
    ] + [(7, random_text(7, 12))]
    texts = [f"{instruction} quoted by {i} " * 3 for i in range(60)]
    result = assert_matches_reference(
        spark,
        list(
            enumerate(
                [
                    *texts,
                    items[0][1],
                    random_text(7, 12),
                    f"{instruction} {random_text(7, 12)}",
                ]
            )
        ),
        items,
    )
    assert {len(row.item_ids) for row in result} == {1, 300, 301}
    assert max(stored_row_counts) <= sum(len(split_words(text)) for _, text in items)


def test_empty_tables(spark):
    assert assert_matches_reference(spark, [], [(1, "some item")]) == []
    assert not assert_matches_reference(spark, [(1, "some text")], [])[0].contaminated


def test_report_matches_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_duckdb(
        report_contamination(spark, sample_dir), CONTAMINATION_SQL, sample_dir
    )
