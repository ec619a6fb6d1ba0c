"""Test suffix sorting and repeat removal against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macadam.llm.jobs import read_table, report_repeats
from macadam.llm.repeats import remove_repeats
from macadam.llm.suffix_buckets import sort_suffixes
from macadam.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_documents,
    perturb_text,
    random_text,
)


def brute_force_repeats(
    texts: list[str | None], window_size: int
) -> dict[str | None, tuple[list, bytes, str]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    expected = {}
    for text, data in zip(texts, encoded, strict=True):
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"x" * window_size
        kept_segments = [
            data[match.start() : match.end()] for match in re.finditer(b"[^x]+", mask)
        ]
        kept_text = "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        expected[text] = (
            [match.span() for match in re.finditer(b"x+", mask)],
            b"".join(kept_segments),
            kept_text,
        )
    return expected


def count_repeated_words(
    texts: list[str | None], window_size: int
) -> dict[str | None, int]:
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    windows = [
        [words[i : i + window_size] for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return {
        text: len(
            {
                word_index
                for i, window in enumerate(doc_windows)
                if counts[window] > 1
                for word_index in range(i, i + window_size)
            }
        )
        for text, doc_windows in zip(texts, windows, strict=True)
    }


def assert_matches_reference(
    spark, rows: list[tuple], window_size: int, **options
) -> list:
    result = remove_repeats(
        make_documents(spark, rows, "n_bytes", "removed_spans"), window_size, **options
    ).collect()
    expected = brute_force_repeats([text for _, text in rows], window_size)
    assert_rows_preserved(result, rows)
    for row in result:
        spans, kept_bytes, kept_text = expected[row.text]
        assert (row.removed_spans, row.kept_bytes) == (spans, kept_bytes)
        assert (row.n_bytes, row.n_bytes - row.n_removed) == (
            len((row.text or "").encode()),
            len(kept_bytes),
        )
        assert row.kept_text == (None if row.text is None else kept_text)
    return result


@given(
    st.text("ab\0", max_size=12),
    st.integers(1, 20),
    st.text("ab", max_size=40),
    st.integers(1, 90),
)
def test_sorts_and_ranks_suffixes_to_exact_depth(pattern, repetitions, tail, depth):
    data = ((pattern * repetitions + tail) * 2 + "c").encode()
    suffixes, ranks = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    windows = [
        (data[offset : offset + depth], ranks[offset])
        for offset in suffixes
        if offset + depth <= len(data)
    ]
    assert windows == sorted(windows) and sorted(suffixes) == list(range(len(data)))
    assert (
        len(set(windows))
        == len({window for window, _ in windows})
        == len({rank for _, rank in windows})
    )


def test_edge_cases_and_length_threshold_boundary(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 500)
    )
    passage = random_text(1, 150)
    long_text = random_text(2, 40_000)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "xw" * 70_000,
        f"{passage} between {passage}",
        long_text,
        long_text[65_000:67_000],
    ]
    texts += [
        f"é{random_text(3, 90)}é",
        f"ũ{random_text(3, 90)}è",
        f"😀{random_text(4, 90)}😀",
        f"🙀{random_text(4, 90)}😁",
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, random_text(5, 99)),
        (0, random_text(6, 99)),
        *[(99, random_text(7, 99))] * 2,
    ]
    n_removed_by_text = {
        row.text: row.n_removed for row in assert_matches_reference(spark, rows, 400)
    }
    assert [n_removed_by_text[text] for text in texts[:9]] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
    ]


@pytest.mark.parametrize("size, chunk_bytes", [(60, 300), (7, 20), (1, 5_000)])
def test_splitting_skewed_anchors_finds_all_repeats(spark, size, chunk_bytes):
    passage = random_text(0, 25)
    texts = [
        f"{random_text(n % 40 + 1, 9)} {perturb_text(passage, 0.03, n)} {random_text(n + 100, 9)}"
        for n in range(70)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_reference(
            spark,
            list(enumerate([*texts, *[random_text(999, 30)] * 40, "#"])),
            size,
            chunk_bytes=chunk_bytes,
        )


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = brute_force_repeats(list(texts.values()), 400)
    report = report_repeats(spark, sample_dir).collect()
    assert len(report) == len(texts) and any(row.n_removed for row in report)
    for row in report:
        spans, kept_bytes, _ = expected[texts[row.doc_id]]
        assert (row.n_spans, row.kept_sha256) == (
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_report_counts_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    short_passage = " ".join(f"a{n}" for n in range(51))
    fifty_words = " ".join(f"b{n}" for n in range(50))
    long_passage = random_text(1, 90)
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in (short_passage, fifty_words, long_passage)
        for delimiter in "xy"
    ] + [random_text(2, 300), None]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = report_repeats(spark, str(tmp_path))
    rows = report_df.orderBy("doc_id").collect()
    assert report_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert [row.n_removed for row in rows] == [
        0,
        0,
        0,
        0,
        *[len(f" {long_passage} ".encode())] * 2,
        0,
        0,
    ]
    assert [row.n_repeated_words for row in rows] == [51, 51, 0, 0, 90, 90, 0, 0]


@pytest.mark.parametrize("size, chunk_bytes", [(51, 50_000), (6, 300), (1, 5_000)])
def test_repeated_word_counts_match_brute_force(spark, size, chunk_bytes):
    passage = random_text(0, 60)
    words = random_text(1, 80).split()
    # With this many distinct words next to one passage, some of their hashes share a prefix or suffix.
    texts = [f"before{n} {perturb_text(passage, 0.01, n)} after{n}" for n in range(300)]
    texts += [
        " ".join(words),
        " ".join(words[:40]),
        " ".join(words[40:]),
        "z " * 51,
        "y " * 52,
        random_text(2, 9_000),
    ]
    texts += [
        random_text(3, 55),
        random_text(3, 55).replace(" ", "\t\n").replace("ka", "KA"),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, random_text(4, 70)),
        *[(99, random_text(5, 70))] * 2,
    ]
    result = assert_matches_reference(
        spark, rows, 400, chunk_bytes=chunk_bytes, min_words=size
    )
    expected = count_repeated_words([text for _, text in rows], size)
    assert [row.n_repeated_words for row in result] == [
        expected[row.text] for row in result
    ]


def test_counts_repeated_words_only_when_min_words_is_set(spark):
    empty_df = make_documents(spark, [])
    assert "n_repeated_words" not in remove_repeats(empty_df).columns
    assert (
        remove_repeats(empty_df, min_words=3).select("n_repeated_words").collect() == []
    )
    blank_text_df = remove_repeats(
        make_documents(spark, [(1, None), (2, " ")], "n_repeated_words"), min_words=3
    )
    assert [row.n_repeated_words for row in blank_text_df.collect()] == [0, 0]
    with pytest.raises(ValueError, match="min_words"):
        remove_repeats(empty_df, min_words=0)
