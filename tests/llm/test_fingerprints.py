"""Test prefix hashes against direct string comparison."""

from __future__ import annotations

from os.path import commonprefix

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_replace

from macadam.llm.fingerprints import (
    PrefixHashes,
    longest_common_extensions,
    compare_texts,
    spans_equal,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_documents,
    random_text,
)

TEXTS = st.text("a\0\U0010ffff", max_size=30)


@given(TEXTS, TEXTS, st.integers(0, 30), st.integers(0, 30), st.integers(0, 8))
def test_spans_and_extensions_match_string_comparison(
    text, other_text, start, other_start, length
):
    start = min(start, len(text))
    other_start = min(other_start, len(other_text))
    hashes = PrefixHashes(text)
    other_hashes = PrefixHashes(other_text)
    forward_length = len(commonprefix([text[start:], other_text[other_start:]]))
    backward_length = len(
        commonprefix([text[:start][::-1], other_text[:other_start][::-1]])
    )
    assert hashes.common_extension(start, other_hashes, other_start) == forward_length
    assert (
        hashes.common_extension(start, other_hashes, other_start, backwards=True)
        == backward_length
    )
    assert hashes.spans_equal(start, other_hashes, other_start, length) == (
        length <= forward_length
    )
    assert (hashes.fingerprint() == other_hashes.fingerprint()) == (text == other_text)


def test_common_extension_handles_long_spans_of_max_code_point():
    shared_text = random_text(1, 3_000) + "\U0010ffff" * 9_000
    hashes = PrefixHashes(f"x{shared_text}1")
    other_hashes = PrefixHashes(f"{'y' * 70_001}{shared_text}2")
    assert (
        hashes.common_extension(1, other_hashes, 70_001)
        == other_hashes.common_extension(70_001, hashes, 1)
        == len(shared_text)
    )


def test_compare_texts_handles_edge_cases(spark):
    long_text = random_text(1, 50_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "aaaa", "aaxaa"]),
        (None, "aaaa"),
        (None, "aaaa"),
    ]
    df = make_documents(spark, rows, "fingerprint", "n_chars", "same")
    changed_text = regexp_replace("text", "x|^a(?=aaa)|.(?=.{9}$)", "")
    result = compare_texts(
        df, same="text", changed=changed_text, none=lit(None)
    ).collect()
    assert_rows_preserved(result, rows)
    fingerprint_by_text = {
        row.text: row.fingerprint for row in with_fingerprints(df).collect()
    }
    assert len(set(fingerprint_by_text.values())) == len(
        {text or "" for text in fingerprint_by_text}
    )
    for row in result:
        assert (row.n_chars, row.same.likeness, row.none.likeness) == (
            len(row.text or ""),
            1,
            0 if row.text else 1,
        )
        assert row.fingerprint == row.same.fingerprint == fingerprint_by_text[row.text]
    overlaps = {row.text: row.changed[2:] for row in result}
    assert (overlaps["aaaa"], overlaps["aaxaa"]) == ((3, 0, 0.75), (2, 2, 0.8))
    assert sum(overlaps[long_text][:2]) == len(long_text) - 1


def test_span_and_extension_queries_across_two_columns(spark):
    schema = "a string, b string, spans array<struct<i: int, j: int, n: int>>, starts array<struct<i: int, j: int>>"
    rows = [
        (
            "banana",
            "ananas",
            [(1, 0, 5), (1, 0, 6), (-1, 0, 1), (0, None, 1), None],
            [(1, 0), (3, 0), (9, 0)],
        )
    ]
    pairs_df = spark.createDataFrame([*rows, (None, "x", None, [(0, 0)])], schema)
    result = pairs_df.select(
        spans_equal("a", "b", "spans"), longest_common_extensions("a", "b", "starts")
    ).collect()
    assert result == [([True, False, False, None, None], [5, 3, 0]), (None, [0])]


def test_empty_table(spark):
    assert (
        compare_texts(
            with_fingerprints(make_documents(spark, [])), same="text"
        ).collect()
        == []
    )
