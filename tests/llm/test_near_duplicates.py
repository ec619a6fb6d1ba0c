"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from macadam.llm.jobs import report_near_duplicates
from macadam.llm.minhash import MinHash
from macadam.llm.near_duplicates import _get_distinct_tile_keys, group_near_duplicates
from macadam.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    assert_rows_preserved,
    make_documents,
    perturb_text,
    random_text,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def assert_matches_reference(spark, rows: list[tuple], **options) -> list:
    result = group_near_duplicates(
        make_documents(spark, rows, "kept", "component_id"), **options
    ).collect()
    assert_rows_preserved(result, rows)
    shingle_sets, groups = [shingles(row.text) for row in result], list(
        range(len(result))
    )
    for a, b in combinations(range(len(result)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    assert [row.n_shingles for row in result] == list(map(len, shingle_sets))
    for group in set(groups):
        members = [
            row
            for row, row_group in zip(result, groups, strict=True)
            if row_group == group
        ]
        min_doc_id = min(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert {row.component_id for row in members} == {min_doc_id}
        assert [row.doc_id for row in members if row.kept] == [min_doc_id]
    return result


def test_min_collisions_is_derived_from_false_negative_rate():
    assert (
        MinHash().min_collisions == 71
        and MinHash(min_percent=100).min_collisions == 128
    )
    with pytest.raises(ValueError):
        MinHash(coordinates=2)


def test_edge_cases_and_similarity_threshold_boundary(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    long_text = random_text(1, 60_000)
    texts = [
        make_text("a", 100),
        make_text("a", 75),
        make_text("b", 100),
        make_text("b", 74),
        long_text,
        perturb_text(long_text, 0.01, 1),
    ]
    texts += ["a b c d", "A\tB\nc  d", "a b c d e", "É a", "é a"]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (None, random_text(2, 30)),
        (1, random_text(3, 30)),
        (2, texts[2]),
    ]
    component_by_text = {
        row.text: row.component_id for row in assert_matches_reference(spark, rows)
    }
    assert [component_by_text[text] for text in texts] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
    ]


@pytest.mark.parametrize("tile_texts", [6, 384])
def test_groups_dense_clusters_and_transitive_matches(spark, tile_texts):
    base_text = random_text(1, 120)
    passage = random_text(2, 100)
    words = random_text(3, 700).split()
    texts = [perturb_text(base_text, 0.025, seed) for seed in range(90)]
    texts += [f"{passage} {random_text(seed, 8 + seed % 25)}" for seed in range(10, 70)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 12)] + [
        random_text(4, 50)
    ] * 100
    rows = list(enumerate(texts))
    component_sizes = Counter(
        row.component_id
        for row in assert_matches_reference(spark, rows, tile_texts=tile_texts)
    )
    assert (
        component_sizes[150] == 50
        and component_sizes[200] == 100
        and list(component_sizes.values()).count(1) > 10
    )


def test_deduplicates_keys_within_each_tile(spark, capsys):
    tiled_df = spark.range(600).selectExpr(
        "id % 2 AS tile", "bigint(NULL) AS bloc", "array(7L, 8L, id % 2) AS keys"
    )
    tile_keys_df = _get_distinct_tile_keys(tiled_df)
    tile_keys_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index(
        "Aggregate"
    )
    assert sorted(row[:2] for row in tile_keys_df.collect()) == [
        (0, 0),
        (1, 1),
        (7, 0),
        (7, 1),
        (8, 0),
        (8, 1),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_duckdb(
        report_near_duplicates(spark, sample_dir), NEAR_DUPLICATES_SQL, sample_dir
    )
