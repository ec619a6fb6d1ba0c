"""Test the corpus pipeline on synthetic documents with one injected case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import make_documents, perturb_text, random_text

PASSAGE = random_text(1, 51)
ITEM = random_text(2, 20)
CLEAN_DOCS = dict(
    enumerate(
        [
            *(random_text(seed, 60) for seed in range(100, 400)),
            None,
            None,
            "",
            random_text(3, 60_000),
        ]
    )
)
TOXIC_DOCS = {
    1_000
    + seed: f"{random_text(seed + 500, 20)} grot {random_text(seed + 600, 20)} grot"
    for seed in range(30)
}
INJECTED_DOCS = {
    2_000: CLEAN_DOCS[0],
    2_001: CLEAN_DOCS[1] + " more",
    2_002: perturb_text(CLEAN_DOCS[303], 0.01, 1),
    3_000: f"first[{PASSAGE}]text",
    3_001: f"second({PASSAGE}){random_text(4, 90)}",
    4_000: f"{random_text(5, 40)} {ITEM}",
}
EXTRA_COLUMNS = (
    "score",
    "kept",
    "predicted",
    "n_words",
    "kept_text",
    "contaminated",
    "extra_0",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (None, "without an id"),
    ]
    make_documents(spark, rows, *EXTRA_COLUMNS).withColumn(
        "n_chars", length("text")
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_removes_injected_cases_and_keeps_clean_documents(
    spark, folder, library_tokenizer
):
    result = corpus_pipeline.run(spark, folder)
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert result.dtypes == [
        *input_df.dtypes,
        ("token_ids", "array<int>"),
        ("n_tokens", "bigint"),
    ]
    rows = result.collect()
    expected = CLEAN_DOCS | {
        None: "without an id",
        3_000: "first[]text",
        3_001: f"second(){random_text(4, 90)}",
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    for row in rows:
        assert all(row[name] == name for name in (*EXTRA_COLUMNS, "a.b"))
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert library_tokenizer.decode(row.token_ids) == (
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, name, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    result = stage(spark, empty_df, folder)
    assert (
        result.dtypes[: len(empty_df.dtypes)] == empty_df.dtypes
        and result.collect() == []
    )
