"""Synthetic corpora and assertion helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "_work_0",
    "row",
    "node",
    "key",
    "block",
    "data",
    "digest",
    "spans",
    "start",
    "length",
    "count",
    "a.b",
]
EDGE_CASE_TEXTS = [None, None, "", "", " \t\n", "one", "One", "é 漢字 😀 x y", "a\x00b"]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no long word sequences in common."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "ro",
        "mi",
        "té",
        "su",
        "na",
        "Ve",
        "do",
        "pu",
        "ßa",
        "ne",
        "fo",
        "gu",
        "be",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, fraction: float, seed: int) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"x{rng.randrange(10**6)}" if rng.random() < fraction else word
        for word in text.split(" ")
    )


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], *overwritten_cols: str
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns that each hold their own name."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *overwritten_cols]}
    )


def assert_rows_preserved(result: Sequence[Row], input_rows: Sequence[tuple]) -> None:
    """Assert that each input row appears exactly once in the result, with its extra columns unchanged."""
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        map(tuple, input_rows), key=repr
    )
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMNS)


def assert_matches_duckdb(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a job's output matches the result of a DuckDB query over the same data folder."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(query)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
