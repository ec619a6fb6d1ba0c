"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, whatever their names, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from macadam.llm.decontamination import find_contamination
from macadam.llm.frames import store
from macadam.llm.jobs import load_tokenizer, read_table, train_toxicity_lexicon
from macadam.llm.near_duplicates import group_near_duplicates
from macadam.llm.repeats import remove_repeats
from macadam.scratch import discard, temporary_tables

# A 50-word passage is about 300 bytes; the lower threshold also catches passages with short words.
MIN_REPEAT_BYTES = 250

_CORE_COLUMNS = ("doc_id", "text", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the labels in ``sf_dir``. Keep null and empty texts."""
    lexicon = train_toxicity_lexicon(spark, sf_dir)
    return _run_preserving_columns(
        docs, lambda df: lexicon.score(df).filter("predicted = 0")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts with no words are all kept."""
    return _run_preserving_columns(
        docs, lambda df: group_near_duplicates(df).filter("kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, update ``n_chars``, and drop documents that become empty.

    Documents with no repeated passage, including null and empty ones, are unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeats(df, MIN_REPEAT_BYTES).filter(
            "n_removed = 0 OR n_removed < n_bytes"
        )
        if "n_chars" in df.columns:
            deduped_df = deduped_df.withColumn(
                "n_chars", expr("if(n_removed = 0, n_chars, length(kept_text))")
            )
        return deduped_df.withColumn("text", col("kept_text"))

    return _run_preserving_columns(docs, deduplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Keep null and empty texts."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _run_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``. A null or empty text has no tokens.

    Every encoding is verified with a round trip; the stage fails if the ids do not decode to the original text.
    """
    return (
        load_tokenizer()
        .encode(docs, verify=True)
        .withColumn("n_tokens", size("token_ids").cast("bigint"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as retain:
            result_df = retain(store(stage(spark, docs, sf_dir)))
        discard(docs)
        docs = result_df
    return docs


def _run_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with non-core columns temporarily renamed, so its output columns cannot overwrite them."""
    aliases = [
        name if name in _CORE_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
