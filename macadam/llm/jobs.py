"""Prebuilt jobs that read the Parquet tables ``documents``, ``labels`` and ``benchmark`` from a data directory.

Each report covers every document. Large operator outputs are reported as their SHA-256 digest instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from macadam.llm.bpe import BytePairTokenizer
from macadam.llm.decontamination import find_contamination
from macadam.llm.frames import store
from macadam.llm.katz import KatzModel
from macadam.llm.lengths import LengthHistogram
from macadam.llm.lexicon_learning import learn_lexicon
from macadam.llm.near_duplicates import group_near_duplicates
from macadam.llm.quality import QualityModel
from macadam.llm.repeats import remove_repeats
from macadam.llm.text_features import with_text_features
from macadam.llm.toxicity import Lexicon
from macadam.operators.skew import semi_join_on_keys

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the byte-level tokenizer from a directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels, excluding the 20% that :func:`score_toxicity` holds out."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_in_fold(0, of=5)
    )
    return learn_lexicon(_read_document_texts(spark, data_dir), train_labels_df)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality with a model fit on positive examples and the full corpus. Holds out a third of the labels."""
    features_df = store(
        with_text_features(_read_document_texts(spark, data_dir)).drop("text")
    )
    is_held_out = _is_in_fold(1, of=3)
    positive_labels_df = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND doc_id IS NOT NULL")
        .filter(~is_held_out)
    )
    model = QualityModel.fit(
        semi_join_on_keys(features_df, positive_labels_df, "doc_id"), features_df
    )
    return model.score(features_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a lexicon trained on the labels. Holds out 20% of the labels."""
    scored_df = train_toxicity_lexicon(spark, data_dir).score(
        _read_document_texts(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz trigram model trained on 80% of them."""
    texts_df = _read_document_texts(spark, data_dir)
    is_held_out = _is_in_fold(1, of=5)
    model, train_scores_df = KatzModel.fit_and_score(texts_df.filter(~is_held_out))
    train_tokens = lit(model.discounts.tokens).cast("bigint").alias("train_tokens")
    return train_scores_df.unionByName(
        model.score(texts_df.filter(is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination_df = find_contamination(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component (5-word shingles, Jaccard >= 0.75)."""
    components_df = group_near_duplicates(_read_document_texts(spark, data_dir))
    return components_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def report_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all repeated 400-byte substrings.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, whether or not they are removed.
    """
    return remove_repeats(
        _read_document_texts(spark, data_dir), min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_repeated_words",
    )


def report_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token IDs and decode them back to text."""
    round_trip_df = load_tokenizer(tokenizer_dir).round_trip(
        _read_document_texts(spark, data_dir)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def report_token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each token length, report the document count, the quantile and the token total after truncating to it."""
    histogram = LengthHistogram.of_texts(
        _read_document_texts(spark, data_dir), load_tokenizer(tokenizer_dir)
    )
    total_exprs = (
        f"{histogram.total_docs}L AS total_docs",
        f"{histogram.total_tokens}L AS total_tokens",
    )
    return histogram.table.selectExpr("*", *total_exprs)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
