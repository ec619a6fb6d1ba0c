"""Learn a toxicity lexicon's terms, exception phrases and threshold from labelled documents."""

from __future__ import annotations

import math
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    split,
    tanh,
    xxhash64,
)

from macadam.llm.batches import to_python_list, map_column
from macadam.llm.folding import TextNormalizer
from macadam.llm.frames import store, text_or_empty
from macadam.llm.toxicity import STEM_WILDCARD, Lexicon, Matcher
from macadam.scratch import discard

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000

# Assumed fraction of a toxic term's occurrences that are in toxic texts. Neutral terms follow the corpus base rate.
_TOXIC_USAGE_RATE = 0.93
# Prior odds that a term is toxic.
_PRIOR_ODDS = 1e-4
_MIN_WEIGHT = 0.6
_STEM_LENGTH_RANGE = (3, 8)
_MAX_TERM_LENGTH = 40
# Minimum ratio of clean to toxic texts for an exception phrase, with one added to the toxic count.
_CLEAN_PER_TOXIC = 3
# Threshold search grid: the number of steps per doubling of the density, and the range to search.
_STEPS = 4
_THRESHOLD_RANGE = (2**-13, 2**-3)


def learn_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn a lexicon from the documents ``(doc_id, text)`` that have a label ``(doc_id, toxic)`` of 0 or 1.

    Samples at most ``max_examples`` labelled IDs by hash and reads their full texts. The lexicon has at most
    ``max_terms`` terms and ``max_terms`` exceptions. Null IDs and labels are ignored, an ID with conflicting
    labels is treated as toxic, and rows are deduplicated. The lexicon is empty unless both classes are present.
    """
    sampled_labels_df = (
        labels_df.selectExpr("doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = documents_df.select(
        "doc_id", text_or_empty("text").alias("text")
    ).join(broadcast(sampled_labels_df), "doc_id")
    examples_df = store(labelled_df.select("toxic", "text").distinct())
    lexicon = Lexicon(_learn_terms(examples_df, max_terms))
    if lexicon.weights:
        lexicon = replace(
            lexicon, exceptions=_learn_exceptions(examples_df, lexicon, max_terms)
        )
        lexicon = replace(lexicon, threshold=_learn_threshold(examples_df, lexicon))
    discard(examples_df)
    return lexicon


def _learn_terms(examples_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the words and stems that indicate toxic text, with their weights.

    Near-duplicates of one toxic text must not inflate the weights of all its words. A word is therefore counted
    once per distinct preceding word, and a stem once per distinct word that starts with it.
    """

    def make_normalize_fn():
        normalizer = TextNormalizer()
        return lambda texts: pa.array(
            list(map(normalizer.fold, to_python_list(texts))), pa.string()
        )

    word_counts_df = store(
        examples_df.select(
            "toxic",
            split(map_column(col("text"), make_normalize_fn, "string"), " ").alias(
                "words"
            ),
        )
        .selectExpr(
            "toxic",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (previous, word)",
        )
        .filter(f"length(word) BETWEEN 1 AND {_MAX_TERM_LENGTH}")
        .selectExpr("word", "toxic", "hash(previous) AS context")
        .distinct()
        .groupBy("word")
        .agg(
            expr("double(sum(toxic)) AS toxic"), expr("double(sum(1 - toxic)) AS clean")
        )
    )
    toxic_total, clean_total = word_counts_df.selectExpr(
        "sum(toxic)", "sum(clean)"
    ).first()
    weights = {}
    if (
        toxic_total
        and clean_total
        and toxic_total / (toxic_total + clean_total) < _TOXIC_USAGE_RATE
    ):
        min_stem_length, max_stem_length = _STEM_LENGTH_RANGE
        stem_counts_df = (
            word_counts_df.filter(f"length(word) >= {min_stem_length}")
            .selectExpr(
                "*",
                f"explode(sequence({min_stem_length}, least(length(word), {max_stem_length}))) AS letters",
            )
            .groupBy(expr(f"concat(left(word, letters), '{STEM_WILDCARD}') AS word"))
            .agg(
                expr("sum(toxic / (toxic + clean)) AS toxic"),
                expr("sum(clean / (toxic + clean)) AS clean"),
            )
        )
        weighted_df = word_counts_df.unionByName(stem_counts_df).withColumn(
            "weight", _term_weight(toxic_total / (toxic_total + clean_total))
        )
        ranked_df = weighted_df.filter(col("weight") >= _MIN_WEIGHT).orderBy(
            F.round("toxic", 3).desc(), "word"
        )
        weights = dict(ranked_df.limit(max_terms).select("word", "weight").collect())
    discard(word_counts_df)
    return weights


def _term_weight(base_rate: float) -> Column:
    """Return the posterior probability that a term is toxic, times the fraction of its occurrences in toxic texts."""
    toxic_count = col("toxic")
    clean_count = col("clean")
    log_likelihood_ratio = toxic_count * math.log(
        _TOXIC_USAGE_RATE / base_rate
    ) + clean_count * math.log((1 - _TOXIC_USAGE_RATE) / (1 - base_rate))
    posterior = (1 + tanh((log_likelihood_ratio + math.log(_PRIOR_ODDS)) / 2)) / 2
    return F.round(posterior * toxic_count / (toxic_count + clean_count), 4)


def _learn_exceptions(
    examples_df: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    """Return the phrases (a term plus an adjacent word) that occur in clean texts but rarely in toxic ones."""

    def make_extract_fn():
        matcher = Matcher(lexicon)

        def extract_phrases(text: str) -> list[str]:
            normalized = matcher.folder.fold(text)
            phrases = set()
            for match in matcher.matches(normalized):
                stop = normalized.index(" ", match.stop - 1)
                phrases.add(
                    normalized[normalized.rfind(" ", 0, match.start) + 1 : stop].strip()
                )
                phrases.add(
                    normalized[match.start : normalized.find(" ", stop + 1)].strip()
                )
            return [
                phrase
                for phrase in phrases
                if " " in phrase and len(phrase) <= 2 * _MAX_TERM_LENGTH
            ]

        return lambda texts: pa.array(
            list(map(extract_phrases, to_python_list(texts))), pa.list_(pa.string())
        )

    exceptions_df = (
        examples_df.select(
            "toxic",
            map_column(col("text"), make_extract_fn, "array<string>").alias("phrases"),
        )
        .select("toxic", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean"))
        .filter(f"clean >= {_CLEAN_PER_TOXIC} * (toxic + 1)")
    )
    return [
        row.phrase
        for row in exceptions_df.orderBy(desc("clean"), "phrase")
        .limit(max_phrases)
        .collect()
    ]


def _learn_threshold(examples_df: DataFrame, lexicon: Lexicon) -> float:
    """Return the threshold that misclassifies the fewest examples, taking the median if several tie."""
    min_step, max_step = (
        round(_STEPS * math.log2(threshold)) for threshold in _THRESHOLD_RANGE
    )
    bucket_gains = (
        lexicon.score(examples_df)
        .filter("density > 0")
        .groupBy(expr(f"floor({_STEPS} * log2(density))"))
        .agg(expr("sum(2 * toxic - 1)"))
        .collect()
    )
    gain_by_step = {
        step: sum(gain for bucket, gain in bucket_gains if bucket >= step)
        for step in range(min_step, max_step + 1)
    }
    best_steps = [
        step
        for step, total_gain in gain_by_step.items()
        if total_gain == max(gain_by_step.values())
    ]
    return 2 ** (best_steps[len(best_steps) // 2] / _STEPS)
