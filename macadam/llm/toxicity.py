"""Toxicity scoring with a weighted lexicon.

Texts are normalized to undo homoglyphs and digit substitutions, and an Aho-Corasick automaton finds all terms
and exception phrases in one pass. The weights of the terms outside exception phrases are summed and
divided by the text's length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macadam.llm.batches import to_python_list, map_column
from macadam.llm.folding import TextNormalizer
from macadam.llm.frames import read_summary, text_or_empty, expand_struct, write_summary

STEM_WILDCARD = "*"

_METRICS_TYPE = pa.struct(
    {"n_words": pa.int64(), "terms": pa.list_(pa.string()), "density": pa.float64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms and scoring parameters. The lexicon is sent to every executor.

    Attributes:
        weights: The weight of each word or phrase. Terms match whole words; a trailing ``*`` makes a prefix match.
        exceptions: Allowlisted phrases, such as ``trash can``, inside which matches are ignored.
        threshold: The density at which the score is 0.5.
        smoothing_words: Added to every text's word count, so that a single match does not dominate a short text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.005
    smoothing_words: int = 50

    def __post_init__(self):
        if min(self.threshold, self.smoothing_words, *self.weights.values()) <= 0:
            raise ValueError("Weights, threshold and smoothing must be positive")

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row for toxicity.

        Adds ``n_words``, the sorted matched ``terms``, their ``density``, ``score`` (from 0 to 1) and ``predicted``
        (1 if the score is at least 0.5, else 0), replacing any existing columns with those names. If several terms
        start at the same word, only the highest-weighted one counts. A null or empty text scores 0. Rows are
        scored independently, so duplicates are preserved and empty input gives empty output.
        """
        schema = "n_words bigint, terms array<string>, density double"
        metrics = expand_struct(
            documents,
            map_column(text_or_empty("text"), lambda: Matcher(self).measure, schema),
        )
        score = col("density") / (col("density") + self.threshold)
        return metrics.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon as JSON to a new directory, so that it can be reviewed and applied to later crawls."""
        write_summary(spark, vars(self) | {"weights": dict(self.weights)}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Load a lexicon written by :meth:`save`."""
        return cls(**read_summary(spark, path))


class Match(NamedTuple):
    """A term match in normalized text. The span includes the leading space and, except for stems, the trailing one."""

    start: int
    weight: float
    stop: int
    term: str


class Matcher:
    """Aho-Corasick matcher for a lexicon, built once per task."""

    def __init__(self, lexicon: Lexicon):
        self.folder = TextNormalizer()
        self.automaton = ahocorasick.Automaton()
        self.smoothing = lexicon.smoothing_words
        # The last entry for a normalized pattern wins, so add terms by ascending weight, then exceptions (weight 0).
        entries = sorted(lexicon.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *entries,
            *((phrase, 0.0) for phrase in lexicon.exceptions),
        ]:
            pattern = self.folder.fold(term)
            if pattern.strip():
                pattern = pattern.rstrip() if term.endswith(STEM_WILDCARD) else pattern
                self.automaton.add_word(pattern, (len(pattern), weight, term))
        self.automaton.make_automaton()

    def matches(self, normalized: str) -> list[Match]:
        """Return the matches that count towards a normalized text's score. Unaccented terms match accented text too."""
        candidates = {
            Match(end_index + 1 - length, weight, end_index + 1, term)
            for variant in (
                {normalized, self.folder.without_accents(normalized)}
                if len(self.automaton)
                else ()
            )
            for end_index, (length, weight, term) in self.automaton.iter(variant)
        }
        allowlisted = sorted(match for match in candidates if not match.weight)
        starts = [match.start for match in allowlisted]
        max_stops = [0, *accumulate((match.stop for match in allowlisted), max)]
        valid_matches = sorted(
            match
            for match in candidates
            if match.stop > max_stops[bisect_right(starts, match.start)]
        )
        return list({match.start: match for match in valid_matches}.values())

    def measure(self, texts: pa.Array) -> pa.StructArray:
        rows = []
        for normalized in map(self.folder.fold, to_python_list(texts)):
            matches, word_count = self.matches(normalized), normalized.count(" ") - 1
            density = sum(match.weight for match in matches) / (
                word_count + self.smoothing
            )
            rows.append(
                (word_count, sorted({match.term for match in matches}), density)
            )
        return pa.array(rows, _METRICS_TYPE)
