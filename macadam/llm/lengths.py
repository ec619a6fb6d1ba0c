"""Exact token counts from a histogram of document token lengths.

A corpus of ``t`` tokens has at most ``sqrt(2 t) + 1`` distinct lengths, so the histogram is small and
takes a single pass to build. Its suffix sums give totals, quantiles and the token count after truncation
to any context limit, without rescanning the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from macadam.llm.bpe import BytePairTokenizer
from macadam.llm.frames import store
from macadam.operators.ordering import with_preceding_total


@dataclass(frozen=True)
class LengthHistogram:
    """Document counts by token length.

    Attributes:
        table: One row per length ``n_tokens``, with its ``n_docs`` and these cumulative columns:
            ``longer_docs`` and ``longer_tokens``, summed over all longer documents,
            ``quantile``, the fraction of documents of at most this length, and
            ``truncated_tokens``, the corpus total if every document is truncated to this length.
        total_docs: The number of documents.
        total_tokens: The number of tokens across all documents.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of_texts(
        cls, documents_df: DataFrame, tokenizer: BytePairTokenizer
    ) -> LengthHistogram:
        """Build the histogram by tokenizing the full ``text`` of every row, including duplicates.

        Null and empty texts have length 0. Other columns are ignored. An empty input gives no rows and totals of 0.
        """
        return cls.of_lengths(
            documents_df.select(tokenizer.count_tokens("text").alias("n_tokens"))
        )

    @classmethod
    def of_lengths(cls, lengths_df: DataFrame) -> LengthHistogram:
        """Build the histogram from an ``n_tokens`` column, treating null as 0."""
        length = expr("bigint(coalesce(n_tokens, 0)) AS n_tokens")
        bins_df = store(lengths_df.groupBy(length).agg(count("*").alias("n_docs")))
        total_docs, total_tokens = bins_df.selectExpr(
            "coalesce(sum(n_docs), 0)", "coalesce(sum(n_docs * n_tokens), 0)"
        ).first()
        cumulative_df = bins_df.withColumn("longest_first", -col("n_tokens"))
        for output_col, value_expr in (
            ("longer_docs", "n_docs"),
            ("longer_tokens", "n_docs * n_tokens"),
        ):
            cumulative_df = with_preceding_total(
                cumulative_df, ["longest_first"], expr(value_expr), output_col
            )
        histogram_df = cumulative_df.selectExpr(
            "* EXCEPT (longest_first)",
            f"try_divide({total_docs}L - longer_docs, {total_docs}L) AS quantile",
            f"{total_tokens}L - longer_tokens + longer_docs * n_tokens AS truncated_tokens",
        )
        return cls(store(histogram_df), total_docs, total_tokens)

    def quantiles(self, probabilities: Sequence[float]) -> dict[float, int | None]:
        """Return the exact token length quantile for each probability, or None if there are no documents.

        Each is the smallest observed length that covers at least that fraction of the documents.
        """
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("Shares lie between 0 and 1")
        max_longer_docs = (
            self.total_docs - math.ceil(Fraction(str(p)) * self.total_docs)
            for p in probabilities
        )
        return self._answer(
            probabilities,
            [
                f"min(n_tokens) FILTER (WHERE longer_docs <= {num_docs}L)"
                for num_docs in max_longer_docs
            ],
        )

    def truncated_totals(self, limits: Sequence[int]) -> dict[int, int]:
        """For each context limit, return the total token count after truncating every document to it."""
        if any(limit < 0 for limit in limits):
            raise ValueError("Limits cannot be negative")

        def build_total_expr(limit: int) -> str:
            total_at_limit = f"truncated_tokens - (n_docs + longer_docs) * greatest(n_tokens - {limit}L, 0)"
            return f"coalesce(min_by({total_at_limit}, n_tokens) FILTER (WHERE n_tokens >= {limit}L), {self.total_tokens}L)"

        return self._answer(limits, [build_total_expr(int(limit)) for limit in limits])

    def _answer(self, keys: Sequence, agg_exprs: list[str]) -> dict:
        return dict(
            zip(
                keys,
                self.table.selectExpr(*agg_exprs).first() if agg_exprs else (),
                strict=True,
            )
        )
