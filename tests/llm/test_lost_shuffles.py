"""Test that the corpus jobs return the same rows when shuffle output is lost during execution."""

from __future__ import annotations

import pytest

import corpus_pipeline
from macadam.llm import jobs
from tests.support.losses import losing_shuffles


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.score_likelihood, jobs.report_token_lengths]
)
def test_results_are_unaffected_by_shuffle_loss(spark, sample_dir, job):
    with losing_shuffles(spark):
        rows_with_shuffle_loss = job(spark, sample_dir).collect()
    assert sorted(rows_with_shuffle_loss) == sorted(job(spark, sample_dir).collect())
