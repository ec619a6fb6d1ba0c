"""Test positive-unlabelled learning on mixtures with known ground truth."""

from __future__ import annotations

import numpy as np
import pytest

from macadam.llm.jobs import read_table, score_quality
from macadam.llm.quality import QualityModel, non_negative_risk
from macadam.llm.text_features import FEATURE_NAMES, with_text_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_documents,
    random_text,
)


def test_non_negative_risk_does_not_reward_overfitting():
    assert non_negative_risk(0.6, 0.9, 0.7) == pytest.approx(0.06 + 0.16)
    assert non_negative_risk(0.6, 1.0, 0.6) == non_negative_risk(0.6, 1.0, 0.1) == 0


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_estimates_prior_and_classifies_mixture(spark, prior):
    rng = np.random.default_rng(1)

    def generate_samples(labels: np.ndarray):
        features = rng.normal(size=(len(labels), 3)) + np.outer(labels, [4, 3, 0])
        rows = zip(features.tolist(), labels.tolist(), strict=True)
        return spark.createDataFrame(rows, "features array<float>, good int")

    positive_df, unlabelled_df, test_df = (
        generate_samples(rng.binomial(1, positive_rate, 3_000))
        for positive_rate in (1, prior, prior)
    )
    model = QualityModel.fit(positive_df, unlabelled_df)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert model.score(test_df).filter("predicted = good").count() > 0.97 * 3_000


def test_scores_edge_case_rows(spark):
    high_quality = [random_text(seed, 30 + seed) for seed in range(200)]
    low_quality = [f"{random_text(seed, 1)} " * (30 + seed) for seed in range(60)]
    rows = [
        *enumerate(
            [*high_quality, *low_quality, *EDGE_CASE_TEXTS, random_text(0, 200_000)]
        ),
        (None, high_quality[0]),
        (0, high_quality[0]),
    ]
    features_df = with_text_features(
        make_documents(spark, rows, "features", "score", "trusted")
    )
    result = (
        QualityModel.fit(
            features_df.filter("doc_id < 200 AND doc_id % 2 = 0"), features_df
        )
        .score(features_df)
        .collect()
    )
    assert_rows_preserved(result, rows)
    assert len({(row.text, row.score) for row in result}) == len(
        {row.text for row in result}
    )
    for row in result:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert (
            len(row.features) == len(FEATURE_NAMES)
            if (row.text or "").strip()
            else row.score == 0
        )
        assert (
            row.predicted == (row.text in high_quality)
            or row.text not in high_quality + low_quality
        )


def test_empty_training_data_returns_default_model(spark):
    non_empty_df, empty_df = (
        with_text_features(make_documents(spark, rows))
        for rows in ([(1, "some words")], [])
    )
    model = QualityModel.fit(empty_df, non_empty_df)
    assert model == QualityModel.fit(non_empty_df, empty_df) == QualityModel((), 0.5)
    assert (
        model.score(non_empty_df).first().score == 0.5
        and model.score(empty_df).collect() == []
    )


def test_held_out_accuracy(spark, labelled_dir):
    scored_df = score_quality(spark, labelled_dir).join(
        read_table(spark, labelled_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.05


def test_model_save_load_round_trip(spark, tmp_path):
    for name, model in {
        "fitted": QualityModel((1 / 3, -2e-17, 5.0), 0.6),
        "blank": QualityModel((), 0.5),
    }.items():
        model.save(spark, str(tmp_path / name))
        assert QualityModel.load(spark, str(tmp_path / name)) == model
