"""Test lexicon matching on handwritten cases and lexicon learning on held-out data. The insults are synthetic test data."""

from __future__ import annotations

import pytest

from macadam.llm.folding import TextNormalizer
from macadam.llm.jobs import read_table, score_toxicity
from macadam.llm.lexicon_learning import learn_lexicon
from macadam.llm.toxicity import Lexicon, Matcher
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_documents,
    perturb_text,
    random_text,
)

WEIGHTS = {
    "idiot": 1,
    "loser": 1,
    "scum": 1,
    "trash": 0.5,
    "jerk*": 0.7,
    "jerks": 0.9,
    "shut up": 0.4,
}
LEXICON = Lexicon(WEIGHTS, ["trash can"])
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, terms",
    [
        ("IDIOT!! idiot$$$ @idiot", ["idiot"] * 3),
        (
            "1d10t id!ot l0s3r 1oser $cum tr@sh",
            ["idiot", "idiot", "loser", "loser", "scum", "trash"],
        ),
        ("іdіοt ｉｄｉｏｔ id\u200biot ídíót i\u0336diot", ["idiot"] * 5),
        ("idiotic closer 105 3r", []),
        ("a Trash-can full of trash", ["trash"]),
        ("trash candy", ["trash"]),
        ("jerks jerkface knee jerk", ["jerks", "jerk*", "jerk*"]),
        ("shut,\n up", ["shut up"]),
    ],
)
def test_matches_lexicon_terms(text, terms):
    assert [
        match.term for match in Matcher(LEXICON).matches(TextNormalizer().fold(text))
    ] == terms


def test_scores_are_normalized_by_length(spark):
    long_text = random_text(1, 100_000)
    rows = [
        *enumerate(["you idiot, trash", f"{long_text} idiot", *EDGE_CASE_TEXTS]),
        (None, "loser"),
        (None, "loser"),
    ]
    result = LEXICON.score(make_documents(spark, rows, "score", "density")).collect()
    assert_rows_preserved(result, rows)
    rows_by_id = {row.doc_id: row for row in result}
    assert (rows_by_id[0].n_words, rows_by_id[0].terms, rows_by_id[0].density) == (
        3,
        ["idiot", "trash"],
        1.5 / 53,
    )
    assert {row.doc_id for row in result if row.predicted} == {0, None}
    assert 0 < rows_by_id[1].score < 0.01 and all(
        row.score == 0 for row in result if row.text in EDGE_CASE_TEXTS
    )


def test_learns_stems_and_exceptions_without_near_duplicate_bias(spark):
    toxic_texts = [
        f"{random_text(n, 20)} grot {random_text(n + 500, 20)}" for n in range(60)
    ]
    toxic_texts += [
        f"{random_text(n, 20)} zwix{random_text(n + 1, 1)}" for n in range(60, 90)
    ]
    toxic_texts += [
        f"quiet bystander {perturb_text(toxic_texts[0], 0.05, seed)}"
        for seed in range(30)
    ]
    clean_texts = [random_text(n, 40) for n in range(1_000, 2_000)] + [
        f"{random_text(n, 30)} grot hole" for n in range(3_000, 3_005)
    ]
    rows = [
        *enumerate(toxic_texts + clean_texts + EDGE_CASE_TEXTS),
        (None, "no id"),
        (0, toxic_texts[0]),
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(rows))] + [
        (0, 0),
        (1, 1),
        (None, 1),
        (200, None),
    ]
    lexicon = learn_lexicon(
        make_documents(spark, rows, "toxic"),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    test_texts = [
        "so gr0t",
        "a zwixnew word",
        "the grot hole",
        "quiet bystander",
        random_text(9_999, 40),
    ]
    scored_rows = (
        lexicon.score(make_documents(spark, list(enumerate(test_texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored_rows] == [1, 1, 0, 0, 0]


def test_insufficient_training_data_returns_empty_lexicon(spark):
    documents_df = make_documents(spark, [(1, "some words")])
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert (
        learn_lexicon(documents_df, labels_df)
        == learn_lexicon(documents_df, labels_df.limit(0))
        == Lexicon({})
    )
    assert Lexicon({}).score(documents_df).first().score == 0
    assert LEXICON.score(make_documents(spark, [])).collect() == []


def test_lexicon_save_load_round_trip(spark, tmp_path):
    lexicon = Lexicon(
        WEIGHTS | {'"crétin"\n': 1 / 3},
        ["trash can"],
        threshold=0.02,
        smoothing_words=7,
    )
    lexicon.save(spark, str(tmp_path / "lexicon"))
    assert Lexicon.load(spark, str(tmp_path / "lexicon")) == lexicon


def test_held_out_accuracy(spark, labelled_dir):
    scored_df = score_toxicity(spark, labelled_dir).join(
        read_table(spark, labelled_dir, "labels"), "doc_id"
    )
    counts_df = scored_df.filter("held_out").selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    )
    true_positives, actual_positives, predicted_positives = counts_df.first()
    assert (
        actual_positives > 50
        and true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.95
    )
