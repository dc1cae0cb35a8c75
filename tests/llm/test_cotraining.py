import numpy as np
import pytest

from loadcast.llm.corpus import SCHEMAS
from loadcast.llm.cotraining import CoTrainingConfig, classify_quality
from loadcast.llm.jobs import quality_scores
from loadcast.llm.logistic import Logistic, sigmoid
from tests.llm.texts import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import (
    assert_frames_equal,
    make_dataframe,
    collect_sorted_rows,
    to_pandas,
)


def test_held_out_accuracy_and_score_calibration(spark, medium_tables):
    scores = to_pandas(quality_scores(spark, medium_tables))
    held_out = scores[scores.role == "held_out"]
    assert len(scores) == scores.doc_id.nunique() == 1000 and len(held_out) > 20
    assert (held_out.kept == (held_out.label == 1)).mean() > 0.95
    assert scores.quality_score.mean() == pytest.approx(scores.label.mean(), abs=0.05)


def test_content_view_learns_unlabelled_spam_from_page_view(spark):
    # The spam is synthetic. Only the first type is labelled, and both types share a source.
    def generate_spam(seed: int, syllables: tuple[str, ...]) -> str:
        return generate_text(30, seed) + " " + generate_text(30, seed, syllables)

    labelled_syllables = ("zz", "xq", "kw")
    unlabelled_syllables = ("bub", "fy", "gog")
    rows = [(n, generate_text(60, n), "en", "press") for n in range(400)]
    rows += [
        (
            n,
            generate_spam(n, labelled_syllables if n < 600 else unlabelled_syllables),
            "en",
            "farm",
        )
        for n in range(400, 800)
    ]
    labels = make_dataframe(
        spark, [(n, int(n < 400)) for n in range(200, 600)], SCHEMAS["labels"]
    )

    def mean_content_score(rounds: int) -> float:
        scores = classify_quality(
            make_documents(spark, rows),
            labels,
            CoTrainingConfig(rounds, confidence=0.9),
        )
        return to_pandas(scores.where("doc_id >= 600")).content_score.mean()

    assert mean_content_score(rounds=2) < 0.1 < 0.3 < mean_content_score(rounds=0)


def test_edge_case_scores_are_independent_of_partitioning(spark, odd_docs):
    label_rows = [
        (4, 0),
        (4, 0),
        (6, 1),
        (7, 0),
        (8, 1),
        (9, 0),
        (9, 1),
        (10, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    labels = make_dataframe(spark, label_rows, SCHEMAS["labels"])
    config = CoTrainingConfig(1, 0.6, max_labelled=3, max_pseudo_labelled=4)
    scores = classify_quality(odd_docs, labels, config)
    assert collect_sorted_rows(scores, "doc_id", "label") == sort_rows(
        (row[0], dict(label_rows[:5]).get(row[0])) for row in EDGE_CASE_ROWS
    )
    assert all(
        0 < score < 1 for (score,) in collect_sorted_rows(scores, "quality_score")
    )
    assert_frames_equal(
        classify_quality(odd_docs.repartition(3), labels, config), scores
    )


def test_empty_labels_and_empty_input(spark, odd_docs, no_docs):
    labels = make_dataframe(spark, [], SCHEMAS["labels"])
    assert set(
        collect_sorted_rows(
            classify_quality(odd_docs, labels, CoTrainingConfig(1)),
            "quality_score",
            "kept",
        )
    ) == {(0.5, True)}
    assert classify_quality(no_docs, labels, CoTrainingConfig(1)).collect() == []


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 20_000)
    platt = Logistic.calibrate(
        3 * log_odds[:, None] + 3, (rng.random(20_000) < sigmoid(log_odds)).astype(int)
    )
    assert (platt.weights[0], platt.intercept) == pytest.approx((1 / 3, -1), abs=0.05)
