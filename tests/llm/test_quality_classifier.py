"""Test the label model on simulated votes, and the quality scorer against held-out labels."""

from __future__ import annotations

from collections import Counter
from math import prod

import numpy as np
import pytest

from tallybrook.llm.corpus import read_table
from tallybrook.llm.label_model import fit_label_model
from tallybrook.llm.quality_classifier import fit_quality_model, score_quality
from tallybrook.llm.queries import quality_scores
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    with_clashing_columns,
)


def get_keep_rate_by_label(scores, labels) -> dict[int, float]:
    labeled_df = scores.join(labels, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    return dict(labeled_df.groupBy("quality").avg("kept").collect())


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_label_model_matches_per_document_expectation_maximization():
    votes = np.random.default_rng(2).choice([-1, 0, 1, 1], (200, 3))
    posteriors = [0.5 ** row.count(-1) for row in votes.tolist()]

    def compute_likelihoods(label: int) -> list[float]:
        weights = [
            posterior if label > 0 else 1 - posterior for posterior in posteriors
        ]
        correct_counts = [
            sum(weight for weight, vote in zip(weights, column) if vote == label) + 1.6
            for column in votes.T
        ]
        vote_counts = [
            sum(weight for weight, vote in zip(weights, column) if vote) + 2
            for column in votes.T
        ]
        vote_probs = [
            {0: 1, label: correct / total, -label: 1 - correct / total}
            for correct, total in zip(correct_counts, vote_counts)
        ]
        return [
            (sum(weights) + 1) * prod(map(dict.get, vote_probs, row))
            for row in votes.tolist()
        ]

    for _ in range(5):
        posteriors = [
            good / (good + bad)
            for good, bad in zip(compute_likelihoods(1), compute_likelihoods(-1))
        ]
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), max_steps=5)
    assert model.posteriors(votes) == pytest.approx(posteriors)


def test_scorer_trained_on_bounded_sample_agrees_with_held_out_labels(spark, data_dir):
    documents, labels = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(documents.filter("doc_id < 3000"), max_training_rows=1000)
    keep_rates = get_keep_rate_by_label(
        score_quality(documents.filter("doc_id >= 7000"), model), labels
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_query_scores_every_document(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    scores = quality_scores(spark, source_dir)
    keep_rates = get_keep_rate_by_label(scores, read_table(spark, source_dir, "labels"))
    assert scores.count() == read_table(spark, source_dir, "documents").count()
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_scores_all_edge_case_rows_regardless_of_partitioning(spark):
    documents = with_clashing_columns(make_corpus(spark, make_edge_case_documents()))
    model = fit_quality_model(documents)
    assert model.scorer.weights == pytest.approx(
        fit_quality_model(documents.repartition(3)).scorer.weights, abs=1e-4
    )
    scores = score_quality(documents, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_documents()
    )
    assert all(0 <= row.quality_score <= 1 for row in scores)
    assert {row[1:] for row in scores if row.doc_id in (1, 2, 3)} == {(0, False)}


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_corpus(spark, []), fit_quality_model(make_corpus(spark, []))
        ).collect()
        == []
    )
