"""Estimate labeller accuracies from their agreement alone (Dawid and Skene, 1979).

A vote is 1 for good, -1 for bad and 0 for abstain.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallybrook.llm.linear_model import sigmoid

# Pseudo-count and accuracy of each labeller's prior, which stabilizes the estimates for labellers that rarely vote.
_PRIOR_VOTES, _PRIOR_ACCURACY = 2, 0.8


class LabelModel(NamedTuple):
    """The class prior for good documents, and each labeller's accuracy when voting on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good, for each row of votes."""
        positive_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        negative_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes > 0) @ positive_weights
            + (votes < 0) @ negative_weights
        )


def _estimate_accuracies(
    weights: np.ndarray, is_correct: np.ndarray, has_voted: np.ndarray
) -> np.ndarray:
    return (weights @ is_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
        weights @ has_voted + _PRIOR_VOTES
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit the model by expectation-maximisation over the distinct rows of `votes`, weighted by document `counts`.

    Initially each negative vote halves the probability of being good, since a single defect can make a text bad.
    """
    posteriors = 0.5 ** (votes < 0).sum(axis=1)
    for _ in range(max_steps):
        good_counts = counts * posteriors
        bad_counts = counts * (1 - posteriors)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            _estimate_accuracies(good_counts, votes > 0, votes != 0),
            _estimate_accuracies(bad_counts, votes < 0, votes != 0),
        )
        posteriors, prev_posteriors = model.posteriors(votes), posteriors
        if np.allclose(posteriors, prev_posteriors):
            break
    return model
