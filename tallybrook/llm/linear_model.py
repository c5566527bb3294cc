"""Logistic regression on hashed features.

Feature extraction and scoring run on executors; the model is fitted on the driver, using a bounded sample.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybrook.llm.arrays import (
    to_contiguous_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
)
from tallybrook.llm.tasks import map_column


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per example."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


Featurizer = Callable[[pa.Array, int], SparseFeatures]


def build_hashed_features(
    feature_groups: list[tuple[np.ndarray, np.ndarray]], dimension: int
) -> SparseFeatures:
    """Hash groups of (integer tokens, offsets) into a sparse feature matrix.

    Each value is the square root of the token's relative frequency within its group, so a group has the same
    L2 norm in every example, regardless of token count.
    """
    flat_indices, values = [], []
    for salt, (tokens, offsets) in zip(
        mix64(np.arange(1, len(feature_groups) + 1)), feature_groups
    ):
        slots = mix64(tokens.astype(np.uint64) + salt) % np.uint64(dimension)
        sorted_indices = np.sort(
            offsets_to_segment_ids(offsets) * dimension + slots.view(np.int64)
        )
        run_starts = np.flatnonzero(is_run_start(sorted_indices))
        flat_indices.append(sorted_indices[run_starts])
        values.append(
            np.sqrt(
                np.diff(run_starts, append=len(sorted_indices))
                / np.diff(offsets)[flat_indices[-1] // dimension]
            )
        )
    order = np.concatenate(flat_indices).argsort(kind="stable")
    rows, slots = np.divmod(np.concatenate(flat_indices)[order], dimension)
    offsets = rows.searchsorted(np.arange(len(feature_groups[0][1])))
    return SparseFeatures(
        slots.astype(np.int32),
        np.concatenate(values)[order].astype(np.float32),
        offsets,
    )


def _compute_margins(
    features: SparseFeatures, weights: np.ndarray, bias: float
) -> np.ndarray:
    margins = np.full(len(features.offsets) - 1, bias)
    is_nonempty = np.diff(features.offsets) > 0
    margins[is_nonempty] += np.add.reduceat(
        weights[features.slots] * features.values, features.offsets[:-1][is_nonempty]
    )
    return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, featurize: Featurizer, column: pa.Array) -> np.ndarray:
        return sigmoid(
            _compute_margins(
                featurize(column, len(self.weights)), self.weights, self.bias
            )
        )


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (step, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def fit_logistic(
    features: SparseFeatures, targets: np.ndarray, dimension: int, penalty: float
) -> LinearModel:
    """Minimize the log loss against target probabilities, plus an L2 term of `penalty` / 2 times the squared weights."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _compute_margins(features, params[:-1], params[-1])
        errors = sigmoid(margins) - targets
        weight_gradient = np.bincount(
            features.slots,
            np.repeat(errors, np.diff(features.offsets)) * features.values,
            dimension,
        )
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * params @ params
        )
        return loss, np.append(weight_gradient, errors.sum()) + penalty * params

    params, history = np.zeros(dimension + 1), deque(maxlen=8)
    loss, gradient = objective(params)
    while -(step := _descent_direction(gradient, history)) @ gradient > 1e-4 * loss:
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return LinearModel(params[:-1].astype(np.float32), float(params[-1]))


def fit_on_sample(
    sample: DataFrame,
    featurize: Featurizer,
    dimension: int,
    penalty: float,
    to_probabilities: Callable[[pa.ChunkedArray], np.ndarray] = np.asarray,
) -> LinearModel:
    """Fit a model to a sample with columns (key, input, target). The caller must bound the sample size.

    `to_probabilities` converts targets that are not already probabilities.
    Examples are sorted by `key`, so the model does not depend on partitioning. An empty sample yields a model
    that always predicts 0.5.
    """

    def featurize_to_lists(column: pa.Array) -> list[pa.Array]:
        slots, values, offsets = featurize(column, dimension)
        return [to_list_array(slots, offsets), to_list_array(values, offsets)]

    examples = map_column(
        sample, "input", featurize_to_lists, "slots array<int>, values array<float>"
    ).toArrow()
    examples = examples.append_column(
        "probability", pa.array(to_probabilities(examples["target"]), pa.float64())
    )
    examples = examples.sort_by([("key", "ascending"), ("probability", "ascending")])
    slots = to_contiguous_array(examples["slots"])
    values = to_contiguous_array(examples["values"])
    features = SparseFeatures(
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
        lengths_to_offsets(slots.value_lengths()),
    )
    return fit_logistic(
        features, examples["probability"].to_numpy(), dimension, penalty
    )
