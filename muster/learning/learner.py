"""Classifier interfaces for scoring, and for training by aggregating over partitions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The state produced by one training step. A fitted model is the list of these states.
TrainingState = dict[str, np.ndarray]

# Statistics that can be summed across blocks of rows, and whose size is independent of the row count.
Aggregates = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingBlock:
    """A few thousand labelled rows. ``x`` has shape (features, rows); ``member`` masks each fit's training rows."""

    x: np.ndarray
    y: np.ndarray
    member: np.ndarray


class Learner(ABC):
    """A binary classifier's hyperparameters. The ``steps`` passed to its methods may hold a batch of fits."""

    @abstractmethod
    def predict(self, steps: Sequence[TrainingState], x: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, with shape (fits, rows)."""

    def importances(self, steps: Sequence[TrainingState]) -> np.ndarray | None:
        """Return the model's built-in feature importances with shape (fits, features), or None if it has none."""
        return None


class AggregatingLearner(Learner):
    """A classifier trained in a few passes over the full dataset.

    Training alternates between ``measure``, which Spark runs on every block and sums, and ``advance``, which sees only
    those aggregates. Both are pure functions, so Spark can safely retry any task.
    """

    @property
    def start_rows(self) -> int:
        """The number of labelled rows, sampled using the seed, whose features are passed to ``start``."""
        return 0

    @abstractmethod
    def start(self, n_fits: int, drawn: np.ndarray) -> TrainingState:
        """Return the initial state. ``drawn`` holds the sampled rows, with shape (features, rows)."""

    def start_near(self, sample_steps: Sequence[TrainingState]) -> TrainingState:
        """Return a warm-start state, given all steps of the same fits trained on a sample.

        A warm start may save passes, but must not change the final model.
        """
        return sample_steps[0]

    @abstractmethod
    def measure(
        self, steps: Sequence[TrainingState], block: TrainingBlock
    ) -> Aggregates:
        """Compute one block's partial aggregates for the next step."""

    @abstractmethod
    def advance(
        self, steps: Sequence[TrainingState], aggregates: Aggregates
    ) -> TrainingState:
        """Compute the next state from the aggregates over all rows."""

    @abstractmethod
    def is_done(self, steps: Sequence[TrainingState]) -> bool:
        """Return whether training has finished."""

    def finish(self, steps: Sequence[TrainingState]) -> Sequence[TrainingState]:
        """Return the trained model's steps, dropping any state needed only during training."""
        return steps


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def logit(prob: np.ndarray) -> np.ndarray:
    """Return the inverse of ``sigmoid``, clipped to stay finite at 0 and 1."""
    prob = np.clip(prob, 1e-9, 1 - 1e-9)
    return np.log(prob / (1 - prob))


def deduplicate_binned_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per group of identical rows, and each row's group index.

    ``bins`` is a byte array with shape (features, rows).
    """
    keys = np.zeros(bins.shape[1], np.int64)
    key_range = 1
    for feature_bins, max_bin in zip(bins, bins.max(axis=1, initial=0).tolist()):
        if key_range >> 54:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        keys *= max_bin + 1
        keys += feature_bins
        key_range *= max_bin + 1
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    unique_idx = np.empty(len(unique_keys), np.intp)
    unique_idx[group_ids] = np.arange(len(keys))
    return unique_idx, group_ids
