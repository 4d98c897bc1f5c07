"""Gradient-boosted trees and random forests.

Boosting scans its rows once per split of every tree, and a study has millions of trees. Each fit therefore trains
on a sample of at most ``max_rows`` labelled rows, and Spark parallelizes across fits rather than across rows.
Sample size is the only limit: all other hyperparameters apply as specified, and all rows are scored.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from muster.learning.growth import (
    NO_SPLIT,
    BinnedLanes,
    GrowthLimits,
    grow_depthwise,
    to_bins,
)
from muster.learning.learner import (
    Learner,
    TrainingState,
    deduplicate_binned_rows,
    logit,
    sigmoid,
)
from muster.learning.leaves import bundle_trees, leaves_of, prune_trees

# Trees are grown in vectorized batches (one lane per tree) of about this many rows in total, to fit in the CPU cache.
LANE_ROWS = 1 << 16

# Maximum number of rows that a single task trains a model on.
MAX_SAMPLE_ROWS = 1_000_000

# Lower bound on the per-row Hessian. It limits a leaf's Newton step when the model is confident but wrong.
_MIN_HESSIAN = 0.01

# Maximum number of leaf combinations in a lookup table shared by several trees.
_JOINT_LEAVES = 1 << 12

_LEAF_INDICES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class BinnedSample:
    """Training data for one fit: ``bins`` of shape (inputs, rows), the bin edges ``cuts``, and the labels ``y``."""

    bins: np.ndarray
    cuts: np.ndarray
    y: np.ndarray


@dataclass(frozen=True, kw_only=True)
class TreeEnsemble(Learner):
    """Base class for boosted trees and random forests.

    ``max_rows`` caps the labelled rows per fit and cannot exceed one million. Each seed and fold draws its own sample,
    so averaging over fits uses proportionally more rows.
    """

    trees: int
    max_rows: int = 20_000

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_rows <= MAX_SAMPLE_ROWS:
            raise ValueError(
                "An ensemble needs a tree, and from one to a million rows."
            )

    @abstractmethod
    def grow(
        self, samples: Sequence[BinnedSample], seeds: Sequence[int]
    ) -> list[TrainingState]:
        """Train one independent model per sample. All samples must have the same number of inputs."""

    @abstractmethod
    def chance(self, raw_score: np.ndarray) -> np.ndarray:
        """Convert the raw score (the sum of the tree outputs) to a positive-class probability."""

    def predict(self, steps, x):
        return self.chance(predict_raw(steps[0], x))[None]

    def importances(self, steps):
        """Return each input's fraction of the total split gain."""
        gains = steps[0]["gains"]
        return gains[None] / max(gains.sum(), np.finfo(float).tiny)


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeEnsemble):
    """Gradient-boosted trees with log loss, limited by ``depth``, or by ``leaves`` with best-first growth.

    Each tree subsamples ``row_share`` of the rows and ``feature_share`` of the inputs. It is fitted to the
    residuals, and its leaf values are Newton steps with ``l1`` and ``l2`` regularization.
    """

    rate: float
    depth: int | None = None
    leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf: int = 1
    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (self.depth or self.leaves):
            raise ValueError("Boosted trees need a depth or a number of leaves.")

    def chance(self, raw_score):
        return sigmoid(raw_score)

    def grow(self, samples, seeds):
        n_inputs = len(samples[0].bins)
        sizes = np.array([len(sample.y) for sample in samples])
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        bins = np.zeros((len(samples), n_inputs, sizes.max()), np.uint8)
        y = np.zeros(valid_mask.shape, np.float32)
        for lane, sample in enumerate(samples):
            bins[lane, :, : sizes[lane]], y[lane, : sizes[lane]] = sample.bins, sample.y
        lanes = BinnedLanes(bins, self.max_rows)
        limits = GrowthLimits(self.depth, self.leaves, self.min_leaf)
        rngs = list(map(_create_rng, seeds))
        features_per_tree = self.feature_share * n_inputs
        feature_masks = np.stack(
            [
                _sample_mask(rng, features_per_tree, (self.trees, n_inputs))
                for rng in rngs
            ],
            axis=1,
        )

        base_scores = logit(y.sum(axis=1, dtype=float) / np.maximum(sizes, 1))
        margins = np.zeros_like(y) + base_scores.astype(np.float32)[:, None]
        draws = np.zeros_like(y)
        trees = []
        for feature_mask in feature_masks:
            for rng, lane_draws, size in (
                zip(rngs, draws, sizes) if self.row_share < 1 else ()
            ):
                rng.random(dtype=np.float32, out=lane_draws[:size])
            row_mask = valid_mask & (draws < self.row_share)
            probabilities = sigmoid(margins)
            splits, leaves = lanes.grow(
                y - probabilities, row_mask, limits, feature_mask
            )
            leaf_indices = _to_flat_leaf_indices(leaves, limits.most_leaves)
            residual_sums = _sum_by_leaf(
                leaf_indices, row_mask * (y - probabilities), limits
            )
            hessian_sums = _sum_by_leaf(
                leaf_indices,
                row_mask
                * np.maximum(probabilities * (1 - probabilities), _MIN_HESSIAN),
                limits,
            )
            leaf_values = (
                self.rate
                * (residual_sums - residual_sums.clip(-self.l1, self.l1))
                / (hessian_sums + self.l2 + 1e-9)
            ).astype(np.float32)
            margins += leaf_values.take(leaf_indices)
            trees.append(splits | {"values": leaf_values})
        by_lane = {
            name: np.stack([tree[name] for tree in trees], axis=1) for name in trees[0]
        }
        return [
            _build_tree_model(
                {name: arrays[lane] for name, arrays in by_lane.items()},
                sample,
                base_scores[lane],
            )
            for lane, sample in enumerate(samples)
        ]


@dataclass(frozen=True, kw_only=True)
class Forest(TreeEnsemble):
    """A random forest. Each tree uses a bootstrap sample and considers sqrt(n_inputs) random inputs at each node."""

    depth: int
    min_split: int = 2

    def chance(self, raw_score):
        return raw_score.clip(0, 1)

    def grow(self, samples, seeds):
        return [
            self._grow_one(sample, _create_rng(seed))
            for sample, seed in zip(samples, seeds)
        ]

    def _grow_one(
        self, sample: BinnedSample, rng: np.random.Generator
    ) -> TrainingState:
        (n_inputs, n_rows), limits, trees = (
            sample.bins.shape,
            GrowthLimits(self.depth, min_split=self.min_split),
            [],
        )
        batch_size = 1 + LANE_ROWS // (4 * max(n_rows, 500))

        def sample_features(n_nodes: int) -> np.ndarray:
            return rng.random((n_nodes, n_inputs), np.float32).argsort()[
                :, : math.ceil(math.sqrt(n_inputs))
            ]

        for start in range(0, self.trees, batch_size):
            bootstrap_indices = rng.integers(
                max(n_rows, 1), size=(min(batch_size, self.trees - start), n_rows)
            )
            counts = np.array(
                [
                    np.bincount(row_indices, minlength=n_rows)
                    for row_indices in bootstrap_indices
                ]
            )
            splits, positive_rates = grow_depthwise(
                sample.bins, sample.y, counts, limits, sample_features
            )
            trees.append(
                splits | {"values": (positive_rates / self.trees).astype(np.float32)}
            )
        forest = {
            name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]
        }
        return _build_tree_model(forest, sample, 0.0)


def iter_leaf_indices(model: TrainingState, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield leaf indices into the model's flattened ``values``, in chunks of shape (rows, trees)."""
    n_trees, n_leaves = model["values"].shape
    chunk_rows = math.ceil(_LEAF_INDICES_PER_CHUNK / n_trees)
    for start in range(0, bins.shape[1], chunk_rows):
        yield _to_flat_leaf_indices(
            np.array(list(leaves_of(model, bins[:, start : start + chunk_rows]))),
            n_leaves,
        ).T


def find_unique_bin_patterns(
    x: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bin patterns in ``x``, with shape (inputs, patterns), and each column's pattern index."""
    bins = to_bins(x, cuts)
    unique_indices, pattern_ids = deduplicate_binned_rows(bins)
    return bins.take(unique_indices, axis=1), pattern_ids


def predict_raw(model: TrainingState, x: np.ndarray) -> np.ndarray:
    """Return the summed tree outputs for each column of ``x``: log odds for boosting, a probability for a forest.

    Rows with identical bins are scored only once.
    """
    bins, pattern_ids = find_unique_bin_patterns(x, model["cuts"])
    return predict_raw_binned(model, bins)[pattern_ids]


def predict_raw_binned(model: TrainingState, bins: np.ndarray) -> np.ndarray:
    """Compute ``predict_raw`` for already binned rows. Small trees share one lookup table of summed leaf values."""
    if not (n_rows := bins.shape[1]):
        return np.zeros(0)
    (model, leaf_tables), max_lookup_size = bundle_trees(prune_trees(model, bins)), min(
        _JOINT_LEAVES, 64 + n_rows // 4
    )
    total = np.zeros(n_rows)
    lookup = np.zeros(1)
    lookup_indices = np.zeros(n_rows, np.uint8)
    for leaf_values, leaves in zip(leaf_tables, leaves_of(model, bins)):
        if len(leaf_values) * len(lookup) > max_lookup_size:
            total += lookup.take(lookup_indices, mode="wrap")
            lookup, lookup_indices = leaf_values, leaves
        else:
            stride = (np.uint8 if len(leaf_values) * len(lookup) <= 256 else np.uint16)(
                len(lookup)
            )
            lookup = (leaf_values[:, None] + lookup).ravel()
            lookup_indices = leaves * stride + lookup_indices
    return model["base"] + (total + lookup.take(lookup_indices, mode="wrap"))


def _build_tree_model(
    trees: TrainingState, sample: BinnedSample, base: float
) -> TrainingState:
    n_splits = np.count_nonzero((trees["cut"] < NO_SPLIT).any(axis=0))
    return {
        **{name: trees[name][:, :n_splits].copy() for name in ("leaf", "input", "cut")},
        "values": trees["values"][:, : n_splits + 1].copy(),
        "gains": np.bincount(
            trees["input"].ravel(), trees["gain"].ravel(), len(sample.bins)
        ),
        "cuts": sample.cuts,
        "base": np.array(base),
    }


def _to_flat_leaf_indices(leaves: np.ndarray, n_leaves: int) -> np.ndarray:
    return leaves + n_leaves * np.arange(len(leaves))[:, None]


def _sum_by_leaf(
    leaf_indices: np.ndarray, values: np.ndarray, limits: GrowthLimits
) -> np.ndarray:
    return np.bincount(
        leaf_indices.ravel(), values.ravel(), len(leaf_indices) * limits.most_leaves
    ).reshape(len(leaf_indices), -1)


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**32)


def _sample_mask(
    rng: np.random.Generator, count: float, shape: tuple[int, ...]
) -> np.ndarray:
    """Return a boolean mask that selects ``count`` random entries (rounded, at least one) along the last axis."""
    draws = rng.random(shape, np.float32)
    return draws <= np.sort(draws)[..., [max(1, round(count)) - 1]]
