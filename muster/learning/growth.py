"""Histogram-based decision tree growth. Each node considers every threshold of every candidate feature.

Trees are grown in batches to vectorize the array operations: boosted trees in lanes (one tree and one split per lane
per step), and random forest trees one level at a time. A tree is stored as a list of splits: split ``s`` moves the rows
of one leaf that exceed a threshold into the new leaf ``s + 1``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Features with more distinct values use this many quantile bins, plus thresholds on both sides of frequent values.
SPLIT_BINS = 32
CUTS_PER_INPUT = 2 * SPLIT_BINS

# Sentinel threshold that no row exceeds. It pads the splits of a tree that has stopped growing.
NO_SPLIT = 255

_ROWS_PER_CHUNK = 1024

# Forests encode each row as this unit plus its label, so one double holds both the row and positive counts exactly.
_FOREST_ROW_UNIT = 2.0**26


@dataclass(frozen=True)
class GrowthLimits:
    """Stopping criteria for tree growth. Without a ``depth``, trees grow best-first up to ``leaves`` leaves."""

    depth: int | None = None
    leaves: int | None = None
    min_leaf: int = 1
    min_split: int = 2

    @property
    def most_leaves(self) -> int:
        return self.leaves or 2**self.depth


def compute_split_candidates(values: np.ndarray) -> np.ndarray:
    """Return one feature's ascending split thresholds: midpoints between adjacent values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    cut_idx = np.arange(len(distinct) - 1)
    if len(distinct) > SPLIT_BINS:
        edges = np.searchsorted(
            np.cumsum(counts), len(values) * np.arange(1, SPLIT_BINS) / SPLIT_BINS
        )
        cut_idx = np.intersect1d(
            cut_idx, [*edges, *np.flatnonzero(counts * SPLIT_BINS >= len(values)) - 1]
        )
    return np.append(
        (distinct[cut_idx] + distinct[cut_idx + 1]) / 2,
        np.full(CUTS_PER_INPUT - len(cut_idx), np.inf),
    )


def to_bins(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return each value's bin index (the number of thresholds it exceeds), with shape (features, rows)."""
    if x.shape[1] < _ROWS_PER_CHUNK or np.isnan(x).any() or np.isnan(cuts).any():
        return np.array(
            [np.searchsorted(*cuts_and_values) for cuts_and_values in zip(cuts, x)],
            np.uint8,
        )
    # With many values and few thresholds, vectorized comparisons are faster than a binary search per value.
    bins = np.zeros(x.shape, np.uint8)
    for feature_bins, values, feature_cuts in zip(bins, np.ascontiguousarray(x), cuts):
        for cut in feature_cuts[feature_cuts < np.inf]:
            feature_bins += (values > cut).view(np.uint8)
    return bins


def _init_splits(n_trees: int, n_leaves: int, n_features: int) -> dict[str, np.ndarray]:
    dtypes = {
        "leaf": np.min_scalar_type(n_leaves - 1),
        "input": np.min_scalar_type(n_features),
        "gain": np.float32,
    }
    splits = {
        name: np.zeros((n_trees, n_leaves - 1), dtype) for name, dtype in dtypes.items()
    }
    return splits | {"cut": np.full((n_trees, n_leaves - 1), NO_SPLIT, np.uint8)}


def _find_best_splits(
    cum_hist: np.ndarray,
    row_unit: float,
    limits: GrowthLimits,
    candidate_mask: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's best histogram cell along the last axis, and its gain (the reduction in squared error)."""
    n_left = np.rint(cum_hist * (1 / row_unit))
    sums = (cum_hist - n_left * row_unit).astype(np.float32)
    n_left = n_left.astype(np.float32)
    total = np.maximum(n_left[..., -1:], 1)
    size_product = n_left * (total - n_left)
    is_allowed = candidate_mask & (
        size_product >= limits.min_leaf * (total - limits.min_leaf)
    )
    score = (
        np.square(sums - n_left * (sums[..., -1:] / total))
        * is_allowed
        / (size_product + np.float32(1e-9))
    )
    gain = score.max(axis=-1) * total[..., 0]
    total = total[..., 0]
    return score.argmax(axis=-1), gain * (
        (gain > 1e-9) & (total >= max(limits.min_split, 2 * limits.min_leaf))
    )


def grow_depthwise(
    bins: np.ndarray,
    y: np.ndarray,
    counts: np.ndarray,
    limits: GrowthLimits,
    get_features: Callable[[int], np.ndarray],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Grow depth-limited trees on binary labels. The trees share ``bins`` and weight each row by ``counts``.

    ``get_features(n)`` returns the candidate features for each of ``n`` nodes; histograms are built only for those.
    Returns the splits and each leaf's fraction of positive rows.
    """
    (n_trees, n_rows), n_bins = counts.shape, int(bins.max(initial=0)) + 1
    splits = _init_splits(n_trees, limits.most_leaves, len(bins))
    totals = np.zeros((n_trees, limits.most_leaves))
    node_ids, rows = counts.nonzero()
    packed = counts[node_ids, rows] * (_FOREST_ROW_UNIT + y[rows])
    totals[:, 0] = np.bincount(node_ids, packed, n_trees)
    # The nodes of the current level, sorted by tree.
    tree, leaf, n_splits = (
        np.arange(n_trees),
        np.zeros(n_trees, int),
        np.zeros(n_trees, int),
    )
    for _ in range(limits.depth):
        features, offsets = get_features(len(tree)), node_ids * n_bins
        cells = (
            offsets + bins.take((feature * n_rows).take(node_ids) + rows)
            for feature in features.T
        )
        histograms = [
            np.bincount(cell_ids, packed, len(tree) * n_bins).reshape(-1, n_bins)
            for cell_ids in cells
        ]
        cum_hist = np.hstack([hist.cumsum(axis=1) for hist in histograms])
        best, gain = _find_best_splits(cum_hist, _FOREST_ROW_UNIT, limits)
        nodes = np.flatnonzero(gain)
        tree, leaf, best = tree[nodes], leaf[nodes], best[nodes]
        split_feature = features[nodes, best // n_bins]
        cut = (best % n_bins).astype(np.uint8)
        split = n_splits[tree] + np.arange(len(tree)) - np.searchsorted(tree, tree)
        for name, value in (
            ("leaf", leaf),
            ("input", split_feature),
            ("cut", cut),
            ("gain", gain[nodes]),
        ):
            splits[name][tree, split] = value
        totals[tree, leaf], totals[tree, split + 1] = (
            cum_hist[nodes, best],
            cum_hist[nodes, -1] - cum_hist[nodes, best],
        )
        n_splits += np.bincount(tree, minlength=n_trees)

        if len(nodes) < len(gain):
            active = np.flatnonzero((gain > 0).take(node_ids))
            node_ids, rows, packed = (
                (np.cumsum(gain > 0) - 1).take(node_ids[active]),
                rows[active],
                packed[active],
            )
        node_ids = 2 * node_ids + (
            bins.take((split_feature * n_rows).take(node_ids) + rows)
            > cut.take(node_ids)
        )
        tree, leaf = tree.repeat(2), np.column_stack([leaf, split + 1]).ravel()
    sizes, positives = np.divmod(totals, _FOREST_ROW_UNIT)
    return splits, positives / np.maximum(sizes, 1)


class BinnedLanes:
    """Binned data with shape (lanes, features, rows). Each lane's row counts must sum to at most ``max_rows``."""

    def __init__(self, bins: np.ndarray, max_rows: int):
        self.bins = bins
        self._sizes = bins.max(axis=(0, 2), initial=0).astype(int) + 1
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._input_of = np.repeat(np.arange(len(self._sizes)), self._sizes)
        self._cut_of = (
            np.arange(len(self._input_of)) - self._starts[self._input_of]
        ).astype(np.uint8)
        offsets = (
            self._starts + len(self._input_of) * np.arange(len(bins))[:, None, None]
        )
        cell_dtype = np.min_scalar_type(len(bins) * len(self._input_of))
        self._cells = np.add(
            bins.swapaxes(1, 2), offsets.astype(cell_dtype), order="C"
        ).reshape(-1, bins.shape[1])
        # Pack both sums of a bin exactly into one double: the row count in the high bits, the target sum in the low.
        self._row_unit = 2.0 ** (max_rows.bit_length() + 1)
        self._target_unit = self._row_unit**2 * 2.0**-53

    def grow(
        self,
        targets: np.ndarray,
        counts: np.ndarray,
        limits: GrowthLimits,
        feature_mask: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Grow one least-squares tree per lane on ``targets`` in [-1, 1], weighting each row by ``counts``.

        ``feature_mask`` marks the features that each lane may use. Returns the ``leaf``, ``input``, ``cut`` and
        ``gain`` of the splits, and each row's leaf index.
        """
        n_lanes = len(self.bins)
        max_leaves = limits.most_leaves
        lanes = np.arange(n_lanes)
        leaf_dtype = np.min_scalar_type(max_leaves - 1)
        packed = counts * (
            self._row_unit
            + np.rint(targets / self._target_unit).astype(float) * self._target_unit
        )
        in_bag = counts > 0
        leaves = np.zeros(counts.shape, leaf_dtype)
        splits = _init_splits(n_lanes, max_leaves, len(self._sizes))
        feature_mask = feature_mask.repeat(self._sizes, axis=1)

        # Per-leaf state: cumulative histogram, best cell and its gain, and remaining depth.
        cum_hist = np.empty((max_leaves, n_lanes, len(self._input_of)))
        best = np.zeros((max_leaves, n_lanes), int)
        gains = np.zeros((max_leaves, n_lanes), np.float32)
        depth_budget = np.full((max_leaves, n_lanes), limits.depth or max_leaves)
        cum_hist[0] = self._sums_below(packed, in_bag)
        best[:1], gains[:1] = _find_best_splits(
            cum_hist[:1], self._row_unit, limits, feature_mask
        )
        for new_leaf in range(1, max_leaves):
            leaf = (
                gains[:new_leaf]
                if limits.leaves
                else (gains[:new_leaf] > 0) * depth_budget[:new_leaf]
            ).argmax(axis=0)
            cell, gain = best[leaf, lanes], gains[leaf, lanes]
            if not gain.any():
                break
            split_feature = self._input_of[cell]
            cut = np.where(gain > 0, self._cut_of[cell], np.uint8(NO_SPLIT))
            for name, value in (
                ("leaf", leaf),
                ("input", split_feature),
                ("cut", cut),
                ("gain", gain),
            ):
                splits[name][:, new_leaf - 1] = value
            in_leaf = leaves == leaf.astype(leaf_dtype)[:, None]
            goes_right = self.bins[lanes, split_feature] > cut[:, None]
            np.maximum(
                leaves,
                (in_leaf & goes_right).view(np.uint8) * leaf_dtype.type(new_leaf),
                out=leaves,
            )

            depth_budget[leaf, lanes] = depth_budget[new_leaf] = (
                depth_budget[leaf, lanes] - 1
            )
            gains[leaf, lanes] = 0
            can_split = (gain > 0) & (depth_budget[new_leaf] > 0)
            if new_leaf < max_leaves - 1 and can_split.any():
                # Histogram subtraction: build only the smaller child's histogram and derive its sibling's.
                parent = cum_hist[leaf, lanes]
                right_is_smaller = (2 * parent[lanes, cell] > parent[:, -1])[:, None]
                in_leaf &= in_bag & (
                    goes_right.view(np.uint8) == right_is_smaller.view(np.uint8)
                )
                in_leaf[~can_split] = False
                smaller = self._sums_below(packed, in_leaf)
                right = np.where(right_is_smaller, smaller, parent - smaller)
                cum_hist[leaf, lanes], cum_hist[new_leaf] = children = np.array(
                    [parent - right, right]
                )
                cells, child_gains = _find_best_splits(
                    children, self._row_unit, limits, feature_mask
                )
                (best[leaf, lanes], best[new_leaf]), (
                    gains[leaf, lanes],
                    gains[new_leaf],
                ) = (cells, child_gains * can_split)
        return splits, leaves

    def _sums_below(self, packed: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        """Return the packed cumulative histogram of the selected rows, with shape (lanes, cells).

        Each cell sums the rows at or below its threshold, so a feature's last cell holds the total.
        """
        (rows,), hist = row_mask.ravel().nonzero(), np.zeros(
            (len(row_mask), len(self._input_of))
        )
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = rows[start : start + _ROWS_PER_CHUNK]
            cells = self._cells.take(chunk, axis=0).ravel()
            weights = packed.take(chunk).repeat(len(self._sizes))
            hist += np.bincount(cells, weights, hist.size).reshape(hist.shape)
        hist[:, self._starts[1:]] -= hist[:, : self._sizes[0]].sum(
            axis=1, keepdims=True
        )
        return hist.cumsum(axis=1)
