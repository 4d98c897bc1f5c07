"""Logistic regression and an RBF-kernel support vector machine, both fitted by Newton's method.

Each pass aggregates the loss, gradient and Hessian of every fit. Convergence takes about seven passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from muster.learning.learner import (
    TrainingBlock,
    TrainingState,
    AggregatingLearner,
    Aggregates,
    deduplicate_binned_rows,
    logit,
    sigmoid,
)

MAX_PASSES = 100
_TOLERANCE = 1e-9
_SATURATION_MARGIN = 40.0

# The product of this many odds does not overflow, even at the saturation margin.
_FACTORS_PER_LOG = 16

# The maximum number of rows whose kernel matrix is held in memory at once during scoring.
_KERNEL_CHUNK_ROWS = 1024

# The bin centres of the margin histogram used for calibration.
_MARGIN_GRID = np.linspace(-4, 4, 513)


def _add_intercept(x: np.ndarray) -> np.ndarray:
    return np.vstack([x, np.ones(x.shape[1])])


def init_newton_state(n_fits: int, n_features: int) -> TrainingState:
    weights = np.zeros((n_fits, n_features + 1))
    return {
        "weights": weights,
        "accepted": weights,
        "loss": np.full(n_fits, np.inf),
        "done": np.zeros(n_fits, bool),
    }


def _warm_start_newton(state: TrainingState) -> TrainingState:
    """Warm-start from the weights fitted on a sample, unless that sample contained only one class."""
    weights = state["weights"] * state["weights"][:, :-1].any(axis=1, keepdims=True)
    return init_newton_state(len(weights), weights.shape[1] - 1) | {
        "weights": weights,
        "accepted": weights,
    }


def _compute_hessians(design: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Sum the rows' outer products per fit, weighted by ``curvatures``. With many fits, the products are reused."""
    if 2 * len(curvatures) < len(design):
        return np.array(
            [
                scaled @ scaled.T
                for scaled in (design * scale for scale in np.sqrt(curvatures))
            ]
        )
    hessians = np.empty((len(curvatures), len(design), len(design)))
    for i, values in enumerate(design):
        hessians[:, i, i:] = hessians[:, i:, i] = curvatures @ (design[i:] * values).T
    return hessians


def _sum_logs(factors: np.ndarray) -> np.ndarray:
    """Return each fit's sum of logarithms. Multiplication is far cheaper, so take one log per group of factors."""
    n_grouped = factors.shape[1] - factors.shape[1] % _FACTORS_PER_LOG
    products = (
        factors[:, :n_grouped].reshape(len(factors), _FACTORS_PER_LOG, -1).prod(axis=1)
    )
    return np.log(products).sum(axis=1) + np.log(factors[:, n_grouped:]).sum(axis=1)


def _newton_sums(
    block: TrainingBlock, loss: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> Aggregates:
    """Return each fit's loss, gradient and Hessian, along with its row count and positive count."""
    member_bits = np.packbits(block.member, axis=1)
    return {
        "rows": np.bitwise_count(member_bits).sum(axis=1, dtype=int),
        "positives": np.bitwise_count(member_bits & np.packbits(block.y > 0)).sum(
            axis=1, dtype=int
        ),
        "loss": loss,
        "gradient": gradients,
        "hessian": hessians,
    }


def newton_step(
    state: TrainingState, aggregates: Aggregates, c: float
) -> TrainingState:
    """Take a Newton step on ``c`` times the total loss plus half the squared weights; the intercept is not penalised.

    Backtracks by halving any step that increased the objective. A fit with only one class predicts that class.
    """
    weights = state["weights"]
    penalty_mask = np.append(np.ones(weights.shape[1] - 1), 0)
    loss = c * aggregates["loss"] + 0.5 * weights**2 @ penalty_mask
    gradient = c * aggregates["gradient"] + weights * penalty_mask
    delta = np.linalg.solve(
        c * aggregates["hessian"] + np.diag(penalty_mask + 1e-12), gradient[..., None]
    )[..., 0]

    improved = loss <= state["loss"] * (1 + _TOLERANCE)
    proposal = np.where(
        improved[:, None], weights - delta, (weights + state["accepted"]) / 2
    )
    one_class = (aggregates["positives"] == 0) | (
        aggregates["positives"] == aggregates["rows"]
    )
    saturated = np.outer(
        np.where(aggregates["positives"] > 0, _SATURATION_MARGIN, -_SATURATION_MARGIN),
        1 - penalty_mask,
    )
    converged = improved & ((gradient * delta).sum(axis=1) <= _TOLERANCE * loss)
    return {
        "weights": np.select(
            [state["done"][:, None], one_class[:, None]], [weights, saturated], proposal
        ),
        "accepted": np.where(improved[:, None], weights, state["accepted"]),
        "loss": np.where(improved, loss, state["loss"]),
        "done": state["done"] | one_class | converged,
    }


def check_convergence(all_done: bool, n_passes: int) -> bool:
    """Return whether Newton's method has converged. Raise ``ArithmeticError`` if it has not after ``MAX_PASSES``."""
    if not all_done and n_passes >= MAX_PASSES:
        raise ArithmeticError(
            f"Newton's method did not converge in {MAX_PASSES} passes; are all inputs finite?"
        )
    return all_done


@dataclass(frozen=True)
class Logistic(AggregatingLearner):
    """Logistic regression on unscaled features. Minimises ``c`` times total log loss plus half the squared weights."""

    c: float = 1.0

    def start(self, n_fits, drawn):
        return init_newton_state(n_fits, len(drawn))

    def start_near(self, sample_steps):
        return _warm_start_newton(sample_steps[-1])

    def measure(self, steps, block):
        """Derive the loss, gradient and Hessian from the odds of the wrong class. Zeroing the odds masks out a row."""
        design = _add_intercept(block.x)
        design *= 1 - 2 * block.y
        margin = steps[-1]["weights"] @ design
        excess_loss = 0
        if margin.max(initial=0) > _SATURATION_MARGIN:
            excess_loss = (
                np.maximum(margin - _SATURATION_MARGIN, 0) * block.member
            ).sum(axis=1)
            np.minimum(margin, _SATURATION_MARGIN, out=margin)
        odds = np.exp(margin, out=margin)
        odds *= block.member
        odds_plus_one = odds + 1
        loss = _sum_logs(odds_plus_one) + excess_loss
        p_correct = np.reciprocal(odds_plus_one, out=odds_plus_one)
        p_wrong = np.multiply(odds, p_correct, out=odds)
        return _newton_sums(
            block,
            loss,
            p_wrong @ design.T,
            _compute_hessians(design, np.multiply(p_wrong, p_correct, out=p_correct)),
        )

    def advance(self, steps, aggregates):
        return newton_step(steps[-1], aggregates, self.c)

    def is_done(self, steps):
        return check_convergence(steps[-1]["done"].all(), len(steps) - 1)

    def predict(self, steps, x):
        return sigmoid(steps[-1]["weights"] @ _add_intercept(x))

    def importances(self, steps):
        """Return the absolute weights, excluding the intercept."""
        return np.abs(steps[-1]["weights"][:, :-1])


@dataclass(frozen=True)
class KernelSVM(AggregatingLearner):
    """A support vector machine with squared hinge loss and an RBF kernel, calibrated to probabilities.

    The exact kernel compares all pairs of rows. The Nystroem approximation instead compares each standardised row with
    a fixed number of ``landmarks``, which are labelled rows sampled using the seed. The first pass computes the feature
    scales, Newton passes fit the weights, and the last pass fits Platt scaling to a histogram of the margins.
    The Hessian depends only on which rows violate the margin, so later passes update it from just the rows that cross.
    """

    c: float = 1.0
    landmarks: int = 128

    @property
    def start_rows(self):
        return self.landmarks

    def start(self, n_fits, drawn):
        return {"drawn": drawn} | init_newton_state(n_fits, drawn.shape[1])

    def start_near(self, sample_steps):
        return sample_steps[0] | _warm_start_newton(sample_steps[-1])

    def measure(self, steps, block):
        if len(steps) == 1:
            design = _add_intercept(block.x)
            return {"moments": design @ design.T}
        design = _build_kernel_design_matrix(steps[1], block.x)
        margin = steps[-1]["weights"] @ _build_whitening_matrix(steps[1]) @ design
        if self._is_fitted(steps):
            return _build_margin_histogram(margin, block)
        sign = 2 * block.y - 1
        slack = np.maximum(1 - sign * margin, 0) * block.member
        if "hessian" in steps[-1]:
            was_active = block.member & (
                sign
                * (steps[-2]["weights"] @ _build_whitening_matrix(steps[1]) @ design)
                < 1
            )
            hessians = 2 * _compute_outer_product_deltas(design, was_active, slack > 0)
        else:
            hessians = 2 * _sum_outer_products(design, slack > 0)
        return _newton_sums(
            block, (slack**2).sum(axis=1), (-2 * sign * slack) @ design.T, hessians
        )

    def advance(self, steps, aggregates):
        if len(steps) == 1:
            return steps[0] | _fit_landmarks(aggregates["moments"], steps[0]["drawn"])
        if not self._is_fitted(steps):
            whitening = _build_whitening_matrix(steps[1])
            hessian = steps[-1].get("hessian", 0) + aggregates["hessian"]
            whitened = {
                "gradient": aggregates["gradient"] @ whitening.T,
                "hessian": whitening @ hessian @ whitening.T,
            }
            return newton_step(steps[-1], aggregates | whitened, self.c) | {
                "hessian": hessian
            }
        sigmoids = [
            _fit_platt_scaling(rows, positives)
            for rows, positives in zip(aggregates["rows"], aggregates["positives"])
        ]
        return {"weights": steps[-1]["weights"], "sigmoid": np.array(sigmoids)}

    def _is_fitted(self, steps: Sequence[TrainingState]) -> bool:
        return check_convergence(steps[-1]["done"].all(), len(steps) - 2)

    def is_done(self, steps):
        return "sigmoid" in steps[-1]

    def finish(self, steps):
        return [
            {name: array for name, array in step.items() if name != "hessian"}
            for step in steps
        ]

    def predict(self, steps, x):
        slope, intercept = steps[-1]["sigmoid"].T[..., None]
        weights = steps[-1]["weights"] @ _build_whitening_matrix(steps[1])
        chunks = np.array_split(x, 1 + x.shape[1] // _KERNEL_CHUNK_ROWS, axis=1)
        margin = np.hstack(
            [weights @ _build_kernel_design_matrix(steps[1], chunk) for chunk in chunks]
        )
        return sigmoid(slope * _margin_to_log_odds(margin) + intercept)


def _rbf_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the RBF kernel between the columns of ``a`` and ``b``. The bandwidth assumes unit-variance features."""
    return np.exp(
        (2 * a.T @ b - (a**2).sum(axis=0)[:, None] - (b**2).sum(axis=0)) / len(a)
    )


def _fit_landmarks(moments: np.ndarray, drawn: np.ndarray) -> TrainingState:
    """Standardise the sampled rows using the full dataset's moments, and compute their kernel's whitening matrix."""
    mean = moments[-1, :-1] / moments[-1, -1]
    variance = np.diag(moments)[:-1] / moments[-1, -1] - mean**2
    std = np.sqrt(np.where(variance > 1e-9, variance, 1))
    landmarks = (drawn - mean[:, None]) / std[:, None]
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            _rbf_kernel(landmarks, landmarks) + 1e-6 * np.eye(drawn.shape[1])
        )
    )
    return {
        "mean": mean[:, None],
        "spread": std[:, None],
        "landmarks": landmarks,
        "whitening": whitening,
    }


def _build_kernel_design_matrix(kernel: TrainingState, x: np.ndarray) -> np.ndarray:
    """Compute ``_rbf_kernel`` between landmarks and standardised rows, plus the intercept, in one matrix product."""
    landmarks = kernel["landmarks"]
    scaled = (x - kernel["mean"]) / kernel["spread"]
    factors = np.zeros((len(x) + 2, landmarks.shape[1] + 1))
    factors[:-2, :-1], factors[-2, :-1], factors[-1, :-1] = (
        2 * landmarks,
        -1,
        -(landmarks**2).sum(axis=0),
    )
    exponents = _add_intercept(np.vstack([scaled, (scaled**2).sum(axis=0)])).T @ (
        factors / len(x)
    )
    return np.exp(exponents, out=exponents).T


def _build_whitening_matrix(kernel: TrainingState) -> np.ndarray:
    """Build the matrix that maps the output of ``_build_kernel_design_matrix`` to the features the weights multiply.

    The transform is linear, so it is applied to aggregates instead of individual rows.
    """
    whitening = np.eye(len(kernel["whitening"]) + 1)
    whitening[:-1, :-1] = kernel["whitening"]
    return whitening


def _sum_outer_products(design: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Sum the outer products of each fit's ``counted`` rows. Rows shared by the same fits are summed only once."""
    unique_idx, group_ids = deduplicate_binned_rows(counted.view(np.uint8))
    sums = np.zeros((len(counted), len(design), len(design)))
    for group_id, fits in enumerate(map(np.flatnonzero, counted.T[unique_idx])):
        if len(fits):
            group_rows = design.T[group_ids == group_id]
            products = group_rows.T @ group_rows
            for fit in fits:
                sums[fit] += products
    return sums


def _compute_outer_product_deltas(
    design: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return the change in ``_sum_outer_products`` when the row mask goes from ``before`` to ``after``."""
    deltas = np.empty((len(after), len(design), len(design)))
    for delta, row_mask, changed_idx in zip(
        deltas, after, map(np.flatnonzero, before != after)
    ):
        changed_rows = design.T[changed_idx]
        np.matmul(
            changed_rows.T * np.where(row_mask[changed_idx], 1.0, -1.0),
            changed_rows,
            out=delta,
        )
    return deltas


def _margin_to_log_odds(margin: np.ndarray) -> np.ndarray:
    """Convert margins, which estimate ``2p - 1`` under squared hinge loss, to log odds with linear tails."""
    clipped = np.clip(margin, -0.8, 0.8)
    return logit((1 + clipped) / 2) + 2 * (margin - clipped)


def _build_margin_histogram(margin: np.ndarray, block: TrainingBlock) -> Aggregates:
    nearest_bins = np.rint(
        np.interp(margin, _MARGIN_GRID[[0, -1]], [0, len(_MARGIN_GRID) - 1])
    ).astype(int)
    return {
        name: np.array(
            [
                np.bincount(bins, weight, len(_MARGIN_GRID))
                for bins, weight in zip(nearest_bins, weights)
            ]
        )
        for name, weights in {
            "rows": block.member,
            "positives": block.member * block.y,
        }.items()
    }


def _fit_platt_scaling(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of the sigmoid that maps margins to probabilities, using Platt's smoothed labels."""
    negatives = rows - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    design = _add_intercept(_margin_to_log_odds(_MARGIN_GRID[None]))
    coef = np.zeros(2)
    for _ in range(25):
        prob = sigmoid(coef @ design)
        hessian = (design * rows * prob * (1 - prob)) @ design.T + 1e-6 * np.eye(2)
        coef = coef - np.linalg.solve(hessian, design @ (rows * prob - targets))
    return coef
