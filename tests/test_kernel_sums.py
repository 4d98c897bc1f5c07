"""Check the kernel SVM's shared aggregates against those computed separately for each fit."""

import numpy as np

from muster.learning import linear
from muster.learning.learner import TrainingBlock


def test_shared_rows_contribute_to_each_fit():
    rng = np.random.default_rng(0)
    design = rng.normal(size=(6, 500))
    masks = rng.random((4, 500)) < [[0], [0.3], [0.8], [1]]
    expected = [design[:, mask] @ design[:, mask].T for mask in masks]
    np.testing.assert_allclose(
        linear._sum_outer_products(design, masks), expected, atol=1e-10
    )


def test_each_fold_minimizes_its_own_objective():
    x, noise = np.split(np.random.default_rng(1).normal(size=(4, 900)), [3])
    block = TrainingBlock(
        x,
        1.0 * (x[0] * x[1] + noise[0] / 2 > 0),
        np.arange(900) % 3 != np.arange(3)[:, None],
    )
    learner = linear.KernelSVM(landmarks=20)
    steps = [learner.start(3, x[:, :20])]
    while not learner.is_done(steps):
        steps.append(learner.advance(steps, learner.measure(steps, block)))
    kernel, y_signed = steps[1], 2 * block.y - 1
    features = kernel["whitening"] @ linear._rbf_kernel(
        kernel["landmarks"], (x - kernel["mean"]) / kernel["spread"]
    )
    for weights, train_mask in zip(steps[-1]["weights"], block.member):
        dual_coefs = (
            2
            * y_signed
            * train_mask
            * np.maximum(1 - y_signed * (weights[:-1] @ features + weights[-1]), 0)
        )
        np.testing.assert_allclose(
            [*features @ dual_coefs, dual_coefs.sum()], [*weights[:-1], 0], atol=1e-6
        )
