"""Check the aggregates and peak memory usage of a logistic regression pass."""

import tracemalloc

import numpy as np
import pytest

from muster.learning.learner import TrainingBlock, sigmoid
from muster.learning.linear import Logistic


def _make_test_case(scale):
    rng = np.random.default_rng(0)
    block = TrainingBlock(
        rng.normal(size=(3, 4001)),
        rng.integers(2, size=4001) * 1.0,
        rng.random((50, 4001)) < 0.8,
    )
    return block, scale * rng.normal(size=(50, 4))


@pytest.mark.parametrize("scale", [0, 1, 1000])
def test_aggregates_match_reference_formulas_at_any_margin(scale):
    block, weights = _make_test_case(scale)
    design = np.vstack([block.x, np.ones(len(block.y))])
    margin = weights @ design
    proba = sigmoid(margin)
    expected = {
        "rows": block.member.sum(axis=1),
        "positives": block.member @ block.y,
        "loss": ((np.logaddexp(0, margin) - block.y * margin) * block.member).sum(
            axis=1
        ),
        "gradient": ((proba - block.y) * block.member) @ design.T,
        "hessian": np.einsum(
            "fr,ar,br->fab", proba * (1 - proba) * block.member, design, design
        ),
    }
    actual = Logistic().measure([{"weights": weights}], block)
    for name, value in expected.items():
        np.testing.assert_allclose(actual[name], value, rtol=1e-11, atol=1e-10)


def test_peak_memory_stays_below_three_fits_by_rows_arrays():
    block, weights = _make_test_case(1)
    tracemalloc.start()
    try:
        Logistic().measure([{"weights": weights}], block)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * 8 * block.member.size
