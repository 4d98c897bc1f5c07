"""Check that scoring prunes tree splits whose thresholds fall outside the range of the input rows."""

import numpy as np
import pytest

from muster.learning import trees
from muster.learning.growth import NO_SPLIT, compute_split_candidates, to_bins
from muster.learning.leaves import leaves_of


@pytest.mark.parametrize(
    "learner",
    [trees.Forest(trees=20, depth=9), trees.Boosting(trees=20, leaves=31, rate=0.1)],
)
@pytest.mark.parametrize(("low", "high"), [(0, 9), (12, 20), (25, 255), (7, 7)])
def test_prunes_out_of_range_splits_without_changing_scores(
    learner, low, high, monkeypatch
):
    x, noise = np.split(np.random.default_rng(0).normal(size=(4, 3000)), [3])
    thresholds = np.array([compute_split_candidates(values) for values in x])
    sample = trees.BinnedSample(
        to_bins(x, thresholds), thresholds, (x[0] * x[1] > noise[0]).astype(np.uint8)
    )
    (model,), bins, evaluated_thresholds = (
        learner.grow([sample], [0]),
        sample.bins.clip(low, high),
        [],
    )
    tree_outputs = (
        values.astype(float)[leaves]
        for values, leaves in zip(model["values"], leaves_of(model, bins))
    )
    monkeypatch.setattr(
        trees,
        "leaves_of",
        lambda ensemble, rows: evaluated_thresholds.extend(ensemble["cut"].ravel())
        or leaves_of(ensemble, rows),
    )
    np.testing.assert_allclose(
        trees.predict_raw_binned(model, bins),
        model["base"] + sum(tree_outputs),
        rtol=0,
        atol=1e-12,
    )
    assert all(
        low <= threshold < high or threshold == NO_SPLIT
        for threshold in evaluated_thresholds
    )
