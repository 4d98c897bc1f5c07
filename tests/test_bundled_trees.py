"""Check that small trees pack their leaf indices into one byte and share a single lookup."""

import numpy as np
import pytest

from muster.learning import trees
from muster.learning.growth import compute_split_candidates, to_bins
from muster.learning.leaves import leaves_of


@pytest.mark.parametrize(
    ("n_leaves", "n_lookups"), [(2, 3), (4, 5), (8, 9), (16, 9), (17, 17)]
)
def test_small_trees_share_lookups_without_changing_scores(
    n_leaves, n_lookups, monkeypatch
):
    x, noise = np.split(np.random.default_rng(0).normal(size=(4, 3000)), [3])
    thresholds = np.array([compute_split_candidates(values) for values in x])
    sample = trees.BinnedSample(
        to_bins(x, thresholds), thresholds, (x[0] * x[1] > noise[0]).astype(np.uint8)
    )
    (model,), lookups = (
        trees.Boosting(trees=17, leaves=n_leaves, rate=0.1).grow([sample], [0]),
        [],
    )
    tree_outputs = (
        values.astype(float)[leaves]
        for values, leaves in zip(model["values"], leaves_of(model, sample.bins))
    )
    monkeypatch.setattr(
        trees,
        "leaves_of",
        lambda ensemble, bins: lookups.extend(leaves_of(ensemble, bins)) or lookups,
    )
    np.testing.assert_allclose(
        trees.predict_raw_binned(model, sample.bins),
        model["base"] + sum(tree_outputs),
        rtol=0,
        atol=1e-12,
    )
    assert len(lookups) == n_lookups
