"""Check that tree models with overlapping features bin each feature only once."""

import numpy as np
import pyarrow as pa

from muster.learning import scoring, trees
from muster.learning.fits import FitSpec, TrainedModel
from muster.learning.growth import compute_split_candidates, to_bins


def test_feature_is_binned_once_across_models_with_same_thresholds(monkeypatch):
    x = np.random.default_rng(0).normal(size=(3, 600))
    learner = trees.Boosting(trees=3, depth=3, rate=0.5)

    def fit_model(feature_indices, n_rows):
        x_train = x[feature_indices, :n_rows]
        thresholds = np.array([compute_split_candidates(values) for values in x_train])
        sample = trees.BinnedSample(
            to_bins(x_train, thresholds),
            thresholds,
            (x.sum(axis=0) > 0)[:n_rows].astype(np.uint8),
        )
        return TrainedModel(
            FitSpec(learner, tuple(feature_indices)), learner.grow([sample], [0])
        )

    models = [
        fit_model([0, 1, 2], 600),
        fit_model([2, 0], 600),
        fit_model([1], 600),
        fit_model([1], 100),
    ]
    expected = [
        learner.predict(model.steps, x[list(model.fit.inputs)])[0] for model in models
    ]
    binned_counts = []
    monkeypatch.setattr(
        trees,
        "to_bins",
        lambda features, thresholds: binned_counts.append(len(features))
        or to_bins(features, thresholds),
    )
    scores = scoring._scores(
        [[model] for model in models],
        {0: 0, 1: 1, 2: 2},
        pa.record_batch({"id": range(600)}),
        x,
    )
    np.testing.assert_allclose(scores, expected, rtol=0, atol=1e-12)
    assert binned_counts == [4]
