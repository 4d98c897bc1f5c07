"""Tests comparing tree growth with a brute-force reference and tree model accuracy with Spark ML."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from muster.features.matrix import build_examples
from muster.features.sets import WIDE_FEATURE_SET
from muster.learning.catalog import CATALOG, TREE_MODELS
from muster.learning.examples import INPUTS_COLUMN, Examples
from muster.learning.fits import FitSpec
from muster.learning.growth import (
    NO_SPLIT,
    BinnedLanes,
    GrowthLimits,
    grow_depthwise,
    compute_split_candidates,
    to_bins,
)
from muster.learning.sampled_training import train_on_samples
from muster.learning.scoring import score, train_outputs, validate_scores
from muster.learning.trees import Boosting, BinnedSample, iter_leaf_indices
from muster.operators.folds import fold_column_name
from muster.session import run_concurrently
from muster.settings import SEED
from muster.sources.tables import read_passengers
from muster.workspace import materialize, create_small_dataframe


def grow_reference_tree(bins, targets, weights, limits):
    """Grow a tree best-first by exhaustive split search. Return each leaf's set of row indices with nonzero weight."""

    def explained_sum_of_squares(rows):
        return (weights[rows] @ targets[rows]) ** 2 / weights[rows].sum()

    def find_best_split(rows, depth):
        candidates = [(0, [])]
        for column in (
            bins
            if depth != limits.depth and weights[rows].sum() >= limits.min_split
            else []
        ):
            for threshold in range(column.max()):
                children = [
                    rows[column[rows] <= threshold],
                    rows[column[rows] > threshold],
                ]
                if min(weights[child].sum() for child in children) >= limits.min_leaf:
                    candidates.append(
                        (
                            sum(map(explained_sum_of_squares, children))
                            - explained_sum_of_squares(rows),
                            children,
                        )
                    )
        return *max(candidates, key=lambda candidate: candidate[0]), rows, depth

    leaves = [find_best_split(np.flatnonzero(weights), 0)]
    while len(leaves) < limits.most_leaves and leaves[-1][0] > 0:
        _, children, _, depth = leaves.pop()
        leaves = sorted(
            [*leaves, *(find_best_split(child, depth + 1) for child in children)],
            key=lambda leaf: leaf[0],
        )
    return {frozenset(rows) for _, _, rows, _ in leaves}


def make_binned_sample(x, y):
    thresholds = np.array([compute_split_candidates(values) for values in x])
    return BinnedSample(to_bins(x, thresholds), thresholds, y.astype(np.uint8))


@pytest.fixture(scope="module")
def noisy_sample():
    x = np.random.default_rng(0).normal(size=(4, 2000))
    return make_binned_sample(x[:3], x[0] + x[3] > 0)


@pytest.mark.parametrize(
    "limits",
    [
        GrowthLimits(3),
        GrowthLimits(7, min_split=30),
        GrowthLimits(4, min_leaf=20),
        GrowthLimits(leaves=31),
        GrowthLimits(leaves=70, min_leaf=2),
    ],
)
def test_vectorized_growth_matches_reference_tree(limits):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, [[2], [9], [1], [32]], (3, 4, 400)).astype(np.uint8)
    targets = rng.uniform(-1, 1, (3, 400))
    weights = rng.poisson(size=(3, 400))
    splits, leaves = BinnedLanes(bins, 1000).grow(
        targets, weights, limits, np.ones((3, 4), bool)
    )
    for lane in range(3):
        actual_leaves = {
            frozenset(np.flatnonzero((leaves[lane] == leaf) & (weights[lane] > 0)))
            for leaf in set(leaves[lane])
        }
        assert actual_leaves == grow_reference_tree(
            bins[lane], targets[lane], weights[lane], limits
        )
        model = splits | {
            "values": np.zeros((3, limits.most_leaves)),
            "cuts": np.zeros((4, 31)),
        }
        leaf_indices = np.concatenate(list(iter_leaf_indices(model, bins[lane])))
        assert (leaf_indices[:, lane] - lane * limits.most_leaves == leaves[lane]).all()


@pytest.mark.parametrize(
    "limits",
    [GrowthLimits(1), GrowthLimits(7, min_split=3000), GrowthLimits(4, min_leaf=1000)],
)
def test_depthwise_growth_matches_reference_tree(limits):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, [[2], [9], [1], [32], [32]], (5, 600)).astype(np.uint8)
    y = (rng.random(600) < bins[4] / 32).astype(np.uint8)
    # With binary labels, non-uniform weights are needed to avoid exact ties in split gain.
    weights = rng.poisson(size=(3, 600)) * rng.integers(1, 100, (3, 600))
    splits, leaf_values = grow_depthwise(
        bins, y, weights, limits, lambda n_nodes: np.tile(np.arange(4), (n_nodes, 1))
    )
    leaf_indices = np.concatenate(
        list(
            iter_leaf_indices(
                splits | {"values": leaf_values, "cuts": np.zeros((5, 31))}, bins
            )
        )
    )
    for tree_leaves, tree_weights in zip(leaf_indices.T, weights):
        rows_by_leaf = {
            leaf: np.flatnonzero((tree_leaves == leaf) & (tree_weights > 0))
            for leaf in set(tree_leaves)
        }
        assert set(map(frozenset, rows_by_leaf.values())) == grow_reference_tree(
            bins[:4], y, tree_weights, limits
        )
        for leaf, rows in rows_by_leaf.items():
            assert leaf_values.take(leaf) == pytest.approx(
                np.average(y[rows], weights=tree_weights[rows])
            )


@pytest.mark.parametrize(
    "labels, chance", [([], 0), ([1], 1), ([1] * 40, 1), ([0] * 40, 0)]
)
def test_forest_predicts_constant_for_empty_or_single_class_sample(
    noisy_sample, labels, chance
):
    sample = BinnedSample(
        noisy_sample.bins[:, : len(labels)],
        noisy_sample.cuts,
        np.array(labels, np.uint8),
    )
    forest = replace(CATALOG["forest"], trees=5)
    assert forest.predict(forest.grow([sample], [0]), np.zeros((3, 2)))[
        0
    ] == pytest.approx([chance] * 2)


def test_split_candidates_are_quantiles_and_isolate_frequent_values():
    values = np.random.default_rng(2).normal(size=3200)
    assert (
        np.bincount(np.searchsorted(compute_split_candidates(values), values)).tolist()
        == [100] * 32
    )
    values[:1000] = 0
    assert (
        np.bincount(np.searchsorted(compute_split_candidates(values), values)).max()
        == 1000
    )
    assert compute_split_candidates(np.append(np.zeros(999), 1))[:2].tolist() == [
        0.5,
        np.inf,
    ]


def test_leafwise_growth_reaches_max_leaves_without_depth_limit(noisy_sample):
    (model,) = replace(CATALOG["boost_leafy"], trees=10).grow([noisy_sample], [0])
    assert ((model["cut"] < NO_SPLIT).sum(axis=1) == 30).all()
    depths = [0]
    for leaf in model["leaf"][0]:
        depths[leaf] += 1
        depths.append(depths[leaf])
    assert max(depths) > 5


def test_rows_and_features_are_subsampled_per_tree(noisy_sample, monkeypatch):
    row_weights = []
    feature_masks = []
    original_grow = BinnedLanes.grow

    def spy_grow(lanes, targets, weights, limits, feature_mask):
        row_weights.append(tuple(weights[0]))
        feature_masks.append(tuple(feature_mask[0]))
        return original_grow(lanes, targets, weights, limits, feature_mask)

    monkeypatch.setattr(BinnedLanes, "grow", spy_grow)
    replace(CATALOG["boost_sampled"], trees=20).grow([noisy_sample], [0])
    assert len(set(row_weights)) == 20 and np.mean(row_weights) == pytest.approx(
        0.8, abs=0.01
    )
    assert len(set(feature_masks)) == 3 and set(map(sum, feature_masks)) == {2}


def test_fit_samples_exactly_max_rows_excluding_held_out_folds(spark):
    class SampleRecordingLearner(Boosting):
        def grow(self, samples, seeds):
            return [{"y": sample.y, "cuts": sample.cuts} for sample in samples]

    df = spark.range(9000).selectExpr(
        "id", "int(id % 3) AS fold", "int(id % 3 = 0) AS y", "double(id) AS x"
    )
    fits = [
        FitSpec(
            SampleRecordingLearner(trees=1, rate=1, depth=1, max_rows=500),
            ("x",),
            seed,
            "fold",
            (0,),
        )
        for seed in (1, 2)
    ]
    fits.append(replace(fits[0], held_out=(0, 1, 2)))
    models = train_on_samples(
        Examples.of(df, ["x"], row_id="id", label="y"), fits, 9000
    )
    first, second, empty = (models[fit].steps[0] for fit in fits)
    assert (
        first["y"].tolist() == second["y"].tolist() == [0] * 500
        and len(empty["y"]) == 0
    )
    assert (first["cuts"] != second["cuts"]).any() and first["cuts"][
        0, 15
    ] == pytest.approx(4500, abs=600)


def compare_accuracy_with_spark_ml(spark, examples, fold_column):
    """Hold out fold 0 and return the accuracy of each tree model and of Spark ML's GBT and random forest."""
    is_held_out = col(fold_column) == 0

    def evaluate_tree_models():
        fits = {
            name: [
                FitSpec(
                    CATALOG[name], examples.inputs, split=fold_column, held_out=(0,)
                )
            ]
            for name in TREE_MODELS
        }
        scores = score(
            examples.with_frame(examples.labelled.filter(is_held_out)),
            train_outputs(examples, fits),
        )
        return {
            name: result.mean
            for name, result in validate_scores(
                scores, dict.fromkeys(fits, fold_column)
            ).items()
        }

    def evaluate_spark_ml(estimator):
        features_df = examples.labelled.withColumns(
            {"features": array_to_vector(INPUTS_COLUMN), "label": col(examples.label)}
        )
        predictions_df = estimator.fit(features_df.filter(~is_held_out)).transform(
            features_df.filter(is_held_out)
        )
        return predictions_df.selectExpr("avg(int(prediction = label))").first()[0]

    return run_concurrently(
        spark,
        evaluate_tree_models,
        lambda: evaluate_spark_ml(GBTClassifier(maxIter=20, maxDepth=4, seed=1)),
        lambda: evaluate_spark_ml(
            RandomForestClassifier(numTrees=40, maxDepth=8, seed=1)
        ),
    )


@pytest.mark.parametrize("draw", range(3))
def test_default_models_match_spark_ml_accuracy_on_xor(spark, draw):
    """The label is the XOR of two binary features out of 17 features in total, with 10% label noise."""
    rng = np.random.default_rng(draw)
    x = np.column_stack(
        [rng.normal(size=(20_000, 7)), rng.integers(2, size=(20_000, 10))]
    )
    y = (x[:, 9] != x[:, 14]) ^ (rng.random(20_000) < 0.1)
    rows = zip(range(20_000), x.tolist(), y.astype(int), np.arange(20_000) % 4)
    df = materialize(
        create_small_dataframe(
            spark, rows, f"id long, {INPUTS_COLUMN} array<double>, label int, fold int"
        )
    )
    examples = Examples(df, tuple(range(17)), "id", "label")
    accuracies, spark_gbt_accuracy, spark_forest_accuracy = (
        compare_accuracy_with_spark_ml(spark, examples, "fold")
    )
    assert accuracies.pop("forest") > spark_forest_accuracy - 0.02
    assert min(accuracies.values()) > max(spark_gbt_accuracy - 0.02, 0.86)


def test_default_models_match_spark_ml_accuracy_on_passenger_data(spark):
    passengers = read_passengers(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    )
    examples = build_examples(passengers, WIDE_FEATURE_SET, [SEED])
    accuracies, spark_gbt_accuracy, spark_forest_accuracy = (
        compare_accuracy_with_spark_ml(spark, examples, fold_column_name(SEED))
    )
    assert accuracies.pop("forest") > spark_forest_accuracy - 0.02
    assert min(accuracies.values()) > spark_gbt_accuracy - 0.02
