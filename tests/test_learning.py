"""Check the learners and the shared-pass trainer against brute-force references and Spark ML estimators."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array

from muster.learning import linear, stacking, training
from muster.learning.examples import INPUTS_COLUMN, Examples
from muster.learning.fits import FitSpec, build_fold_fits
from muster.learning.growth import NO_SPLIT
from muster.learning.learner import TrainingBlock
from muster.learning.linear import KernelSVM, Logistic
from muster.learning.scoring import score
from muster.learning.stacking import StackSpec, StackRunner
from muster.learning.training import train
from muster.learning.trees import Boosting, Forest
from muster.workspace import materialize
from tests.support import fit_reference_logistic, to_pandas

FEATURE_NAMES = ("a", "b", "flag", "noise")
LEARNERS = {
    "logistic": Logistic(c=0.05),
    "kernel": KernelSVM(),
    "forest": Forest(trees=60, depth=8, min_split=10),
    "boosting": Boosting(
        trees=60, depth=4, rate=0.2, row_share=0.8, feature_share=0.8, l2=1.0
    ),
}


@pytest.fixture(scope="module")
def rows():
    """Generate nonlinear data with a feature interaction. The last third is held out, with its labels in ``truth``."""
    rng, n = np.random.default_rng(0), 4500
    pdf = pd.DataFrame(
        {"id": np.arange(n), "a": rng.normal(size=n), "b": rng.normal(size=n)}
    )
    pdf["flag"], pdf["noise"] = 1.0 * (rng.random(n) < 0.4), 50 + 20 * rng.random(n)
    margin = 1.5 * pdf.a - 1.5 * pdf.b**2 + 3 * pdf.flag * (pdf.a < 0)
    pdf["truth"] = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype("int32")
    pdf["coin"] = rng.integers(2, size=n, dtype="int32")
    return pdf


def create_examples(spark, rows, label="truth", partitions=4):
    columns = [
        f"if(id < 3000, {label}, NULL) AS y",
        "if(id < 3000, int(id % 5), NULL) AS fold_42",
    ]
    df = (
        spark.createDataFrame(rows)
        .selectExpr("id", *FEATURE_NAMES, *columns)
        .repartition(partitions)
    )
    return Examples.of(materialize(df), FEATURE_NAMES, row_id="id", label="y")


@pytest.fixture(scope="module")
def examples(spark, rows):
    return create_examples(spark, rows)


@pytest.fixture(scope="module")
def models(examples):
    return dict(
        zip(
            LEARNERS,
            train(
                examples,
                [FitSpec(learner, FEATURE_NAMES) for learner in LEARNERS.values()],
            ).values(),
        )
    )


def predict_probabilities(examples, models):
    scores = score(examples, {name: [model] for name, model in models.items()})
    return (
        to_pandas(scores.named({name: name for name in models}))
        .set_index("id")
        .sort_index()[list(models)]
    )


def predict(model, features):
    return model.fit.learner.predict(model.steps, np.asarray(features, float).T)[
        model.position
    ]


def predict_spark_ml_probabilities(examples, estimator):
    df = examples.frame.select(
        "id",
        array_to_vector(INPUTS_COLUMN).alias("features"),
        examples.frame.y.alias("label"),
    )
    scored_df = estimator.fit(df.dropna().coalesce(1)).transform(df)
    return (
        to_pandas(scored_df.select("id", vector_to_array("probability")[1].alias("p")))
        .sort_values("id")
        .p.to_numpy()
    )


def holdout_accuracy(rows, scores):
    return ((np.asarray(scores) >= 0.5) == rows.truth)[3000:].mean()


def test_logistic_model_matches_spark_ml(examples, models):
    estimator = LogisticRegression(
        regParam=1 / (0.05 * 3000), standardization=False, tol=1e-12
    )
    expected = predict_spark_ml_probabilities(examples, estimator)
    assert predict_probabilities(examples, models).logistic.to_numpy() == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("name", ["forest", "boosting"])
def test_tree_holdout_accuracy_is_comparable_to_spark_ml(examples, models, rows, name):
    if name == "forest":
        estimator = RandomForestClassifier(
            numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=1
        )
    else:
        estimator = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.1, seed=1)
    actual = predict_probabilities(examples, models)[name]
    reference = predict_spark_ml_probabilities(examples, estimator)
    assert holdout_accuracy(rows, actual) > holdout_accuracy(rows, reference) - 0.015
    assert np.corrcoef(actual, reference)[0, 1] > 0.95


def test_kernel_svm_is_calibrated_and_outperforms_linear_model(examples, models, rows):
    scores = predict_probabilities(examples, models)
    assert (
        holdout_accuracy(rows, scores.kernel)
        > holdout_accuracy(rows, scores.logistic) + 0.05
    )
    observed_rates = rows.truth.groupby(pd.qcut(scores.kernel, 5), observed=True).mean()
    assert observed_rates.to_numpy() == pytest.approx(
        np.sort(scores.kernel).reshape(5, -1).mean(axis=1), abs=0.05
    )


def test_kernel_landmarks_are_sampled_from_labelled_rows_by_seed(
    examples, models, rows
):
    (reseeded_model,) = train(
        examples, [FitSpec(LEARNERS["kernel"], FEATURE_NAMES, seed=7)]
    ).values()
    scores = predict_probabilities(
        examples, {"usual": models["kernel"], "other": reseeded_model}
    )
    assert (scores.usual != scores.other).all() and scores.corr().iloc[0, 1] > 0.95
    assert np.isin(reseeded_model.steps[0]["drawn"][0], rows.a[:3000]).sum() == 128


def test_raises_when_model_does_not_converge(examples, monkeypatch):
    monkeypatch.setattr(linear, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        train(examples, [FitSpec(Logistic(), FEATURE_NAMES)])


def test_table_too_large_to_cache_needs_no_extra_batches_or_joins(
    examples, monkeypatch
):
    batch_sizes = []
    original_run_wave = StackRunner._run_wave
    monkeypatch.setattr(training, "CACHE_BYTES_PER_CORE", 0)
    monkeypatch.setattr(stacking, "RUNS_PER_WAVE", 8)
    monkeypatch.setattr(
        StackRunner,
        "_run_wave",
        lambda runner, batch: batch_sizes.append(len(batch))
        or original_run_wave(runner, batch),
    )
    stacks = {
        f"c{i}": (StackSpec(("a",), (Logistic(),), Logistic(i)), [42])
        for i in range(1, 13)
    }
    runner = StackRunner(examples)
    runner.run((stack, 42) for stack, _ in stacks.values())
    assert batch_sizes == [6, 6]
    assert (
        "Join"
        not in runner.mean_scores(stacks, ["id"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_models_are_independent_of_partitioning_fan_in_and_other_fits(
    spark, rows, examples, models
):
    fits = [
        fit
        for model in models.values()
        for fit in (
            *build_fold_fits(model.fit.learner, FEATURE_NAMES, 7, "fold_42"),
            model.fit,
        )
    ]
    retrained = train(create_examples(spark, rows[::-1], partitions=11), fits, fan_in=2)
    expected = predict_probabilities(examples, models)
    actual = predict_probabilities(
        examples, {name: retrained[m.fit] for name, m in models.items()}
    )
    assert (actual[["forest", "boosting"]] == expected[["forest", "boosting"]]).all(
        axis=None
    )
    assert actual.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-6)


def test_training_recovers_from_task_failures_without_cache(
    examples, models, monkeypatch
):
    def fail_once():
        context = TaskContext.get()
        if context.partitionId() == context.attemptNumber() == 0:
            raise RuntimeError("lost")

    class FlakyLogistic(Logistic):
        def measure(self, *args):
            fail_once()
            return super().measure(*args)

        def advance(self, *args):
            fail_once()
            return super().advance(*args)

    monkeypatch.setattr(training, "CACHE_BYTES_PER_CORE", 0)
    (model,) = train(examples, [FitSpec(FlakyLogistic(c=0.05), FEATURE_NAMES)]).values()
    assert model.importances() == pytest.approx(models["logistic"].importances())


@pytest.mark.parametrize("name", ["logistic", "kernel"])
def test_learners_are_numerically_stable_at_trillions_of_rows(rows, models, name):
    learner, labelled = LEARNERS[name], rows[:3000]
    x = labelled[list(FEATURE_NAMES)].to_numpy().T
    block = TrainingBlock(x, labelled.truth.to_numpy(float), np.ones((1, 3000), bool))
    steps = [models[name].steps[0]]
    while not learner.is_done(steps):
        sums = learner.measure(steps, block)
        steps.append(
            learner.advance(steps, {key: value * 1e9 for key, value in sums.items()})
        )
    actual, baseline = (
        predict(model, rows[list(FEATURE_NAMES)])
        for model in (replace(models[name], steps=steps), models[name])
    )
    assert holdout_accuracy(rows, actual) == pytest.approx(
        holdout_accuracy(rows, baseline), abs=0.03
    )


def test_single_class_training_data_predicts_that_class(spark, rows):
    single_class = create_examples(spark, rows.assign(a=1.0, b=1.0)[:9], label="1")
    trained = train(
        single_class, [FitSpec(learner, FEATURE_NAMES) for learner in LEARNERS.values()]
    )
    assert (
        predict_probabilities(single_class, dict(zip(LEARNERS, trained.values()))) > 0.9
    ).all(axis=None)
    with pytest.raises(ValueError, match="both values"):
        single_class.require_both_classes()


def test_stack_in_later_batch_matches_per_fold_reference(examples, rows, monkeypatch):
    stack = StackSpec(
        ("a", "b", "flag"), (Logistic(1.0), Logistic(0.001)), Logistic(0.05)
    )
    other_stack = replace(stack, inputs=("noise",))
    monkeypatch.setattr(stacking, "RUNS_PER_WAVE", 1)
    runner = StackRunner(examples)
    runner.run([(other_stack, 42), (stack, 42)])
    scores_df = runner.mean_scores(
        {"other": (other_stack, [42]), "p": (stack, [42])}, ["id"]
    )
    actual = to_pandas(scores_df).sort_values("id").p.to_numpy()

    x = rows[list(stack.inputs)].to_numpy()
    y = rows.truth.to_numpy()
    fold = np.where(rows.id < 3000, rows.id % 5, -1)
    train_masks = [(fold >= 0) & (fold != i) for i in range(5)]
    base_scores = []
    for learner in stack.base:
        fold_scores = [
            fit_reference_logistic(x[mask], y[mask], learner.c)(x)
            for mask in train_masks
        ]
        base_scores.append(
            np.choose(fold + 1, [np.mean(fold_scores, axis=0), *fold_scores])
        )
    base_scores = np.column_stack(base_scores)
    meta_scores = [
        fit_reference_logistic(base_scores[mask], y[mask], 0.05)(base_scores)
        for mask in (fold >= 0, *train_masks)
    ]
    expected = np.choose(fold + 1, meta_scores)
    assert actual == pytest.approx(expected, abs=1e-7)
    is_correct = (expected >= 0.5) == y
    assert runner.validation(stack, 42).accuracies == pytest.approx(
        [is_correct[fold == i].mean() for i in range(5)]
    )


def expected_tree_output(
    trees, tree_idx, background, row, known_features, leaf=0, first_split=0
):
    """Compute a tree's output recursively, marginalizing features not in ``known_features`` over the background rows."""
    for split in range(first_split, trees["cut"].shape[1]):
        feature_idx = trees["input"][tree_idx, split]
        threshold = trees["cut"][tree_idx, split]
        if trees["leaf"][tree_idx, split] == leaf and threshold < NO_SPLIT:
            goes_right = background[feature_idx] > threshold
            right_weight = (
                float(row[feature_idx] > threshold)
                if feature_idx in known_features
                else goes_right.mean()
            )
            left = expected_tree_output(
                trees,
                tree_idx,
                background[:, ~goes_right],
                row,
                known_features,
                leaf,
                split + 1,
            )
            right = expected_tree_output(
                trees,
                tree_idx,
                background[:, goes_right],
                row,
                known_features,
                split + 1,
                split + 1,
            )
            return (1 - right_weight) * left + right_weight * right
    return float(trees["values"][tree_idx, leaf])
