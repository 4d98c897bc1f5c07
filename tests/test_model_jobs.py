"""Tests for the base model jobs, using default model settings unless a test overrides them."""

from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from muster.features import sets
from muster.learning import grouped
from muster.plans import evaluation, evaluation_sql, features, features_sql
from muster.settings import FULL_SEEDS
from muster.sources.tables import read_table
from tests.support import (
    fit_reference_logistic,
    run_sql,
    to_pandas,
    write_rows,
)

SEX_FEATURES = {"sex", "title", "pclass_sex"}
INPUT_FEATURES = list(sets.WIDE_FEATURE_SET.features)


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return (
        run_sql(sample_dir, features_sql.FEATURE_MATRIX)
        .to_pandas()
        .set_index("passenger_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def logistic(matrix):
    train = matrix[matrix.dataset == "train"]
    return dict(
        zip(
            matrix.index,
            fit_reference_logistic(train[INPUT_FEATURES], train.survived)(
                matrix[INPUT_FEATURES]
            ),
        )
    )


def index_by_passenger_id(pdf, column="proba"):
    assert pdf.passenger_id.is_unique
    return dict(zip(pdf.passenger_id, pdf[column]))


def accuracy(pdf, column="proba"):
    labelled = pdf.dropna(subset="survived")
    return ((labelled[column] >= 0.5) == labelled.survived).mean()


def test_encoded_matrix_matches_out_of_fold_reference(spark, awkward_dir):
    actual = (
        to_pandas(features.encoded_feature_matrix(spark, awkward_dir))
        .set_index("passenger_id")
        .sort_index()
    )
    base_matrix, raw = (
        run_sql(awkward_dir, sql).to_pandas().set_index("passenger_id").sort_index()
        for sql in (features_sql.FEATURE_MATRIX, features_sql.PASSENGER_FEATURES)
    )
    pd.testing.assert_frame_equal(
        actual[list(sets.FINAL_FEATURE_SET.features)],
        base_matrix[list(sets.FINAL_FEATURE_SET.features)],
    )
    for name, key, k in (
        ("sex_surname_enc", raw.sex + "_" + raw.surname, 3),
        ("ticket_enc", raw.ticket, 5),
    ):
        oof_labels = [
            actual.survived[(key == key[i]) & (actual.fold != actual.fold[i])]
            for i in actual.index
        ]
        expected = [
            (labels.sum() + k * actual.survived.mean()) / (labels.count() + k)
            for labels in oof_labels
        ]
        assert list(actual[name]) == pytest.approx(expected, rel=1e-10)

    folds = to_pandas(features.stratified_folds(spark, awkward_dir))
    assert folds.random_state.value_counts().to_dict() == dict.fromkeys(
        FULL_SEEDS, actual.fold.count()
    )
    assert (
        index_by_passenger_id(folds[folds.random_state == 42], "fold")
        == actual.fold.dropna().to_dict()
    )


def test_rejects_unknown_features(spark, sample_dir):
    with pytest.raises(ValueError, match="Unknown features"):
        sets.MINIMAL_FEATURE_SET.plus("shoe_size")
    with pytest.raises(ValueError, match="Unknown feature set"):
        features.encoded_feature_matrix(spark, sample_dir, "widest")


def test_meta_model_on_stored_scores_matches_per_fit_reference(spark, awkward_dir):
    valid_scores = run_sql(
        awkward_dir, f"WITH {evaluation_sql.USABLE_SCORES_CTE} SELECT * FROM usable"
    ).to_pandas()
    model_names = list(evaluation.STORED_MODELS)
    keys = ["random_state", "passenger_id", "survived", "fold"]
    pivoted = valid_scores.pivot(index=keys, columns="model_name", values="proba")
    pivoted = pivoted[model_names].dropna().reset_index()

    @cache
    def fit_meta_model(seed, held_out_fold):
        train = pivoted[
            (pivoted.random_state == seed) & (pivoted.fold != held_out_fold)
        ]
        if train.survived.nunique() < 2:
            return lambda _: None
        return fit_reference_logistic(train[model_names], train.survived, 0.05)

    actual = {
        tuple(row[:4]): tuple(row[4:])
        for row in evaluation.stack_stored_scores(spark, awkward_dir).collect()
    }
    assert actual == {
        (seed, passenger_id, label, fold): pytest.approx(
            (fit_meta_model(seed, None)(x), fit_meta_model(seed, fold)(x)), abs=1e-7
        )
        for seed, passenger_id, label, fold, *x in pivoted.itertuples(index=False)
    }
    assert {pair.count(None) for pair in actual.values()} == {0, 1, 2}


def test_pass_count_is_independent_of_seed_count(spark, tmp_path, monkeypatch):
    passes = []
    original_newton_sums = grouped._newton_sums
    monkeypatch.setattr(
        grouped,
        "_newton_sums",
        lambda *args: passes.append(n_seeds) or original_newton_sums(*args),
    )
    for n_seeds in (2, 200):
        # Synthetic passengers and scores.
        passengers = [
            (i, int(i % 3 == 0), 1, "A", "male", None, 0, 0, "1", None, None, None)
            for i in range(12)
        ]
        model_names = evaluation.STORED_MODELS
        scores = [
            (i, name, seed, i % 5, i / 12)
            for i in range(12)
            for name in model_names
            for seed in range(n_seeds)
        ]
        write_rows(tmp_path / str(n_seeds), "passengers_train", passengers)
        write_rows(tmp_path / str(n_seeds), "heldout_scores", scores)
        assert (
            evaluation.stack_stored_scores(spark, str(tmp_path / str(n_seeds)))
            .dropna()
            .count()
            == 12 * n_seeds
        )
    assert passes.count(200) == passes.count(2) <= 8
