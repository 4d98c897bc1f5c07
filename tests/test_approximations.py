"""Check that sketches stay within their error bounds, including on tables large enough to trigger compression."""

import numpy as np
import pytest

from muster.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    predictions,
    predictions_sql,
)
from tests.awkward_tables import make_timestamp
from tests.support import run_sql, to_pandas, write_rows

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("large")
    rng = np.random.default_rng(3)
    labels = (rng.random(NUM_ROWS) < 0.3).astype(int)
    probabilities = rng.beta(2 + 2 * labels, 4)
    for part in range(4):
        rows = [
            (i, int(labels[i]), float(probabilities[i]))
            for i in range(part, NUM_ROWS, 4)
        ]
        passengers = [
            (i, y, 1, "A, Mr. B", "male", 80 * p, 0, 0, "1", p**-2, None, None)
            for i, y, p in rows
        ]
        scores = [(i, "squeezed", 1, 0, 0.5 + p / 1e6) for i, _, p in rows]
        scores += [(i, "tied", 1, 0, round(p, 1)) for i, _, p in rows]
        write_rows(base_dir, "passengers_train", passengers, part)
        write_rows(base_dir, "heldout_scores", scores, part)
        write_rows(
            base_dir,
            "test_scores",
            [(i, "run", 1, p, make_timestamp(1)) for i, _, p in rows],
            part,
        )
    write_rows(base_dir, "passengers_test", [])
    return str(base_dir)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_group_medians_within_error_bounds(spark, data_dir):
    sql = f"""
        WITH {features_sql.KEYED_PASSENGERS_CTE}
        SELECT dataset, unnest(['age', 'fare']) AS variable, unnest([pclass || '_' || title, pclass::VARCHAR]) AS key,
               unnest([age, fare]) AS x
        FROM keyed"""
    groups = (
        run_sql(data_dir, sql).to_pandas().groupby(["dataset", "variable", "key"]).x
    )
    result = features.approx_group_medians(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group(row[:3])
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        assert (row.approx_median is None) == (row.n_values == 0)
        if row.n_values:
            assert (
                max(
                    (values < row.approx_median).sum(),
                    (values > row.approx_median).sum(),
                )
                <= 0.501 * row.n_values
            )


def test_score_quantiles_within_error_bounds(spark, data_dir):
    scores_by_run = (
        run_sql(data_dir, predictions_sql.PREDICTIONS_BY_RUN)
        .to_pandas()
        .groupby("run_name")
        .proba
    )
    result = predictions.approx_score_quantiles(spark, data_dir).collect()
    assert len(result) == 7 * scores_by_run.ngroups
    for run, pct, n, score in result:
        run_scores = scores_by_run.get_group(run)
        assert n == len(run_scores)
        assert (run_scores < score).sum() <= (pct / 100 + 0.001) * n + 1
        assert (run_scores > score).sum() <= (1.001 - pct / 100) * n + 1


def test_roc_curves_within_error_bounds(spark, data_dir):
    keys = ["model_name", "random_state"]
    exact_curves = (
        run_sql(data_dir, evaluation_sql.ROC_POINTS).to_pandas().groupby(keys)
    )
    exact_aucs = (
        run_sql(data_dir, evaluation_sql.ROC_AREAS).to_pandas().set_index(keys).dropna()
    )
    approx_curves = (
        to_pandas(evaluation.approx_roc_curves(spark, data_dir))
        .sort_values("fpr_pct")
        .groupby(keys)
    )
    assert set(approx_curves.groups) == set(exact_aucs.index)
    for key, curve in approx_curves:
        points, auc_row = exact_curves.get_group(key), exact_aucs.loc[key]
        assert list(curve.fpr_pct) == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert set(curve.n_passengers) == {auc_row.n_survived + auc_row.n_died}
        assert (
            curve.auc.nunique() == 1 and abs(curve.auc.iloc[0] - auc_row.auc) <= 0.002
        )
        for fpr, tpr in zip(curve.fpr_pct / 100, curve.tpr):
            low, high = (
                max(points.tpr[points.fpr <= bound], default=0)
                for bound in (fpr - 0.005, fpr + 0.005)
            )
            assert low - 0.005 <= tpr <= high + 0.005
