"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from muster.features.sets import FINAL_FEATURE_SET
from muster.plans import encodings_sql, features_sql
from muster.plans.serving import Scorer
from muster.sources.merged_table import MergedTable
from muster.streaming import deliveries, results_sql, scores
from tests.support import (
    fit_reference_logistic,
    read_input,
    run_sql,
    to_pandas,
    write_part,
)

STREAMS = {
    deliveries.stream_passenger_deliveries: (
        "manifest_lines",
        results_sql.CURRENT_PASSENGERS,
    ),
    deliveries.stream_survival_rates: (
        "manifest_lines",
        results_sql.CURRENT_SURVIVAL_RATES,
    ),
    scores.stream_encoding_lookup: ("passengers_train", encodings_sql.ENCODING_LOOKUP),
    scores.stream_seed_average: ("test_scores", results_sql.CURRENT_SEED_AVERAGES),
}


def run_with_failure_and_restart(spark, job, rows, table_name, base_dir, monkeypatch):
    """Stream ``rows`` as three files. The second run fails right after its first upsert, and the third resumes."""
    parts = [
        rows.take(np.arange(part_index, rows.num_rows, 3)) for part_index in range(3)
    ]
    original_upsert = MergedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    def run_job():
        return job(spark, str(base_dir / "in"), base_dir / "out", files_per_batch=1)

    write_part(base_dir / "in", table_name, parts[0])
    run_job()
    monkeypatch.setattr(Scorer, "fit", None)
    for part_index in (1, 2):
        write_part(base_dir / "in", table_name, parts[part_index], part_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(MergedTable, "upsert", upsert_then_fail)
        run_job()
    return run_job()


def expected_probabilities(data_dir):
    """Return probabilities by test passenger ID from a SQL and NumPy reference of the streaming scorer's model."""

    def run_query(sql):
        return run_sql(data_dir, sql).to_pandas().set_index("passenger_id").sort_index()

    features = run_query(features_sql.PASSENGER_FEATURES)
    features[["age", "fare"]] = run_query(features_sql.IMPUTED_FROM_TRAIN)[
        ["age", "fare"]
    ]
    is_train = features.dataset == "train"
    numeric_features = features[list(FINAL_FEATURE_SET.numeric)]
    x = (numeric_features - numeric_features[is_train].mean()) / numeric_features[
        is_train
    ].std(ddof=0)
    x = x.join(
        run_query(features_sql.FEATURE_MATRIX)[list(FINAL_FEATURE_SET.categorical)]
    )
    x = x.join(
        run_query(encodings_sql.SMOOTHED_ENCODINGS)[["sex_surname_enc", "ticket_enc"]]
    )
    model = fit_reference_logistic(x[is_train], features.survived[is_train])
    return dict(zip(x.index[~is_train], model(x[~is_train])))


def test_streamed_passengers_are_scored_exactly_once_with_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for table_name in ("passengers_train", "saved_folds"):
        write_part(tmp_path / "in", table_name, read_input(awkward_dir, table_name))
    input_rows = read_input(awkward_dir, "passengers_test")
    job = scores.stream_score_passengers
    result = to_pandas(
        run_with_failure_and_restart(
            spark, job, input_rows, "passengers_test", tmp_path, monkeypatch
        )
    )
    assert len(result) == input_rows.num_rows
    assert dict(zip(result.passenger_id, result.proba)) == pytest.approx(
        expected_probabilities(awkward_dir), abs=1e-7
    )
    assert (result.prediction == (result.proba >= 0.5)).all()
