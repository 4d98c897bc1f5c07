"""Check that every job expressible in SQL matches DuckDB's result on the same tables."""

import pytest

from muster.plans import (
    encodings,
    encodings_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ledger,
    ledger_sql,
    predictions,
    predictions_sql,
    reliability,
    reliability_sql,
)
from muster.streaming import deliveries, results_sql, scores
from tests.support import assert_same_rows, run_sql

JOBS_AND_SQL = {
    features.name_and_ticket_keys: features_sql.NAME_AND_TICKET_KEYS,
    features.fill_age_and_fare: features_sql.IMPUTED_WITHIN_DATASETS,
    features.fill_from_train_medians: features_sql.IMPUTED_FROM_TRAIN,
    features.frequency_encoding: features_sql.GROUP_SIZES,
    features.passenger_features: features_sql.PASSENGER_FEATURES,
    features.interaction_features: features_sql.INTERACTIONS,
    features.numeric_scaling_state: features_sql.NUMERIC_SCALINGS,
    features.category_code_table: features_sql.CATEGORY_CODES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    encodings.oof_mean_encoding: encodings_sql.MEAN_ENCODINGS,
    encodings.oof_smoothed_encoding: encodings_sql.SMOOTHED_ENCODINGS,
    encodings.oof_smoothing_grid: encodings_sql.SMOOTHING_GRID,
    encodings.oof_coarse_key_encoding: encodings_sql.COARSE_KEY_ENCODINGS,
    encodings.nested_oof_encoding: encodings_sql.NESTED_ENCODINGS,
    encodings.encoding_lookup_table: encodings_sql.ENCODING_LOOKUP,
    encodings.encoding_leakage_audit: encodings_sql.ENCODING_LEAKAGE,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.roc_points: evaluation_sql.ROC_POINTS,
    evaluation.roc_area: evaluation_sql.ROC_AREAS,
    evaluation.fold_accuracy_summary: evaluation_sql.FOLD_ACCURACIES,
    evaluation.soft_vote_error_segments: evaluation_sql.VOTE_ERRORS_BY_SEGMENT,
    predictions.write_prediction_sets: predictions_sql.PREDICTIONS_BY_RUN,
    predictions.score_distribution: predictions_sql.SCORE_DISTRIBUTION,
    predictions.threshold_sweep: predictions_sql.COUNTS_BY_THRESHOLD,
    predictions.target_count_predictions: predictions_sql.PREDICTIONS_AT_TARGET_COUNTS,
    predictions.weighted_blends: predictions_sql.BLENDED_SCORES,
    predictions.pseudo_label_training_set: predictions_sql.PSEUDO_LABELLED_ROWS,
    predictions.validate_prediction_sets: predictions_sql.PREDICTION_SET_CHECKS,
    predictions.hard_votes: predictions_sql.VOTE_COUNTS,
    predictions.baseline_disagreement: predictions_sql.DISAGREEMENT_WITH_BASELINE,
    predictions.prediction_set_agreement: predictions_sql.AGREEMENT_BETWEEN_SETS,
    predictions.vote_prediction_folders: predictions_sql.AGREEMENT_WITH_VOTE,
    reliability.score_calibration: reliability_sql.CALIBRATION_BINS,
    reliability.gain_over_sex_rule: reliability_sql.GAINS_OVER_SEX_RULE,
    reliability.train_test_drift: reliability_sql.DRIFT_BY_FEATURE,
    ledger.experiment_ledger: ledger_sql.EXPERIMENT_RESULTS,
    ledger.scan_confirm_decisions: ledger_sql.TWO_PHASE_DECISIONS,
    ledger.best_experiments_per_study: ledger_sql.BEST_EXPERIMENTS,
    ledger.feature_change_effects: ledger_sql.FEATURE_CHANGE_EFFECTS,
    deliveries.stream_passenger_deliveries: results_sql.CURRENT_PASSENGERS,
    deliveries.stream_survival_rates: results_sql.CURRENT_SURVIVAL_RATES,
    scores.stream_encoding_lookup: encodings_sql.ENCODING_LOOKUP,
    scores.stream_seed_average: results_sql.CURRENT_SEED_AVERAGES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_AND_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(sample_dir, JOBS_AND_SQL[job]))


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward_dir, many_partitions, job
):
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, JOBS_AND_SQL[job]))
