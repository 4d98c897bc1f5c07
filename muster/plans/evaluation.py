"""Evaluate and stack the stored held-out scores of previously trained models, without retraining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.functions.values import round_for_comparison, flag, predicted_class
from muster.learning.catalog import CATALOG
from muster.learning.grouped import fit_by_group, logistic_probability
from muster.learning.linear import Logistic
from muster.operators import metrics
from muster.settings import FOLDS
from muster.sources.score_logs import read_heldout_scores
from muster.workspace import Output, materialize

MODEL_KEY = ("model_name", "random_state")

# Base models for stacking. Each passenger's fold assignment is taken from the first model.
STORED_MODELS = ("linear", "bagged", "boost_a", "boost_b", "kernel")

# Sentinel fold number for the model trained on all folds.
_NO_FOLD = -1


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix and accuracy for each model."""
    matrix = metrics.confusion_matrix(
        read_heldout_scores(spark, data_dir),
        MODEL_KEY,
        label=LABEL_COLUMN,
        score="proba",
    )
    return matrix.withColumnRenamed("rows", "n_passengers")


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_counts(
        read_heldout_scores(spark, data_dir),
        MODEL_KEY,
        label=LABEL_COLUMN,
        score="proba",
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model, with one point per distinct score."""
    return metrics.roc_curve(_read_score_counts(spark, data_dir), MODEL_KEY)


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    summary = metrics.roc_summary(_read_score_counts(spark, data_dir), MODEL_KEY)
    return summary.selectExpr(
        *MODEL_KEY, "positives AS n_survived", "negatives AS n_died", "auc"
    )


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve for plotting and an approximate AUC for each model."""
    curves = metrics.sketched_roc_curve(
        read_heldout_scores(spark, data_dir),
        MODEL_KEY,
        label=LABEL_COLUMN,
        score="proba",
    )
    return curves.withColumnRenamed("rows", "n_passengers")


def fold_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models per seed by mean fold accuracy, and report the standard deviation, minimum and maximum."""
    scores = read_heldout_scores(spark, data_dir)
    summary = metrics.fold_summary(
        scores, MODEL_KEY, label=LABEL_COLUMN, score="proba", fold="fold"
    )
    rank_window = Window.partitionBy("random_state").orderBy(
        round_for_comparison(col("cv_mean")).desc(), "model_name"
    )
    return summary.withColumn("place", row_number().over(rank_window))


def soft_vote_error_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count soft-voting errors by sex and class, compared with a baseline that predicts only women survive.

    Writes the misclassified passengers and their mean score to ``wrong_votes`` for review.
    """
    votes = materialize(
        read_heldout_scores(spark, data_dir)
        .groupBy(ID_COLUMN, "sex", "pclass", LABEL_COLUMN)
        .agg(
            avg("proba").alias("mean_proba"),
            predicted_class(avg("proba")).alias("vote"),
        )
    )
    is_vote_error = col("vote") != col(LABEL_COLUMN)
    is_baseline_error = flag(col("sex") == "female") != col(LABEL_COLUMN)
    Output.of(spark, output_dir, "errors").table(
        "wrong_votes", votes.filter(is_vote_error)
    )
    return votes.groupBy("sex", "pclass").agg(
        count("*").alias("n_passengers"),
        count_if(col("vote") > col(LABEL_COLUMN)).alias("false_pos"),
        count_if(col("vote") < col(LABEL_COLUMN)).alias("false_neg"),
        count_if(is_vote_error & ~is_baseline_error).alias("only_vote_wrong"),
        count_if(is_baseline_error & ~is_vote_error).alias("only_rule_wrong"),
        avg(flag(~is_vote_error)).alias("vote_accuracy"),
        avg(flag(~is_baseline_error)).alias("rule_accuracy"),
    )


def stack_stored_scores(
    spark: SparkSession, data_dir: str, combiner: Logistic = CATALOG["meta_c005"]
) -> DataFrame:
    """Fit the stacking meta-learner (``combiner``) per seed on the passengers scored by every base model.

    ``proba`` comes from the model trained on all folds, and ``heldout_proba`` is the out-of-fold prediction.
    Each is null if its training data is missing a class. All seeds and folds share the same passes over the data.
    """
    model_name = col("model_name")
    pivoted_scores = materialize(
        read_heldout_scores(spark, data_dir)
        .filter(model_name.isin(*STORED_MODELS))
        .groupBy("random_state", ID_COLUMN, LABEL_COLUMN)
        .agg(
            F.max(when(model_name == STORED_MODELS[0], col("fold"))).alias("fold"),
            *[
                F.max(when(model_name == model, col("proba"))).alias(model)
                for model in STORED_MODELS
            ],
        )
        .dropna()
    )
    heldout_folds = array_remove(sequence(lit(_NO_FOLD), lit(FOLDS - 1)), col("fold"))
    group_keys = ["random_state", "without_fold"]
    training_rows = pivoted_scores.withColumn("without_fold", explode(heldout_folds))
    weights = fit_by_group(
        training_rows,
        group_keys,
        STORED_MODELS,
        combiner,
        label=LABEL_COLUMN,
        row_id=ID_COLUMN,
    )
    scored = pivoted_scores
    for output_column, heldout_fold in (
        ("proba", lit(_NO_FOLD)),
        ("heldout_proba", col("fold")),
    ):
        with_weights = weights.attach(
            scored.withColumn("without_fold", heldout_fold),
            group_keys,
            row_id=ID_COLUMN,
        )
        scored = with_weights.select(
            *scored.columns, logistic_probability(STORED_MODELS).alias(output_column)
        )
    return scored.drop(*STORED_MODELS)
