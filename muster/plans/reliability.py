"""Reliability checks for validation results: score calibration, statistical significance and train/test drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, sqrt, try_divide, when

from muster.features.derive import LABEL_COLUMN, derive_features
from muster.functions.values import (
    equal_width_bin,
    flag,
    predicted_class,
    explode_records,
)
from muster.plans.evaluation import MODEL_KEY
from muster.sources.score_logs import read_heldout_scores
from muster.sources.tables import read_passengers

DRIFT_FEATURES = (
    "pclass",
    "sex",
    "embarked",
    "title",
    "age_group",
    "family_size_group",
    "cabin_deck",
)


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare each model's held-out scores with the observed survival rate in equal-width score bins.

    Blends, thresholds and pseudo-labels all treat scores as probabilities. Empty bins are omitted. Every row includes
    its model's ``brier`` score and ``calibration_error``, the mean absolute gap between score and rate, weighted by
    bin size.
    """
    proba = col("proba")
    grouped = read_heldout_scores(spark, data_dir).groupBy(
        *MODEL_KEY, equal_width_bin(proba, 0, 1, bins).alias("bin")
    )
    bin_stats = grouped.agg(
        count("*").alias("n_passengers"),
        avg(proba).alias("mean_proba"),
        avg(LABEL_COLUMN).alias("survival_rate"),
        avg((proba - col(LABEL_COLUMN)) ** 2).alias("brier"),
    )
    model_window = Window.partitionBy(*MODEL_KEY)
    bin_size = col("n_passengers")
    errors = {
        "brier": col("brier"),
        "calibration_error": F.abs(col("mean_proba") - col("survival_rate")),
    }
    return bin_stats.withColumns(
        {
            name: F.sum(bin_size * error).over(model_window)
            / F.sum(bin_size).over(model_window)
            for name, error in errors.items()
        }
    )


def gain_over_sex_rule(
    spark: SparkSession, data_dir: str, min_z: float = 1.96
) -> DataFrame:
    """Run a paired test of whether each model significantly outperforms the baseline rule that only women survive.

    ``z`` is McNemar's statistic, computed from the discordant pairs (passengers that only one of the two classifies
    correctly); it is null if there are none. ``gain`` is the accuracy difference, ``gain_stderr`` its standard error.
    """
    is_model_correct = predicted_class(col("proba")) == col(LABEL_COLUMN)
    is_rule_correct = flag(col("sex") == "female") == col(LABEL_COLUMN)
    counts = (
        read_heldout_scores(spark, data_dir)
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("n_passengers"),
            count_if(is_model_correct & ~is_rule_correct).alias("only_model_right"),
            count_if(is_rule_correct & ~is_model_correct).alias("only_rule_right"),
        )
    )
    sample_size, wins, losses = map(
        col, ("n_passengers", "only_model_right", "only_rule_right")
    )
    gain = (wins - losses) / sample_size
    z = try_divide(wins - losses, sqrt(wins + losses))
    stderr = sqrt(wins + losses - (wins - losses) * gain) / sample_size
    return counts.withColumns(
        {"gain": gain, "gain_stderr": stderr, "z": z, "beats_rule": flag(z >= min_z)}
    )


def train_test_drift(
    spark: SparkSession, data_dir: str, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Measure the distribution drift between train and test passengers for each categorical feature.

    ``psi`` is the population stability index, smoothed by adding 0.5 to every count; 0.1 or more commonly indicates
    drift. It is null if either table is empty. ``n_unseen`` counts test passengers with a value not seen in training.
    """
    feature_values = explode_records(
        {"feature": name, "value": col(name).cast("string")} for name in features
    )
    unpivoted_df = derive_features(read_passengers(spark, data_dir), counted=()).select(
        "dataset", feature_values
    )
    dataset_counts = (
        count_if(col("dataset") == dataset).alias(dataset)
        for dataset in ("train", "test")
    )
    train = col("train") + 0.5
    test = col("test") + 0.5
    # The two totals cancel out of the logarithm, so no window over a feature's values is needed.
    psi = F.sum(train * log(train / test)) / F.sum(train) - F.sum(
        test * log(train / test)
    ) / F.sum(test)
    return (
        unpivoted_df.groupBy("feature", "value")
        .agg(*dataset_counts)
        .groupBy("feature")
        .agg(
            count("*").alias("n_values"),
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.sum(col("test") * flag(col("train") == 0)).alias("n_unseen"),
            when((F.sum("train") > 0) & (F.sum("test") > 0), psi).alias("psi"),
        )
    )
