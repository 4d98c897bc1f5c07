"""Experiment tracking jobs: derive results and decisions from the ``experiments`` and ``fold_results`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    avg,
    col,
    concat,
    count,
    count_if,
    flatten,
    get,
    lit,
    size,
    stddev_pop,
    struct,
    when,
)

from muster.functions.values import round_for_comparison, case_when
from muster.operators.lookups import frequency_aware_join
from muster.operators.ordering import latest, top_places
from muster.settings import FOLDS, FULL_SEEDS, QUICK_SEEDS, STRONG_GAIN_THRESHOLD
from muster.sources.merged_table import MergedTable, keep_latest_by_key
from muster.sources.tables import read_table
from muster.workspace import Output, materialize

# Every experiment uses the two target encodings in addition to its listed features.
N_ENCODINGS = 2


def _accuracy_by_experiment(fold_results: DataFrame) -> DataFrame:
    """Aggregate accuracy per experiment over seeds with all folds, using each fold's latest successful attempt."""
    successful_attempts = fold_results.filter(col("accuracy").isNotNull())
    complete_seeds = (
        latest(
            successful_attempts,
            ["experiment_id", "random_state", "fold"],
            ["logged_at", "accuracy"],
        )
        .groupBy("experiment_id", "random_state")
        .agg(count("*").alias("n_folds"), avg("accuracy").alias("accuracy"))
        .filter(col("n_folds") == FOLDS)
    )

    def mean_if_complete(seeds: Sequence[int]) -> Column:
        accuracy = when(col("random_state").isin(*seeds), col("accuracy"))
        return when(count(accuracy) == len(seeds), avg(accuracy))

    return complete_seeds.groupBy("experiment_id").agg(
        count("*").cast("int").alias("n_states"),
        avg("accuracy").alias("cv_mean"),
        stddev_pop("accuracy").alias("cv_std"),
        mean_if_complete(QUICK_SEEDS).alias("quick_mean"),
        mean_if_complete(FULL_SEEDS).alias("full_mean"),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "experiments"), read_table(
        spark, data_dir, "fold_results", ["accuracy"]
    )


def _build_results(experiments: DataFrame, fold_results: DataFrame) -> DataFrame:
    """Return each experiment with its feature set, smoothing parameters and accuracy metrics."""
    features = array_distinct(
        array_compact(flatten(array_compact(array("num_features", "cat_features"))))
    )
    configs = experiments.select(
        "experiment_id",
        "study_id",
        "caption",
        "baseline_id",
        features.alias("features"),
        "smoothing.*",
    )
    return configs.join(
        _accuracy_by_experiment(fold_results), "experiment_id", "left"
    ).fillna(0, ["n_states"])


def _build_results_with_baselines(
    experiments: DataFrame, fold_results: DataFrame
) -> DataFrame:
    """Join the baseline's results as ``base`` and add the accuracy ``delta``. The join key may be skewed."""
    results = materialize(_build_results(experiments, fold_results))
    baseline_struct = struct(
        "features", "k_surname", "k_ticket", "cv_mean", "quick_mean", "full_mean"
    ).alias("base")
    baselines = results.select(
        col("experiment_id").alias("baseline_id"), baseline_struct
    )
    joined = frequency_aware_join(
        results, baselines, ["baseline_id"], row_id="experiment_id"
    )
    return joined.withColumn("delta", col("cv_mean") - col("base.cv_mean"))


def experiment_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each experiment's accuracy (mean and stddev across seeds) and gain over baseline into ``results``."""
    return update_ledger(
        *_read_inputs(spark, data_dir), Output.of(spark, output_dir, "ledger")
    ).drop("baseline_id")


def update_ledger(
    experiments: DataFrame, fold_results: DataFrame, output: Output
) -> DataFrame:
    """Upsert the given experiments' results into the ledger table in a single write and return the upserted rows."""
    gain = round_for_comparison(col("delta"))
    updates = _build_results_with_baselines(experiments, fold_results).select(
        "experiment_id",
        "study_id",
        "caption",
        "baseline_id",
        (size("features") + N_ENCODINGS).alias("n_features"),
        "n_states",
        "cv_mean",
        "cv_std",
        "delta",
        case_when(
            [(gain > STRONG_GAIN_THRESHOLD, "strong"), (gain > 0, "weak")], "none"
        ).alias("mark"),
    )
    ledger = get_ledger_table(experiments.sparkSession, output)
    batch_id = ledger.next_batch()
    merged = ledger.merge(
        ledger.read().union(updates.withColumn("update", lit(batch_id)))
    )
    return (
        ledger.replace(merged, batch_id)
        .filter(col("update") == batch_id)
        .drop("update")
    )


def get_ledger_table(spark: SparkSession, output: Output) -> MergedTable:
    """Return the ledger table. It retains experiments deleted from the source; ``update`` holds the batch ID."""
    schema = (
        "experiment_id bigint, study_id bigint, caption string, baseline_id bigint, n_features int, n_states int, "
        "cv_mean double, cv_std double, delta double, mark string, update int"
    )
    return MergedTable(
        spark,
        output.path("results"),
        schema,
        keep_latest_by_key(["experiment_id"], ["update"]),
    )


def scan_confirm_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two-phase selection rule: screen gains on the quick seeds, then confirm them on the full seed set."""
    quick_delta, full_delta = (
        col(f"{phase}_mean") - col(f"base.{phase}_mean") for phase in ("quick", "full")
    )
    decision = case_when(
        [
            (quick_delta.isNull(), "incomplete"),
            (round_for_comparison(quick_delta) <= STRONG_GAIN_THRESHOLD, "dropped"),
            (full_delta.isNull(), "pending"),
            (round_for_comparison(full_delta) > 0, "confirmed"),
        ],
        "reversed",
    )
    return (
        _build_results_with_baselines(*_read_inputs(spark, data_dir))
        .filter(col("baseline_id").isNotNull())
        .withColumns(
            {"quick_delta": quick_delta, "full_delta": full_delta, "decision": decision}
        )
        .select(
            "experiment_id",
            "baseline_id",
            "quick_mean",
            "quick_delta",
            "full_mean",
            "full_delta",
            "decision",
        )
    )


def best_experiments_per_study(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each study's top ``places`` experiments by accuracy, with smoothing parameters. Rank 1 is the best."""
    evaluated = _build_results(*_read_inputs(spark, data_dir)).filter(
        col("cv_mean").isNotNull()
    )
    top_experiments = top_places(
        evaluated,
        ["study_id"],
        [round_for_comparison(col("cv_mean")).desc(), "experiment_id"],
        places,
    )
    return top_experiments.select(
        "study_id",
        "place",
        "experiment_id",
        "caption",
        "k_surname",
        "k_ticket",
        "cv_mean",
    )


def feature_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accuracy delta from adding or removing each feature, over experiments with no other change."""
    added = array_except("features", "base.features")
    removed = array_except("base.features", "features")
    return (
        _build_results_with_baselines(*_read_inputs(spark, data_dir))
        .filter(
            "delta IS NOT NULL AND k_surname <=> base.k_surname AND k_ticket <=> base.k_ticket"
        )
        .filter(size(added) + size(removed) == 1)
        .groupBy(
            get(concat(added, removed), 0).alias("feature"),
            when(size(added) == 1, "added").otherwise("removed").alias("direction"),
        )
        .agg(
            count("*").alias("n_experiments"),
            count_if(round_for_comparison(col("delta")) > STRONG_GAIN_THRESHOLD).alias(
                "n_strong"
            ),
            avg("delta").alias("mean_delta"),
            F.min("delta").alias("min_delta"),
            F.max("delta").alias("max_delta"),
        )
    )
