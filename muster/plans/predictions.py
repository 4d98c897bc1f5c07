"""Jobs that build prediction files from the stored test scores of earlier runs, then validate and ensemble them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.functions.values import (
    explode_values,
    predicted_class,
    explode_records,
    total,
)
from muster.operators import scores as scoring
from muster.operators.lookups import DimensionTable
from muster.operators.quantiles import approx_quantiles
from muster.operators.votes import (
    clean_votes,
    index_prediction_sets,
    pairwise_agreement,
    aggregate_votes,
)
from muster.session import run_concurrently
from muster.settings import COUNT_BASE, PLAUSIBLE_COUNT_RANGE
from muster.sources.csv_files import read_prediction_files, write_prediction_files
from muster.sources.score_logs import read_run_scores
from muster.sources.tables import PASSENGER_COLUMNS, read_table, union_datasets
from muster.workspace import Output, materialize

SWEEP_PCTS = range(35, 60)
CONFIDENCE_PCTS = (90, 85, 80)

BLENDS = {
    **scoring.build_pair_blends("alt_a", "alt_b", (50, 60, 70), "pair"),
    "triple": {"main": 0.4, "alt_a": 0.3, "alt_b": 0.3},
}


def write_prediction_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each run's scores across seeds, apply a 0.5 threshold, and write one prediction set per run.

    Existing sets with other names in the output folder are preserved.
    """
    scores = materialize(read_run_scores(spark, data_dir).drop("last_scored_at"))
    output = Output.of(spark, output_dir, "prediction-sets")
    write_prediction_files(
        scores.withColumnRenamed("run_name", "set_name"), output, keep_other_sets=True
    )
    return scores


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's score range, mean, standard deviation, exact quantiles and high-confidence counts."""
    scores = materialize(read_run_scores(spark, data_dir).select("run_name", "proba"))
    return scoring.describe_scores(scores, ["run_name"], "proba")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of each run's scores using a sketch, with a rank error well below 0.001."""
    pcts = list(scoring.QUANTILE_PCTS)
    quantiles = map_from_arrays(
        lit(pcts), approx_quantiles("proba", [pct / 100 for pct in pcts])
    )
    return (
        read_run_scores(spark, data_dir)
        .groupBy("run_name")
        .agg(count("*").alias("n_passengers"), quantiles.alias("quantiles"))
        .select("*", explode("quantiles").alias("pct", "score"))
        .select("run_name", "pct", "n_passengers", "score")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predicted survivors and deaths at every threshold from 0.35 to 0.59."""
    return scoring.sweep_thresholds(
        read_run_scores(spark, data_dir), ["run_name"], "proba", SWEEP_PCTS
    )


def target_count_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a prediction set for every threshold at which a run predicts one of the target survivor counts."""
    scores = materialize(
        read_run_scores(spark, data_dir).select("run_name", ID_COLUMN, "proba")
    )
    sweep = scoring.sweep_thresholds(
        scores, ["run_name"], "proba", scoring.TARGET_THRESHOLD_PCTS
    )
    matching_thresholds = (
        scoring.with_target_hits(sweep)
        .filter("is_hit")
        .groupBy("run_name")
        .agg(collect_list(struct("threshold_pct", "scaled_count")).alias("hits"))
    )
    survived = predicted_class(col("proba"), col("threshold_pct") / 100).alias(
        LABEL_COLUMN
    )
    predictions = (
        DimensionTable.of(matching_thresholds)
        .attach(scores, ["run_name"], row_id=ID_COLUMN)
        .select("*", inline("hits"))
        .select("run_name", "threshold_pct", ID_COLUMN, "scaled_count", survived)
    )
    set_name = expr(
        "concat(run_name, '_threshold', threshold_pct, '_count', scaled_count)"
    )
    write_prediction_files(
        predictions.withColumn("set_name", set_name),
        Output.of(spark, output_dir, "target-counts"),
    )
    return predictions


def weighted_blends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    blends: scoring.Blends = BLENDS,
) -> DataFrame:
    """Write one prediction set per weighted blend of stored runs, limited to passengers scored by all of its runs."""
    run_names = list(
        dict.fromkeys(name for weights in blends.values() for name in weights)
    )
    run_col = col("run_name")
    pivoted_scores = materialize(
        read_run_scores(spark, data_dir)
        .filter(run_col.isin(run_names))
        .groupBy(ID_COLUMN)
        .agg(
            *[
                F.max(when(run_col == name, col("proba"))).alias(name)
                for name in run_names
            ]
        )
    )
    records = [
        {"blend": name, "proba": scoring.weighted_sum(weights)}
        for name, weights in blends.items()
    ]
    blended = (
        pivoted_scores.select(ID_COLUMN, explode_records(records))
        .dropna()
        .select(
            "blend",
            ID_COLUMN,
            "proba",
            predicted_class(col("proba")).alias(LABEL_COLUMN),
        )
    )
    write_prediction_files(
        blended.withColumnRenamed("blend", "set_name"),
        Output.of(spark, output_dir, "blends"),
    )
    return blended


def pseudo_label_training_set(
    spark: SparkSession,
    data_dir: str,
    run_name: str = "main",
    confidence_pcts: Sequence[int] = CONFIDENCE_PCTS,
) -> DataFrame:
    """For each confidence threshold, return all labelled passengers plus the pseudo-labelled test rows that meet it."""
    scores = (
        read_run_scores(spark, data_dir)
        .filter(col("run_name") == run_name)
        .select(ID_COLUMN, "proba")
    )
    scored_test_df = read_table(spark, data_dir, "passengers_test").join(
        scores, ID_COLUMN
    )
    pseudo_label = scoring.pseudo_label(col("proba"), col("threshold_pct"))
    return (
        union_datasets(read_table(spark, data_dir, "passengers_train"), scored_test_df)
        .withColumn("threshold_pct", explode_values(confidence_pcts))
        .withColumn(LABEL_COLUMN, coalesce(LABEL_COLUMN, pseudo_label))
        .dropna(subset=[LABEL_COLUMN])
        .select("threshold_pct", "dataset", ID_COLUMN, "proba", *PASSENGER_COLUMNS[1:])
    )


def check_prediction_sets(predictions: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Validate (``set_name``, ID, class) rows against the passengers in ``expected_df``, returning one row per set."""
    is_well_formed = col(ID_COLUMN).isNotNull() & col(LABEL_COLUMN).isin(0, 1)
    counts_by_id = predictions.groupBy("set_name", ID_COLUMN).agg(
        count("*").alias("n"),
        count_if(is_well_formed).alias("good"),
        count_if(is_well_formed & (col(LABEL_COLUMN) == 1)).alias("ones"),
    )
    counts_by_set = (
        counts_by_id.join(
            expected_df.select(ID_COLUMN, lit(True).alias("known")), ID_COLUMN, "left"
        )
        .groupBy("set_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n - good) AS n_bad"),
            expr("count_if(known IS NULL AND good > 0) AS n_unknown"),
            expr("count_if(known AND good > 0) AS n_covered"),
            expr("count_if(known AND good > 1) AS n_repeated"),
            expr("count_if(known AND ones > 0 AND ones < good) AS n_conflicting"),
            expr("count_if(known AND ones > 0 AND ones = good) AS n_positive"),
        )
        .withColumn("n_expected", expected_df.agg(count("*")).scalar())
    )
    min_count, max_count = PLAUSIBLE_COUNT_RANGE
    return counts_by_set.selectExpr(
        "set_name",
        "n_rows",
        "n_bad",
        "n_unknown",
        "n_expected - n_covered AS n_missing",
        "n_repeated",
        "n_conflicting",
        "n_positive",
        "n_bad + n_unknown + n_repeated = 0 AND n_covered = n_expected AS is_valid",
        f"{COUNT_BASE} * n_positive BETWEEN {min_count} * n_expected AND {max_count} * n_expected AS is_plausible",
    )


def validate_prediction_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each prediction set is well-formed, with one row per test passenger and a plausible survival rate."""
    expected_df = read_table(spark, data_dir, "passengers_test")
    return check_prediction_sets(
        read_table(spark, data_dir, "submissions"), expected_df
    )


def _read_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_votes(
        read_table(spark, data_dir, "submissions"),
        row_id=ID_COLUMN,
        prediction=LABEL_COLUMN,
    )


def _publish_votes(votes: DataFrame, output: Output) -> DataFrame:
    vote_counts = materialize(aggregate_votes(votes, row_id=ID_COLUMN))
    predictions = vote_counts.select(
        ID_COLUMN,
        explode_records(
            {"set_name": name, LABEL_COLUMN: col(name)}
            for name in ("any_vote", "majority_vote")
        ),
    )
    write_prediction_files(predictions, output)
    return vote_counts


def hard_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all prediction sets into an any-vote and a majority vote, and write both as prediction sets."""
    return _publish_votes(
        _read_votes(spark, data_dir), Output.of(spark, output_dir, "votes")
    )


def vote_across_folders(
    folders: Mapping[str, str], expected_df: DataFrame, output: Output
) -> DataFrame:
    """Validate every prediction set in the named output ``folders`` and compare it with the ensemble vote of all sets.

    The any-vote and majority vote are written to the ``votes`` subfolder, so later calls do not read them as input.
    """
    folder_dfs = [
        read_prediction_files(
            expected_df.sparkSession, f"{path}/predictions"
        ).withColumn("set_name", struct(lit(name).alias("folder"), "set_name"))
        for name, path in folders.items()
    ]
    predictions = materialize(reduce(DataFrame.union, folder_dfs))
    votes = materialize(
        clean_votes(predictions, row_id=ID_COLUMN, prediction=LABEL_COLUMN)
    )
    disagreement_aggs = [
        expr(f"count_if(vote != {name}_vote) AS n_against_{name}")
        for name in ("majority", "any")
    ]
    votes_with_ensemble = votes.join(
        _publish_votes(votes, output.child("votes")), ID_COLUMN
    )
    vote_stats = votes_with_ensemble.groupBy("set_name").agg(
        count("*").alias("n_voted"), *disagreement_aggs
    )
    check_columns = (
        "n_rows",
        "n_bad",
        "n_unknown",
        "n_missing",
        "n_repeated",
        "is_valid",
    )
    report = check_prediction_sets(predictions, expected_df).join(
        vote_stats, "set_name", "left"
    )
    return report.select("set_name.*", *check_columns, *vote_stats.columns[1:]).fillna(
        0
    )


def vote_prediction_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read prediction files, validate each set, and report its disagreement with the ensemble vote of all sets.

    ``folders`` maps names to the output folders of earlier jobs. If omitted, the stored submissions, run averages and
    blends are first written to the folders ``earlier``, ``runs`` and ``blends``.
    """
    output = Output.of(spark, output_dir, "folder-votes")
    if folders is None:
        folders = {name: output.path(name) for name in ("earlier", "runs", "blends")}
        run_concurrently(
            spark,
            partial(
                write_prediction_files,
                read_table(spark, data_dir, "submissions"),
                Output(folders["earlier"]),
            ),
            partial(write_prediction_sets, spark, data_dir, folders["runs"]),
            partial(weighted_blends, spark, data_dir, folders["blends"]),
        )
    return vote_across_folders(
        folders, read_table(spark, data_dir, "passengers_test"), output
    )


def baseline_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction set with the baseline by sex and class, including segments where the set has no votes."""
    segment_keys = ["sex", "pclass"]
    baseline = read_table(spark, data_dir, "baseline_predictions").withColumnRenamed(
        LABEL_COLUMN, "baseline"
    )
    passengers = read_table(spark, data_dir, "passengers_test").join(
        baseline, ID_COLUMN
    )
    outcomes = {
        "n_agree": "vote = baseline",
        "n_set_only": "vote > baseline",
        "n_baseline_only": "vote < baseline",
    }
    outcome_counts = (
        _read_votes(spark, data_dir)
        .join(passengers, ID_COLUMN)
        .groupBy("set_name", *segment_keys)
        .agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in outcomes.items()
            ]
        )
    )
    set_index, n_sets = index_prediction_sets(
        read_table(spark, data_dir, "submissions")
    )
    report_rows = (
        passengers.groupBy(*segment_keys)
        .agg(count("*").alias("n_passengers"))
        .withColumn("set_no", explode(sequence(lit(0), lit(n_sets - 1))))
        .join(set_index, "set_no")
    )
    return (
        report_rows.join(outcome_counts, ["set_name", *segment_keys], "left")
        .fillna(0, list(outcomes))
        .withColumn("n_no_vote", col("n_passengers") - total(map(col, outcomes)))
        .select("set_name", *segment_keys, "n_passengers", "n_no_vote", *outcomes)
    )


def prediction_set_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between prediction sets, to find those diverse enough to be worth ensembling."""
    return pairwise_agreement(_read_votes(spark, data_dir), row_id=ID_COLUMN)
