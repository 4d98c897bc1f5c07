"""Check the physical plan properties that job performance on large tables depends on."""

import re

import pytest

from muster.plans import encodings, evaluation, features, ledger, predictions


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (features.frequency_encoding, {"passenger_id", "full_name", "ticket"}),
        (
            evaluation.confusion_counts,
            {"passenger_id", "survived", "model_name", "random_state", "fold", "proba"},
        ),
    ],
)
def test_jobs_prune_unused_columns(spark, sample_dir, job, columns):
    assert get_scanned_columns(get_final_plan(job(spark, sample_dir))) == columns


def test_run_name_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(run_name,main)" in get_final_plan(
        predictions.pseudo_label_training_set(spark, sample_dir)
    )


@pytest.mark.parametrize(("job", "column"), [(predictions.threshold_sweep, "proba")])
def test_not_null_filter_is_pushed_down(spark, sample_dir, job, column):
    assert f"IsNotNull({column})" in get_final_plan(job(spark, sample_dir))


def test_smoothing_grid_uses_one_aggregation_and_one_join_per_key(
    spark, sample_dir, many_partitions
):
    plan = get_final_plan(encodings.oof_smoothing_grid(spark, sample_dir))
    assert (
        plan.count("SortMergeJoin")
        == plan.count("ReusedExchange")
        == plan.count("partial_count(1)")
        == 2
    )
    assert not re.search("CartesianProduct|NestedLoop|Python|Window", plan)


def test_hot_key_selection_uses_fixed_partition_count(
    spark, sample_dir, many_partitions
):
    plan = get_final_plan(encodings.oof_smoothing_grid(spark, sample_dir))
    assert (
        len(re.findall(r"TakeOrderedAndProject.*\n.*\n.*REPARTITION_BY_NUM", plan))
        == plan.count("TakeOrdered")
        > 0
    )


def test_per_study_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(ledger.best_experiments_per_study(spark, sample_dir)),
    )
