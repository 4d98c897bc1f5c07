from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from muster.plans import evaluation, ledger, predictions
from muster.sources import clustered
from muster.sources.csv_files import (
    SINGLE_FILE_SETTING,
    read_csv_table,
    read_prediction_files,
    write_prediction_files,
)
from muster.sources.merged_table import MergedTable, sum_by_key, keep_latest_by_key
from muster.sources.tables import SCHEMAS, read_table
from muster.workspace import (
    Output,
    briefly_materialized,
    exists,
    materialize,
    get_shared_folder,
    create_small_dataframe,
)
from tests.awkward_tables import make_timestamp
from tests.support import assert_same_rows, to_pandas, write_rows, read_prediction_sets


def test_rejects_csv_with_swapped_columns(spark, tmp_path):
    (tmp_path / "guess.csv").write_text("Survived,PassengerId\n1,0\n")
    with pytest.raises(Exception, match="header"):
        read_csv_table(
            spark, str(tmp_path / "guess.csv"), "baseline_predictions"
        ).collect()


@pytest.mark.parametrize("rows", [400, 40_000])
@pytest.mark.parametrize(("single_file", "n_files"), [(True, 1), (False, 4)])
def test_output_file_count_depends_on_config_not_row_count(
    spark, tmp_path, request, rows, single_file, n_files
):
    spark.conf.set(SINGLE_FILE_SETTING, single_file)
    request.addfinalizer(lambda: spark.conf.unset(SINGLE_FILE_SETTING))
    predictions_df = spark.range(rows, numPartitions=4).selectExpr(
        "'a' AS set_name", "id AS passenger_id", "1 AS survived"
    )
    write_prediction_files(predictions_df, Output(str(tmp_path)))
    assert (
        len(list(tmp_path.glob("predictions/set=a/*.csv"))) == n_files
        and len(read_prediction_sets(tmp_path)["a"]) == rows
    )


def test_prediction_sets_round_trip_with_all_rows_and_exact_names(spark, tmp_path):
    names = [
        "007",
        "Main",
        "main",
        "",
        " a/b=%41 ",
        "\u00e9",
        "e\u0301",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [
        (name, *row)
        for name in names
        for row in ((1, 1), (1, 1), (None, None), (2, -1))
    ]
    input_df = create_small_dataframe(spark, rows, SCHEMAS["submissions"])
    for _ in range(2):
        write_prediction_files(input_df, Output(str(tmp_path)), keep_other_sets=True)
    assert_same_rows(
        read_prediction_files(spark, str(tmp_path / "predictions")), input_df
    )


def test_vote_excludes_its_own_output(spark, sample_dir, tmp_path):
    predictions.write_prediction_sets(spark, sample_dir, tmp_path)
    first, second = (
        predictions.vote_prediction_folders(
            spark, sample_dir, tmp_path, {"runs": tmp_path}
        ).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert set(read_prediction_sets(tmp_path / "votes")) == {
        "any_vote",
        "majority_vote",
    }


def test_prediction_files_match_returned_labels_for_any_run_name(
    spark, awkward_dir, tmp_path
):
    result = to_pandas(predictions.write_prediction_sets(spark, awkward_dir, tmp_path))
    written_sets = read_prediction_sets(tmp_path)
    summary = pq.read_table(tmp_path / "prediction_summary").to_pylist()
    assert len(written_sets) == len(summary) == result.run_name.nunique()
    for row in summary:
        run = result[result.run_name == row["set_name"]]
        assert written_sets[row["folder"].removeprefix("set=")] == dict(
            zip(run.passenger_id, run.survived)
        )
        assert (row["n_positive"], row["positive_rate"]) == (
            run.survived.sum(),
            pytest.approx(run.survived.mean()),
        )


def test_rerun_overwrites_only_its_own_prediction_sets(spark, tmp_path):
    write_rows(
        tmp_path / "first",
        "test_scores",
        [(1, "a", 0, 0.9, make_timestamp(1)), (1, "b", 0, 0.9, make_timestamp(1))],
    )
    write_rows(
        tmp_path / "second", "test_scores", [(2, "a", 0, 0.1, make_timestamp(1))]
    )
    for input_dir in ("first", "second"):
        predictions.write_prediction_sets(
            spark, str(tmp_path / input_dir), tmp_path / "out"
        )
    assert read_prediction_sets(tmp_path / "out") == {"a": {2: 0}, "b": {1: 1}}
    stored_df = read_prediction_files(spark, str(tmp_path / "out" / "predictions"))
    assert sorted(map(tuple, stored_df.collect())) == [("a", 2, 0), ("b", 1, 1)]


def test_blend_vote_and_target_count_files_match_returned_rows(
    spark, sample_dir, tmp_path
):
    blends = to_pandas(
        predictions.weighted_blends(spark, sample_dir, tmp_path / "blends")
    )
    expected = {
        name: dict(zip(rows.passenger_id, rows.survived))
        for name, rows in blends.groupby("blend")
    }
    assert read_prediction_sets(tmp_path / "blends") == expected

    votes = to_pandas(
        predictions.hard_votes(spark, sample_dir, tmp_path / "votes")
    ).set_index("passenger_id")
    assert (
        read_prediction_sets(tmp_path / "votes")
        == votes[["any_vote", "majority_vote"]].to_dict()
    )

    target_predictions = to_pandas(
        predictions.target_count_predictions(spark, sample_dir, tmp_path / "hits")
    )
    assert len(target_predictions) and read_prediction_sets(tmp_path / "hits") == {
        f"{run}_threshold{pct}_count{count}": dict(
            zip(rows.passenger_id, rows.survived)
        )
        for (run, pct, count), rows in target_predictions.groupby(
            ["run_name", "threshold_pct", "scaled_count"]
        )
    }


def test_misclassified_rows_are_written_for_review(spark, sample_dir, tmp_path):
    segments = to_pandas(
        evaluation.soft_vote_error_segments(spark, sample_dir, tmp_path)
    )
    misclassified = pq.read_table(tmp_path / "wrong_votes").to_pandas()
    assert len(misclassified) == (segments.false_pos + segments.false_neg).sum()
    assert ((misclassified.mean_proba >= 0.5) != misclassified.survived).all()


def test_ledger_upserts_by_experiment_id(spark, tmp_path):
    for input_dir, captions in {
        "first": {1: "old", 2: "kept"},
        "second": {1: "new", 3: "added"},
    }.items():
        write_rows(
            tmp_path / input_dir,
            "experiments",
            [(i, 1, caption, *[None] * 4) for i, caption in captions.items()],
        )
        write_rows(tmp_path / input_dir, "fold_results", [])
        result_df = ledger.experiment_ledger(
            spark, str(tmp_path / input_dir), tmp_path / "out"
        )
        assert dict(result_df.select("experiment_id", "caption").collect()) == captions
    stored_df = (
        ledger.get_ledger_table(spark, Output(str(tmp_path / "out")))
        .read()
        .select("experiment_id", "caption")
    )
    assert sorted(map(tuple, stored_df.collect())) == [
        (1, "new"),
        (2, "kept"),
        (3, "added"),
    ]


def test_merged_table_upsert_is_idempotent_across_snapshots_and_partial_writes(
    spark, tmp_path
):
    schema = "key string, n bigint"
    table = MergedTable(
        spark, str(tmp_path), schema, sum_by_key(["key"]), batches_per_snapshot=2
    )
    assert table.read().collect() == []
    uncommitted_dir = tmp_path / "0000000003-batch"
    uncommitted_dir.mkdir()
    pq.write_table(
        create_small_dataframe(spark, [("a", 1000)], schema).toArrow(),
        uncommitted_dir / "part-0.parquet",
    )
    for batch_id, total in ((0, 1), (1, 2), (2, 3), (2, 3), (3, 4), (4, 5), (4, 5)):
        table.upsert(create_small_dataframe(spark, [("a", 1)], schema), batch_id)
        assert dict(table.read().collect()) == {"a": total}
    assert dict(table.read(before=4).collect()) == {"a": 4}
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_merged_table_expires_only_superseded_directories_from_current_run(
    spark, tmp_path
):
    for batch_ids in ([0], range(1, 5)):
        table = MergedTable(
            spark, str(tmp_path), "n bigint", sum_by_key([]), batches_per_snapshot=2
        )
        for batch_id in batch_ids:
            table.upsert(create_small_dataframe(spark, [(1,)], "n bigint"), batch_id)
    remaining_dirs = sorted(path.name[9:] for path in tmp_path.iterdir())
    assert (
        remaining_dirs == ["0-batch", "2-snapshot", "3-batch", "4-batch", "4-snapshot"]
        and table.read().first().n == 5
    )


def test_key_lookup_skips_most_rows_of_clustered_table(
    spark, tmp_path, monkeypatch, request
):
    monkeypatch.setattr(clustered, "BUCKETS", 1024)
    monkeypatch.setattr(clustered, "ROW_GROUP_ROWS", 500)
    table = MergedTable(spark, str(tmp_path), "id bigint", cluster_by=["id"])
    table.upsert(spark.range(100_000), 0)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    request.addfinalizer(lambda: spark.conf.set("spark.sql.adaptive.enabled", True))
    result_df = table.read(only=spark.range(0, 100_000, 5000))
    assert len(result_df.collect()) == 20
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 20 < scan.metrics().apply("numOutputRows").value() <= 12_000


def test_merged_table_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    schema = "key string, version int, value string"
    table = MergedTable(
        spark, str(tmp_path), schema, keep_latest_by_key(["key"], ["version"])
    )
    table.upsert(
        create_small_dataframe(spark, [("a", 2, None), ("b", 1, "x")], schema), 0
    )
    table.upsert(create_small_dataframe(spark, [("a", 1, "late")], schema), 1)
    result_df = table.read(only=create_small_dataframe(spark, [("a",)], "key string"))
    assert list(map(tuple, result_df.collect())) == [("a", 2, None)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with briefly_materialized(spark.range(3)) as stored_df:
        path = stored_df.inputFiles()[0]
        assert stored_df.count() == 3 and exists(spark, path)
    assert not exists(spark, path) and exists(spark, get_shared_folder(spark))


def test_job_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    for name, path in {
        "folder": tmp_path / "folder" / "notes.txt",
        "file": tmp_path / "file",
    }.items():
        path.write_text("keep")
        with pytest.raises(FileExistsError):
            Output(str(tmp_path)).table(name, spark.range(1))
        assert path.read_text() == "keep"


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
