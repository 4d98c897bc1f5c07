"""Input table schemas and readers. Each table is stored at ``<data_dir>/<table_name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nanvl

_PASSENGER_DETAILS_SCHEMA = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)

SCHEMAS = {
    "passengers_train": f"passenger_id bigint, survived int, {_PASSENGER_DETAILS_SCHEMA}",
    "passengers_test": f"passenger_id bigint, {_PASSENGER_DETAILS_SCHEMA}",
    "manifest_lines": (
        "file_name string, line_no bigint, labelled boolean, line_text string, "
        "exported_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "baseline_predictions": "passenger_id bigint, survived int",
    "submissions": "set_name string, passenger_id bigint, survived int",
    "saved_folds": "passenger_id bigint, fold int",
    "heldout_scores": "passenger_id bigint, model_name string, random_state int, fold int, proba double",
    "test_scores": "passenger_id bigint, run_name string, random_state int, proba double, scored_at timestamp_ntz",
    "experiments": (
        "experiment_id bigint, study_id bigint, caption string, baseline_id bigint, "
        "num_features array<string>, cat_features array<string>, smoothing struct<k_surname: int, k_ticket: int>"
    ),
    "fold_results": "experiment_id bigint, random_state int, fold int, accuracy double, logged_at timestamp_ntz",
    "ports": "port_code string, port_name string",
}

PASSENGER_TYPES = dict(
    field.split() for field in SCHEMAS["passengers_train"].split(", ")
)
PASSENGER_COLUMNS = tuple(PASSENGER_TYPES)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark sorts and compares NaN as the largest number."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nanvl(name, lit(None)) for name in double_columns})


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table, dropping rows with a null or NaN in any ``required`` column."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    # Filter nulls before converting NaN: only predicates on the raw column are pushed down to the scan.
    for column in required:
        df = df.filter(col(column).isNotNull())
    return replace_nan_with_null(df.dropna(subset=list(required)) if required else df)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return replace_nan_with_null(
        reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
    )


def union_datasets(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test rows, tagged by a ``dataset`` column. Missing columns are filled with null."""
    return train_df.select(lit("train").alias("dataset"), "*").unionByName(
        test_df.select(lit("test").alias("dataset"), "*"), allowMissingColumns=True
    )


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test passengers; ``survived`` is null for test rows."""
    return union_datasets(
        read_table(spark, data_dir, "passengers_train"),
        read_table(spark, data_dir, "passengers_test"),
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("dataset") == "train")


def filter_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("dataset") == "test")
