"""Readers and writers for well-formed CSV files: passenger lists and prediction sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import StructField, StructType

from muster.functions.values import predicted_class, explode_records
from muster.operators.lookups import DimensionTable
from muster.sources.tables import SCHEMAS, replace_nan_with_null, filter_test_rows
from muster.workspace import (
    Output,
    is_write_complete,
    safe_overwrite_writer,
    create_small_dataframe,
)

# Maps table column names to CSV header names.
CSV_COLUMN_NAMES = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}
PREDICTION_HEADER = (CSV_COLUMN_NAMES["passenger_id"], CSV_COLUMN_NAMES["survived"])

# When this Spark config is true, each prediction set is written as a single file by a single task.
SINGLE_FILE_SETTING = "spark.muster.predictions.singleFile"

# Sidecar table that maps sanitised folder names back to the original set names. CSV readers skip it.
_SET_NAMES_DIR = "_set_names"


def read_csv_table(
    spark: SparkSession, path: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with the schema and column order of ``table``. Fail on a header mismatch or a malformed line.

    ``multi_line`` allows line breaks inside quotes. Disabling it lets Spark split a large file across tasks.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    csv_schema = StructType(
        [
            StructField(CSV_COLUMN_NAMES.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    reader = spark.read.schema(csv_schema).options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    return replace_nan_with_null(
        reader.csv(path, multiLine=multi_line).toDF(*schema.names)
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table in the format ``read_csv_table`` expects, preserving whitespace. Empty strings read back as null."""
    writer = safe_overwrite_writer(df.withColumnsRenamed(CSV_COLUMN_NAMES), path)
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def prediction_set_folder(set_name: Column) -> Column:
    """Return a set's folder name: the set name if it is filesystem-safe, else a sanitised stem plus its MD5 hash."""
    stem = substring(regexp_replace(set_name, "[^A-Za-z0-9_-]", "_"), 1, 100)
    # This check runs on every output row, and a regex match is several times faster than a replace.
    is_safe_name = set_name.rlike(r"\A[A-Za-z0-9_-]{1,100}+\z") & (
        set_name != "__HIVE_DEFAULT_PARTITION__"
    )
    return when(is_safe_name, set_name).otherwise(concat(stem, lit("."), md5(set_name)))


def write_prediction_files(
    predictions: DataFrame, output: Output, *, keep_other_sets: bool = False
) -> DataFrame:
    """Write rows of ``set_name``, ``passenger_id`` and ``survived`` to ``predictions/set=<name>/*.csv``.

    A set has one file per write task, each with a header, unless ``SINGLE_FILE_SETTING`` is enabled. Also writes and
    returns ``prediction_summary``: the folder, size, positive count and positive rate of each set this call wrote.
    """
    folder = prediction_set_folder(col("set_name"))
    set_stats = predictions.groupBy("set_name").agg(
        count("*").alias("n_passengers"),
        F.sum("survived").alias("n_positive"),
        avg("survived").alias("positive_rate"),
    )
    summary = output.table(
        "prediction_summary",
        set_stats.withColumn("folder", concat(lit("set="), folder)),
    )

    csv_df = predictions.select(
        "passenger_id", col("survived").cast("int"), folder
    ).toDF(*PREDICTION_HEADER, "set")
    if csv_df.sparkSession.conf.get(SINGLE_FILE_SETTING, "false").lower() == "true":
        csv_df = csv_df.repartition("set")
    path = output.path("predictions")
    writer = safe_overwrite_writer(csv_df, path).option(
        "partitionOverwriteMode", "dynamic" if keep_other_sets else "static"
    )
    writer.partitionBy("set").csv(path, header=True)
    name_mapping = summary.select(folder.alias("set"), "set_name").filter(
        "set != set_name"
    )
    if not name_mapping.isEmpty():
        safe_overwrite_writer(name_mapping, f"{path}/{_SET_NAMES_DIR}").mode(
            "append"
        ).parquet(f"{path}/{_SET_NAMES_DIR}")
    return summary


def publish_prediction_sets(
    scores: DataFrame,
    prediction_sets: Mapping[str, Mapping[str, Any]],
    output: Output,
    skip_write: Sequence[str] = (),
) -> DataFrame:
    """Write the test rows of ``scores`` as prediction sets, and return them with one row per set and passenger.

    Each set maps ``proba``, and any extra result columns, to a column of ``scores`` or to a constant. Sets
    listed in ``skip_write`` are returned but not written.
    """
    records = [
        {"set_name": name, **columns} for name, columns in prediction_sets.items()
    ]
    extra_columns = [name for name in records[0] if name not in ("set_name", "proba")]
    predictions = (
        filter_test_rows(scores)
        .select("passenger_id", explode_records(records))
        .select(
            "set_name",
            "passenger_id",
            "proba",
            predicted_class(col("proba")).alias("prediction"),
            *extra_columns,
        )
    )
    output_df = predictions.filter(~col("set_name").isin(*skip_write))
    write_prediction_files(
        output_df.withColumnRenamed("prediction", "survived"), output
    )
    return predictions


def publish_empty_result(spark: SparkSession, output: Output) -> None:
    """Write an empty result, so that stale prediction sets from an earlier run are not mistaken for this run's."""
    write_prediction_files(
        create_small_dataframe(spark, [], SCHEMAS["submissions"]), output
    )


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of prediction sets into the ``submissions`` schema, restoring the original set names."""
    csv_df = spark.read.schema("PassengerId bigint, Survived int, set string").csv(
        path, header=True
    )
    set_name = col("set")
    if is_write_complete(spark, f"{path}/{_SET_NAMES_DIR}"):
        name_mapping = DimensionTable.of(
            spark.read.parquet(f"{path}/{_SET_NAMES_DIR}/part-*").distinct()
        )
        csv_df = name_mapping.attach(csv_df, ["set"], row_id="PassengerId")
        set_name = coalesce("set_name", "set")
    return csv_df.select(set_name, *PREDICTION_HEADER).toDF(
        "set_name", "passenger_id", "survived"
    )
