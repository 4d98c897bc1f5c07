"""Readers for the corpus tables. Table ``name`` is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.sources.tables import table_path
from muster.workspace import spread


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read ``doc_id``, ``text`` and any ``extra_columns`` from the documents table."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return spread(documents.select("doc_id", "text", *extra_columns), "doc_id")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations")).select(
        "conv_id", "turn", "role", "text"
    )
