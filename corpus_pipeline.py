"""Preprocess raw documents into packed training sequences using the ``muster.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All but the last preserve the input columns.
Handling of nulls, duplicate rows and other edge cases is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from muster.llm import language, near_duplicates, packing, pii, quality
from muster.llm.merges import MergeList
from muster.sources.tables import table_path
from muster.workspace import Output, is_write_complete, spread


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents that match no known language or have no letters."""
    return language.filter_identified_documents(
        docs, language.train_language_identifier(docs)
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate (menus, footers, noise) and drop documents that are short, repetitive or mostly boilerplate."""
    return _refresh_char_counts(quality.filter_by_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its type. No documents are dropped."""
    return _refresh_char_counts(pii.redact_pii(docs, pii.default_detector(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its token ids and position in a sequence."""
    return packing.pack_documents(docs, MergeList.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", clean_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order on the ``documents`` table and return the output of the last one.

    Each stage writes to ``<output_dir>/<name>``, which the next stage reads. ``output_dir`` defaults to a new shared
    directory. Completed stages are skipped, so reuse the directory to resume an interrupted run, and use a different
    one for different input.
    """
    output = Output.of(spark, output_dir, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and is_write_complete(spark, output.path(name))
        if resuming:
            docs = spark.read.parquet(output.path(name))
        else:
            docs = output.table(name, stage(spark, spread(docs, "doc_id"), sf_dir))
    return docs
