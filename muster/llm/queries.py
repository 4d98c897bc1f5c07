"""Queries that apply the corpus operators to whole tables and summarise the output as counts and digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from muster.llm import (
    bpe,
    language,
    packing,
    pii,
    pii_candidates,
    quality,
    secret_scan,
    topk,
)
from muster.llm.merges import MergeList
from muster.llm.minhash import MinHash
from muster.llm.near_duplicates import find_near_duplicate_groups
from muster.llm.spans import format_spans
from muster.llm.tables import read_documents, read_embeddings


def _build_span_report(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the fixed-pattern matches."""
    scanned_df = pii.find_pii(
        read_documents(spark, data_dir), pii.default_detector(spark)
    )
    return _build_span_report(scanned_df, pii_candidates.BASE_PII_KINDS)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern matches."""
    return _build_span_report(
        secret_scan.find_secrets(read_documents(spark, data_dir)),
        secret_scan.BASE_KINDS,
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, how much text line cleaning removes, and whether it is kept."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_by_rule = (
        col("removed_lines")[rule].alias(f"n_{rule}_lines")
        for rule in quality.LINE_RULES
    )
    assessed_df = quality.assess_quality(read_documents(spark, data_dir))
    clean_chars = length("clean_text").alias("clean_chars")
    return assessed_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "lost_share",
        clean_chars,
        *removed_by_rule,
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` nearest neighbours by quantised inner product for each vector whose id is divisible by 20."""
    vectors = topk.quantise(read_embeddings(spark, data_dir), scale=64)
    return topk.top_k(
        vectors.filter(col("id") % 20 == 0), vectors, k
    ).withColumnRenamed("id", "vec_id")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 1,024-token sequences."""
    return packing.pack_documents(
        read_documents(spark, data_dir),
        MergeList.load(tokenizer_file),
        with_tokens=False,
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether it is the one to keep."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents and flagging the rest as held out."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    predictions_df = language.identify_language(
        documents, language.train_language_identifier(documents.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char", "accepted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return bpe.encode(
        read_documents(spark, data_dir),
        MergeList.load(tokenizer_file),
        decode_again=True,
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
