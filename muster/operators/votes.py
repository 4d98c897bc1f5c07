"""Combine and compare prediction sets, given as rows of ``set_name``, row ID and predicted class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count

from muster.functions.values import flag
from muster.operators.lookups import DimensionTable
from muster.operators.ordering import index_by_order
from muster.workspace import materialize

_VOTE_PATTERNS_PER_BLOCK = 2048


def clean_votes(
    predictions_df: DataFrame, *, row_id: str, prediction: str
) -> DataFrame:
    """Deduplicate to one ``vote`` per set and ID, dropping malformed rows and conflicting predictions within a set."""
    return (
        predictions_df.filter(col(row_id).isNotNull() & col(prediction).isin(0, 1))
        .groupBy("set_name", row_id)
        .agg(F.min(prediction).alias("vote"), F.max(prediction).alias("_other"))
        .filter(col("vote") == col("_other"))
        .drop("_other")
    )


def aggregate_votes(votes_df: DataFrame, *, row_id: str) -> DataFrame:
    """Count total and positive votes per ID, and flag whether any vote or a strict majority is positive."""
    n_votes, n_positive = count("*"), F.sum("vote")
    return votes_df.groupBy(row_id).agg(
        n_votes.cast("int").alias("n_votes"),
        n_positive.cast("int").alias("n_positive"),
        flag(n_positive > 0).alias("any_vote"),
        flag(2 * n_positive > n_votes).alias("majority_vote"),
    )


def index_prediction_sets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``set_name`` with its row count ``n`` and ``set_no`` in code point order, plus the number of sets."""
    indexed_sets = index_by_order(
        df.groupBy("set_name").agg(count("*").alias("n")), ["set_name"]
    )
    return indexed_sets.frame.withColumnRenamed("position", "set_no"), indexed_sets.size


def pairwise_agreement(votes_df: DataFrame, *, row_id: str) -> DataFrame:
    """For each pair of sets, count the IDs in both, the IDs in only one, and the shared IDs on which they disagree.

    A self-join would emit every pair of sets for every ID. Instead, each ID becomes a vote vector of +1, -1 and 0,
    and the Gram matrix of these vectors, summed over partitions, gives the counts for all pairs.
    """
    votes_df = materialize(votes_df)
    sets_df, n_sets = index_prediction_sets(votes_df)
    indexed_votes_df = DimensionTable.of(sets_df.select("set_name", "set_no")).attach(
        votes_df, ["set_name"], row_id=row_id
    )
    vote_vectors_df = indexed_votes_df.groupBy(row_id).agg(
        collect_list(2 * col("set_no") + col("vote")).alias("marks")
    )

    def compute_pair_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap, net_agreement = np.zeros((2, n_sets, n_sets), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _VOTE_PATTERNS_PER_BLOCK):
                block = batch["marks"].slice(start, _VOTE_PATTERNS_PER_BLOCK)
                packed_votes = block.flatten().to_numpy()
                vote_matrix = np.zeros((len(block), n_sets), np.float32)
                vote_matrix[
                    np.repeat(np.arange(len(block)), block.value_lengths()),
                    packed_votes >> 1,
                ] = (
                    2 * (packed_votes & 1) - 1
                )
                overlap += (np.abs(vote_matrix).T @ np.abs(vote_matrix)).astype(
                    np.int64
                )
                net_agreement += (vote_matrix.T @ vote_matrix).astype(np.int64)
        a, b = np.triu_indices(n_sets, 1)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n_both": overlap[a, b],
                "n_differ": (overlap - net_agreement)[a, b] // 2,
            }
        )

    pairs_df = (
        vote_vectors_df.select("marks")
        .mapInArrow(
            compute_pair_counts, "a bigint, b bigint, n_both bigint, n_differ bigint"
        )
        .groupBy("a", "b")
        .agg(F.sum("n_both").alias("n_both"), F.sum("n_differ").alias("n_differ"))
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            sets_df.selectExpr(
                f"set_no AS {side}", f"set_name AS set_{side}", f"n AS n_{side}"
            ),
            side,
        )
    return pairs_df.selectExpr(
        "set_a",
        "set_b",
        "n_both",
        "n_a - n_both AS n_only_a",
        "n_b - n_both AS n_only_b",
        "n_differ",
        "1 - try_divide(n_differ, n_both) AS agreement",
    )
