"""Stratified folds that depend only on the rows and the seed, never on row order or partitioning."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, when

from muster.functions.values import recode
from muster.operators.ordering import index_by_order, index_randomly
from muster.settings import FOLDS

FOLD_SLOT = "seat"


def fold_column_name(seed: int) -> str:
    return f"fold_{seed}"


def is_fold_column(name: str) -> bool:
    return re.fullmatch(r"fold_-?\d+", name) is not None


def with_fold_slots(
    df: DataFrame, *, label: str, row_id: str, folds: int = FOLDS
) -> DataFrame:
    """Add the ``FOLD_SLOT`` column from which ``with_folds`` derives folds for any seed. Unlabelled rows get null.

    The rows of each class are randomly ordered and split into blocks of consecutive slots, with one row per fold.
    Remainder rows from both classes are assigned round-robin to the slots of block 0, which balances overall fold sizes.
    """
    return with_fold_slot_columns(df, {FOLD_SLOT: folds}, label=label, row_id=row_id)


def with_fold_slot_columns(
    df: DataFrame, fold_counts: Mapping[str, int], *, label: str, row_id: str
) -> DataFrame:
    """Like ``with_fold_slots``, but add a named slot column per fold count. All columns share one random order."""
    if min(fold_counts.values()) < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    indexed = index_randomly(df, row_id, within=label)
    position = col("position")
    class_sizes = indexed.sizes

    def compute_slot(folds: int) -> Column:
        full_block_rows = {
            value: class_sizes[value] - class_sizes[value] % folds for value in (0, 1)
        }
        block_slot = folds + col(label).cast("bigint") * full_block_rows[0] + position
        remainder_slot = (col(label) * (class_sizes[0] % folds) + position) % folds
        return when(
            position < recode(col(label), full_block_rows), block_slot
        ).otherwise(remainder_slot)

    return indexed.frame.select(
        *df.columns,
        *(compute_slot(folds).alias(name) for name, folds in fold_counts.items()),
    )


def slot_to_fold(slot_col: str, seed: int, folds: int) -> Column:
    """Return the fold for ``slot_col``, which is the rank of the slot's seeded hash within its block."""
    block_slots = [
        f"{slot_col} - {slot_col} % {folds} + {offset}" for offset in range(folds)
    ]
    rank_expr = " + ".join(
        f"int(xxhash64({seed}, {other}) < xxhash64({seed}, {slot_col}))"
        for other in block_slots
    )
    return expr(f"if({slot_col} IS NULL, NULL, {rank_expr})")


def with_folds(
    slotted_df: DataFrame, seeds: Sequence[int], folds: int = FOLDS
) -> DataFrame:
    """Add ``fold_<seed>`` for each seed."""
    return slotted_df.withColumns(
        {fold_column_name(seed): slot_to_fold(FOLD_SLOT, seed, folds) for seed in seeds}
    )


def with_shuffled_folds(
    df: DataFrame, seeds: Sequence[int], *, label: str, row_id: str, folds: int = FOLDS
) -> DataFrame:
    """Add ``fold_<seed>`` for each seed; fold sizes differ by at most one, per class and overall.

    Requires a single shuffle regardless of the number of seeds.
    """
    return with_folds(
        with_fold_slots(df, label=label, row_id=row_id, folds=folds), seeds, folds
    ).drop(FOLD_SLOT)


def with_ordered_folds(df: DataFrame, *, label: str, row_id: str) -> DataFrame:
    """Add a non-random ``fold`` column by splitting each class, in id order, into contiguous ranges of equal size."""
    indexed = index_by_order(df, [row_id], within=label)
    class_size = recode(
        col(label), {value: indexed.sizes[value] for value in (0, 1)}
    ).cast("bigint")
    fold = call_function("div", FOLDS * col("position"), class_size)
    return indexed.frame.select(*df.columns, fold.cast("int").alias("fold"))
