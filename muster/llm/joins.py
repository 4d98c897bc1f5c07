"""Skew-resistant joins for data in which a single key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# One bucket per bit of the long used as a salt bitmask.
_NUM_SALT_BUCKETS = 64

# About 50 MB as a hash table of integers.
MAX_BROADCAST_IDS = 1_000_000


def join_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    refine: Callable[[DataFrame], DataFrame] = lambda df: df,
    how: str = "inner",
) -> DataFrame:
    """Join per-``key`` aggregates onto every row, like a window function but without moving a group into one task.

    ``aggregates`` are partially computed before the shuffle. Rows are salted by ``salt_by``, and each group's
    aggregates are replicated only to the salts present in that group, so small groups add no overhead. Both sides of
    the join are plain shuffles, which adaptive query execution can split further. ``refine`` may filter or extend the
    aggregated DataFrame before the join.
    """
    salted_df = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    aggregated_df = refine(
        salted_df.groupBy(key).agg(
            expr("bit_or(shiftleft(1L, salt))").alias("salts"), *aggregates
        )
    )
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)),
        lambda salt: getbit("salts", salt) == 1,
    )
    replicated_df = aggregated_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def filter_by_ids(
    rows: DataFrame, id_column: str, materialized_ids: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose id is in the single-column ``materialized_ids``, or exclude them if ``keep=False``.

    Integer ids are counted first and broadcast if the set is small, which avoids shuffling wide rows. Larger sets use
    a shuffle join.
    """
    ids_df = materialized_ids.toDF(id_column)
    if ids_df.dtypes[0][1] in ("int", "bigint") and ids_df.count() <= MAX_BROADCAST_IDS:
        ids_df = broadcast(ids_df)
    join_condition = col(f"rows.`{id_column}`") == col(f"ids.`{id_column}`")
    return rows.alias("rows").join(
        ids_df.alias("ids"), join_condition, "left_semi" if keep else "left_anti"
    )
