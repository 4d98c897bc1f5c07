"""Skew-aware left joins against lookup tables with one row per join key.

Adaptive query execution cannot split a skewed join when the other side is an aggregate, as group
statistics always are. These joins therefore handle hot keys explicitly, outside the shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from muster.workspace import materialize

# The row limit applies to every broadcast in this module. A full table is broadcast only if it is within both limits.
BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 16 << 20

# Keys with at most this many rows are never treated as hot.
HARMLESS_GROUP_ROWS = 100

# Hot keys are preselected in at most this many partitions, so the final top-N merge stays bounded.
_MAX_HOT_KEY_TIERS = 128

_HINT_SAMPLE_ROWS = 5_000


def _shorten_key(frame: DataFrame, key: str) -> Column:
    """Return the key with long strings replaced by their SHA-256 digest, to bound the broadcast size in bytes.

    Unhashed strings are shorter than a digest, so they cannot collide with one.
    """
    if dict(frame.dtypes)[key] != "string":
        return col(key)
    return when(octet_length(key) < 64, col(key)).otherwise(sha2(key, 256))


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    row_id: str,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df`` onto ``rows``, with nulls for unmatched keys.

    The ``weight`` column of ``lookup_df`` holds the row count for each key. The hottest keys are resolved by a bounded
    broadcast join. Their rows are then salted for the shuffle join by using ``row_id`` in place of the last
    key column, which distributes them evenly; any matches they get in that join are ignored.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    non_null_df = lookup_df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    hot_df = (
        non_null_df.filter(col(weight) > HARMLESS_GROUP_ROWS)
        .withColumns({key: _shorten_key(lookup_df, key) for key in keys})
        .repartition(
            min(
                _MAX_HOT_KEY_TIERS,
                lookup_df.sparkSession.sparkContext.defaultParallelism,
            ),
            *keys,
        )
        .orderBy(desc(weight), *keys)
        .limit(BROADCAST_ROWS)
        .toDF(*[f"_hot_{name}" for name in lookup_df.columns])
    )
    cold_df = non_null_df.toDF(*[f"_cold_{name}" for name in lookup_df.columns])

    *leading_keys, last_key = keys
    is_resolved = expr(f"`_hot_{weight}` IS NOT NULL OR `{last_key}` IS NULL")
    salt = col(row_id).try_cast(rows.schema[last_key].dataType)
    left_keys = [
        *map(col, leading_keys),
        when(is_resolved, salt).otherwise(col(last_key)),
    ]
    right_keys = [col(f"_cold_{key}") for key in keys]
    # Put a hash first in the join condition so the join sorts by a number instead of strings with common prefixes.
    typed_left_keys = [
        left_key.try_cast(lookup_df.schema[key].dataType)
        for left_key, key in zip(left_keys, keys)
    ]
    cold_condition = [
        xxhash64(*typed_left_keys) == xxhash64(*right_keys),
        *map(eq, left_keys, right_keys),
    ]
    values = [
        when(is_resolved, col(f"_hot_{name}"))
        .otherwise(col(f"_cold_{name}"))
        .alias(name)
        for name in value_cols
    ]
    hot_condition = [_shorten_key(rows, key) == col(f"_hot_{key}") for key in keys]
    return (
        rows.join(broadcast(hot_df), hot_condition, "left")
        .join(cold_df, cold_condition, "left")
        .select(*rows.columns, *values)
    )


def detect_low_cardinality_keys(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the ``keys`` that appear to have low cardinality, based on the first rows. Use only as a join hint."""
    sample = rows.select(*(xxhash64(key).alias(key) for key in keys)).take(
        _HINT_SAMPLE_ROWS
    )
    return [
        key
        for key, hashes in zip(keys, zip(*sample))
        if len(set(hashes)) * HARMLESS_GROUP_ROWS < len(sample)
    ]


def join_group_aggregates(
    rows: DataFrame,
    source: DataFrame,
    key: str,
    *aggregates: Column,
    size: str,
    row_id: str,
    is_coarse: bool = False,
) -> DataFrame:
    """Join the group ``size`` and any additional ``aggregates`` onto ``rows`` by ``key``.

    ``source`` contains the same rows but is cheaper to read. Keys that occur once, usually the vast majority, are
    excluded from the join: their size is 1 and their aggregates are null. Set ``is_coarse`` for a low-cardinality key
    to compute the groups eagerly and broadcast them if they are small enough.
    """
    group_stats = (
        source.groupBy(key)
        .agg(count("*").alias(size), *aggregates)
        .filter(col(size) > 1)
    )
    if is_coarse:
        dimension = DimensionTable.of(group_stats)
        if dimension.is_small:
            return dimension.attach(rows, [key], row_id=row_id).fillna(1, [size])
        group_stats = dimension.table
    return skew_aware_join(rows, group_stats, [key], weight=size, row_id=row_id).fillna(
        1, [size]
    )


def frequency_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Like ``skew_aware_join``, for a lookup table that has no key frequencies and may be missing the hot keys.

    Key frequencies are computed from ``demand``, a cheaper DataFrame with the same keys, or from ``rows`` by default.
    """
    key_counts = (
        (rows if demand is None else demand)
        .groupBy(*keys)
        .agg(count("*").alias("_demand"))
    )
    weighted_lookup = key_counts.join(lookup_df, list(keys), "left")
    return skew_aware_join(
        rows, weighted_lookup, keys, weight="_demand", row_id=row_id
    ).drop("_demand")


@dataclass(frozen=True)
class DimensionTable:
    """A computed lookup table that is usually small, such as medians by title, but has no guaranteed size limit."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> DimensionTable:
        """Materialize ``df`` and check whether it is small enough to broadcast."""
        head = df.limit(BROADCAST_ROWS + 1).toArrow()
        if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES:
            return cls(df.sparkSession.createDataFrame(head, df.schema), True)
        return cls(materialize(df), False)

    def part(self, condition: Column, *columns: Column | str) -> DimensionTable:
        """Filter and project the table. A subset of a large table may be broadcastable, so its size is rechecked."""
        subset_df = self.table.filter(condition).select(*columns)
        return (
            DimensionTable(subset_df, True)
            if self.is_small
            else DimensionTable.of(subset_df)
        )

    def attach(self, rows: DataFrame, keys: Sequence[str], *, row_id: str) -> DataFrame:
        """Left join the table's non-key columns onto ``rows``, with nulls for unmatched keys."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(keys), "left")
        return frequency_aware_join(materialize(rows), self.table, keys, row_id=row_id)
