"""Parquet tables clustered by key hash, so that point lookups read only a few row groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from muster.workspace import safe_overwrite_writer

BUCKET_COLUMN = "key_bucket"
BUCKETS = 1 << 16
ROW_GROUP_ROWS = 1 << 16


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(BUCKETS)).cast("int")


def write_clustered(rows: DataFrame, keys: Sequence[str], path: str) -> None:
    """Overwrite ``path`` with ``rows`` plus a ``key_bucket`` column, storing each bucket contiguously in one file."""
    clustered_df = (
        rows.withColumn(BUCKET_COLUMN, _hash_bucket(keys))
        .repartition(BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )
    safe_overwrite_writer(clustered_df, path).option(
        "parquet.block.row.count.limit", ROW_GROUP_ROWS
    ).parquet(path)


def build_pushdown_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a pushdown predicate for a clustered table that matches at least every row whose key is in ``keys_df``."""
    buckets = keys_df.select(_hash_bucket(keys)).distinct().toArrow()[0].to_pylist()
    if len(buckets) > BUCKETS // 16:
        # With this many buckets, the filter would prune almost no row groups.
        return lit(True)
    return expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})")
