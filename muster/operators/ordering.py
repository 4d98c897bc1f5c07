"""Global row indexes and running totals that avoid processing a whole group in one task.

A window over a few very large groups sorts each of them in a single task. These operators range-partition the rows
instead, index or sum each partition independently, and add offsets for the other partitions from a table with a few
rows per partition. The partitioned data is materialized first, because range boundaries are sampled and would
differ if two branches of a plan each computed their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from muster.workspace import materialize, create_small_dataframe

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class IndexedRows:
    """Rows with a zero-based ``position`` within their group, and the row count of each group."""

    frame: DataFrame
    sizes: Counter

    @property
    def size(self) -> int:
        return self.sizes.total()


def index_by_order(
    frame: DataFrame, order: SortOrder, within: str | None = None
) -> IndexedRows:
    """Assign each row a zero-based position by ``order``, which should have no ties.

    ``within`` may name a low-cardinality integer column, such as a label; each of its values is indexed separately.
    """
    partitioned_df = frame.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    return _assign_positions(partitioned_df, order, within)


def index_randomly(
    frame: DataFrame, row_id: str, salt: str = "", within: str | None = None
) -> IndexedRows:
    """Like ``index_by_order``, but ordered by a hash of ``salt`` and the row ID.

    Hashes are uniformly distributed, so range boundaries do not need to be sampled.
    """
    bucket_bits = (
        8 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    row_hash = xxhash64(lit(salt), row_id)
    partitioned_df = frame.withColumn(
        "_slice", shiftright(row_hash, 64 - bucket_bits).cast("int")
    ).repartition("_slice")
    return _assign_positions(partitioned_df, [row_hash, row_id], within)


def _assign_positions(
    partitioned_df: DataFrame, order: SortOrder, within: str | None
) -> IndexedRows:
    group = col(within) if within else lit(None).cast("int")
    # Pack the group and partition ID into a single bigint, which makes a cheap sort key and join key.
    part_key = shiftleft(coalesce(group.cast("bigint"), lit(-1)), 32) + col("_slice")
    sorted_df = materialize(
        partitioned_df.withColumn("_part", part_key)
        .drop("_slice")
        .sortWithinPartitions("_part", *order)
        .withColumn("_row", monotonically_increasing_id())
    )
    group_sizes, offsets = Counter(), []
    part_stats_df = sorted_df.groupBy("_part", group).agg(count("*"), F.min("_row"))
    for part_id, group_value, row_count, first_row_id in sorted(
        part_stats_df.collect()
    ):
        offsets.append((part_id, group_sizes[group_value] - first_row_id))
        group_sizes[group_value] += row_count
    offsets_df = create_small_dataframe(
        partitioned_df.sparkSession, offsets, "_part bigint, _shift bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_part")
    return IndexedRows(
        joined_df.withColumn("position", expr("_row + _shift")).drop(
            "_part", "_row", "_shift"
        ),
        group_sizes,
    )


def with_running_totals(
    frame: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's inclusive running total within ``groups`` as ``name`` and its group total as ``name_total``.

    ``order`` should have no ties within a group.
    """
    partitioned_df = materialize(
        frame.repartitionByRange(*groups, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("_slice", *groups)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    local_sums |= {
        f"{name}_total": F.sum(measure).over(partition_window)
        for name, measure in measures.items()
    }
    local_sums_df = partitioned_df.withColumns(local_sums)
    if len(partitioned_df.inputFiles()) <= 1:
        return local_sums_df.drop("_slice")

    group_window = Window.partitionBy(*groups)
    offsets = {
        name: F.sum(name).over(group_window.orderBy("_slice")) - col(name)
        for name in measures
    }
    offsets |= {
        f"{name}_total": F.sum(name).over(group_window) - col(name) for name in measures
    }
    part_key = struct("_slice", *groups).alias("_part")
    # Only the first and last group of a partition can span multiple partitions.
    offsets_df = (
        partitioned_df.groupBy("_slice", *groups)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            part_key,
            count("*").over(group_window).alias("_n_slices"),
            struct(*[offset.alias(name) for name, offset in offsets.items()]).alias(
                "_elsewhere"
            ),
        )
        .filter(col("_n_slices") > 1)
    )
    global_sums = [
        (col(name) + zeroifnull(col("_elsewhere")[name])).alias(name)
        for name in local_sums
    ]
    return (
        local_sums_df.select("*", part_key)
        .join(broadcast(offsets_df), "_part", "left")
        .select(*frame.columns, *global_sums)
    )


def with_group_row_number(
    frame: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add a one-based row number within each group as ``place``. Scales to groups of any size."""
    numbered_df = with_running_totals(frame, groups, order, {"place": lit(1)})
    return numbered_df.select(*frame.columns, col("place").cast("int"))


def top_places(
    frame: DataFrame, groups: Sequence[str], order: SortOrder, places: int
) -> DataFrame:
    """Return the top ``places`` rows per group, numbered as ``place``. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return frame.withColumn("place", row_number).filter(col("place") <= places)


def latest(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row by ``order``.

    Partial aggregation drops duplicates before the shuffle.
    """
    other_columns = [name for name in frame.columns if name not in (*keys, *order)]
    latest_df = frame.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*frame.columns)
