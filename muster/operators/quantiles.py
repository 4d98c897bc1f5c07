"""Exact and approximate quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold every distinct value of a group in the memory of one task. The exact
operators here count each distinct value instead and locate the target ranks with a distributed running total.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from muster.operators.ordering import with_running_totals

# The rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY, as a fraction of the row count.
SKETCH_ACCURACY = 10_000


def rank_distinct_values(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with cumulative counts.

    ``n`` is the value's frequency, ``rank`` the inclusive cumulative count, and ``rank_total`` the group's total count.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts_df, groups, [value_col], {"rank": col("n")})


def quantile_from_ranks(value_col: str, probability: float) -> Column:
    """Aggregate the output of ``rank_distinct_values`` to a quantile.

    The quantile is linearly interpolated at position ``probability * (count - 1)``.
    """
    position = probability * (col("rank_total") - 1)
    lower = F.min(when(col("rank") > floor(position), col(value_col)))
    upper = F.min(when(col("rank") > ceil(position), col(value_col)))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, one column per named probability. All-null groups are omitted."""
    quantiles = [
        quantile_from_ranks(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return rank_distinct_values(df, groups, value_col).groupBy(*groups).agg(*quantiles)


def exact_medians(df: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group. All-null groups are omitted."""
    return exact_quantiles(df, groups, value_col, {"median": 0.5})


def approx_quantiles(
    column: Column | str, probabilities: Column | float | Sequence[float]
) -> Column:
    """Aggregate to approximate quantiles with a mergeable sketch of bounded size."""
    return percentile_approx(column, probabilities, SKETCH_ACCURACY)
