"""Summary statistics, thresholding, blending and pseudo-labelling for scores of unlabelled rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    stddev_pop,
)

from muster.functions.values import case_when, total
from muster.operators.quantiles import exact_quantiles
from muster.settings import COUNT_BASE, TARGET_COUNTS

# Maps each blend name to its weights by score column.
Blends = Mapping[str, Mapping[str, float]]

QUANTILE_PCTS = (10, 25, 40, 50, 60, 75, 90)

# Candidate thresholds for matching the target counts.
TARGET_THRESHOLD_PCTS = range(30, 56)


def describe_scores(df: DataFrame, groups: Sequence[str], score_col: str) -> DataFrame:
    """Compute per-group range, mean, population standard deviation, exact quantiles and high-confidence counts."""
    score = col(score_col)
    summary_stats = {
        "n_passengers": count(score),
        "score_min": F.min(score),
        "score_max": F.max(score),
        "score_mean": avg(score),
        "score_std": stddev_pop(score),
    }
    confidence_counts = {
        f"n_above_{pct}": count_if(score > pct / 100) for pct in (85, 80)
    }
    confidence_counts |= {
        f"n_below_{pct}": count_if(score < pct / 100) for pct in (15, 20)
    }
    probabilities = {f"q{pct}": pct / 100 for pct in QUANTILE_PCTS}
    stats_df = df.groupBy(*groups).agg(
        *[
            column.alias(name)
            for name, column in (summary_stats | confidence_counts).items()
        ]
    )
    quantiles_df = exact_quantiles(df, groups, score_col, probabilities)
    return stats_df.join(quantiles_df, list(groups)).select(
        *groups, *summary_stats, *probabilities, *confidence_counts
    )


def sweep_thresholds(
    df: DataFrame, groups: Sequence[str], score_col: str, threshold_pcts: Iterable[int]
) -> DataFrame:
    """Count ``n_positive`` and ``n_negative`` per group and ``threshold_pct`` in a single pass.

    Thresholds are integer percentages to avoid floating-point drift in the grid.
    """
    map_entries_sql = ", ".join(
        f"{pct}, count_if(`{score_col}` >= {pct} / 100)" for pct in threshold_pcts
    )
    return (
        df.groupBy(*groups)
        .agg(
            count(score_col).alias("n"),
            expr(f"map({map_entries_sql})").alias("positives"),
        )
        .select(*groups, explode("positives").alias("threshold_pct", "n_positive"), "n")
        .withColumn("n_negative", col("n") - col("n_positive"))
        .drop("n")
    )


def with_target_hits(sweep_df: DataFrame) -> DataFrame:
    """Add ``scaled_count``, the positives per ``COUNT_BASE`` rows rounded half up, and an ``is_hit`` flag.

    A hit is a candidate threshold whose scaled count is in ``TARGET_COUNTS``.
    """
    row_count_sql = "(n_positive + n_negative)"
    scaled_count = expr(
        f"int((2 * {COUNT_BASE} * n_positive + {row_count_sql}) div nullif(2 * {row_count_sql}, 0))"
    )
    in_range = col("threshold_pct").between(
        TARGET_THRESHOLD_PCTS[0], TARGET_THRESHOLD_PCTS[-1]
    )
    is_hit = coalesce(in_range & scaled_count.isin(*TARGET_COUNTS), lit(False))
    return sweep_df.withColumns({"scaled_count": scaled_count, "is_hit": is_hit})


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of score columns, or null if any of them is null."""
    return total(col(name) * weight for name, weight in weights.items())


def build_pair_blends(
    first_col: str, second_col: str, weight_pcts: Iterable[int], prefix: str
) -> Blends:
    """Build blends named ``<prefix>_<pct>``, weighting ``first_col`` by ``pct`` percent and ``second_col`` by the rest."""
    return {
        f"{prefix}_{pct}": {first_col: pct / 100, second_col: (100 - pct) / 100}
        for pct in weight_pcts
    }


def pseudo_label(score: Column, confidence_pct: Column | int) -> Column:
    """Return 1 or 0 if the score meets the confidence threshold for that class, otherwise null."""
    return case_when(
        [(score >= confidence_pct / 100, 1), (score <= (100 - confidence_pct) / 100, 0)]
    )
