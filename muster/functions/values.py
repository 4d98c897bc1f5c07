"""Expressions that flag, bin, recode and compare values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from muster.settings import COMPARISON_DECIMALS


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs. The first match is used."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, when(condition, value)
    ).otherwise(default)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def recode(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Replace values using ``mapping``. Unmapped values become ``default``; pass the column itself to keep them."""
    return case_when(((value == old, new) for old, new in mapping.items()), default)


def bucketize_with_labels(
    value: Column, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound is at least the value, or ``default`` for larger values and nulls."""
    return case_when(
        ((value <= bound, label) for label, bound in upper_bounds.items()), default
    )


def bucketize_by_edges(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the right-closed interval containing the value, or null if it is out of range."""
    intervals = enumerate(pairwise(edges), start=1)
    return case_when(
        ((value > low) & (value <= high), bucket) for bucket, (low, high) in intervals
    )


def equal_width_bin(value: Column, low: float, high: float, bins: int) -> Column:
    """Return the 0-based bin index of a value between ``low`` and ``high``. The last bin includes ``high``."""
    if low == high:
        return when(value.isNotNull(), 0)
    bin_index = floor(bins * (value - low) / (high - low))
    return when(value.isNotNull(), least(bin_index, lit(bins - 1))).cast("int")


def predicted_class(score: Column, threshold: Column | float = 0.5) -> Column:
    """Return 1 for scores at or above the threshold and 0 for scores below it."""
    return (score >= threshold).cast("int")


def round_for_comparison(value: Column) -> Column:
    """Round away floating-point noise caused by summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(add, terms)


def explode_values(values: Iterable[Any]) -> Column:
    """Explode each row into one row per value in a small list of literals."""
    return explode(lit(list(values)))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each row into one row per record. Record values can be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
