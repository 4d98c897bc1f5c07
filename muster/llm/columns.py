"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    transform,
)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting existing columns with the same names.

    The struct is passed through ``explode`` as an optimization barrier. Otherwise Catalyst would inline its expression
    into every downstream filter on one of the fields and recompute it.
    """
    temp_column = unique_column_name(df, "record")
    exploded_df = df.select("*", explode(array(struct_column)).alias(temp_column))
    return (
        exploded_df.drop(*exploded_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )
