"""String column expressions. Case and Unicode normalization form are preserved unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    substr,
    substring,
    upper,
)

# The code points with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace. Spark's built-in ``trim`` only removes the space character."""
    return btrim(text, lit(WHITESPACE_CHARS))


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalizes every word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def first_character(text: Column) -> Column:
    """Return the first character, or null if the string is null or empty."""
    return nullif(substring(text, 1, 1), lit(""))


def composite_key(first: Column, second: Column) -> Column:
    """Concatenate two values with an underscore. The key is null if either value is null."""
    return concat(first.cast("string"), lit("_"), second.cast("string"))
