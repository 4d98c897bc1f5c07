"""Column expressions that derive features from a passenger's name, ticket, cabin, family and age."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    substring_index,
    translate,
    upper,
    when,
)

from muster.functions.text import first_character, strip
from muster.functions.values import case_when, bucketize_with_labels

# Variants of the common titles, and the titles too rare to get their own category.
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
RARE_TITLES = (
    "Lady",
    "Countess",
    "the Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
    "Dona",
)

# The exploratory report keeps "the Countess" as a category.
RARE_REPORT_TITLES = tuple(name for name in RARE_TITLES if name != "the Countess")

# Ticket prefixes that get their own category.
MAJOR_TICKET_PREFIXES = ("PC", "CA", "SC", "SOTON", "A", "W", "PP", "LINE", "STON")

# Inclusive upper bounds of the age and family-size groups.
AGE_GROUPS = {"Baby": 5, "Child": 12, "Teen": 17, "Adult": 60}
FAMILY_SIZE_GROUPS = {"Alone": 1, "Small": 4}

DEFAULT_PORT = "S"

_TITLE_PATTERN = r"\A[^,]*+,([^.]*+)\."
_REPORT_TITLE_PATTERN = r"\A[^,]*+,([^,.]*+)"
_TICKET_PREFIX_PATTERN = r"(?U)\A\s*+(\S++)\s++\S"


def surname(full_name: Column) -> Column:
    """Extract the text before the first comma, or the whole name if there is no comma."""
    return strip(substring_index(full_name, ",", 1))


def extract_title(full_name: Column) -> Column:
    """Extract the text between the first comma and the next period, or an empty string if either is missing."""
    return strip(regexp_extract(full_name, _TITLE_PATTERN, 1))


def normalize_title(
    raw_title: Column, rare_titles: Iterable[str] = RARE_TITLES
) -> Column:
    """Map title variants to their canonical form and rare titles to "Rare". Other titles are unchanged."""
    synonym_cases = [
        (raw_title == variant, canonical)
        for variant, canonical in TITLE_SYNONYMS.items()
    ]
    return case_when(
        [(raw_title.isin(*rare_titles), "Rare"), *synonym_cases], raw_title
    )


def extract_report_title(full_name: Column) -> Column:
    """Extract the title for the exploratory report, or null if the name has no comma.

    Unlike in ``extract_title``, a second comma or the end of the string also terminates the title.
    """
    return when(
        full_name.contains(","),
        strip(regexp_extract(full_name, _REPORT_TITLE_PATTERN, 1)),
    )


def extract_ticket_prefix(ticket: Column) -> Column:
    """Return NUM if the ticket has fewer than two tokens, its normalized prefix if that is a major one, else OTHER."""
    raw_prefix = regexp_extract(ticket, _TICKET_PREFIX_PATTERN, 1)
    prefix = upper(translate(raw_prefix, "./", ""))
    return case_when(
        [(raw_prefix == "", "NUM"), (prefix.isin(*MAJOR_TICKET_PREFIXES), prefix)],
        "OTHER",
    )


def extract_cabin_deck(cabin: Column) -> Column:
    return coalesce(first_character(cabin), lit("Unknown"))


def fill_missing_port(embarked: Column) -> Column:
    return coalesce(embarked, lit(DEFAULT_PORT))


def family_size(sibsp: Column, parch: Column) -> Column:
    """Return the number of relatives aboard plus one for the passenger."""
    return sibsp.cast("bigint") + parch + 1


def family_size_group(size: Column) -> Column:
    return bucketize_with_labels(size, FAMILY_SIZE_GROUPS, "Large")


def age_group(age: Column) -> Column:
    """Bucketize the age into groups. A null age maps to Senior."""
    return bucketize_with_labels(age, AGE_GROUPS, "Senior")
