"""Clean passenger records and derive the domain features: title, family, cabin, age, fare and shared tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from muster.functions import passengers as parse
from muster.functions.text import composite_key
from muster.functions.values import flag
from muster.operators.imputation import ImputationRule, MedianImputer
from muster.operators.lookups import join_group_aggregates
from muster.workspace import spread

ID_COLUMN = "passenger_id"
LABEL_COLUMN = "survived"

# Each dataset is imputed from its own rows. A group with no observed values stays null.
PER_DATASET_FILL_RULES = (
    ImputationRule("age", ("dataset", "pclass", "title"), "group"),
    ImputationRule("fare", ("dataset", "pclass"), "class"),
)

# Fitted on labelled rows only, so new passengers cannot affect each other. Coarser groups serve as fallbacks.
FALLBACK_FILL_RULES = (
    ImputationRule("age", ("pclass", "title"), "group"),
    ImputationRule("age", ("pclass",), "class"),
    ImputationRule("age", (), "overall"),
    ImputationRule("fare", ("pclass",), "class"),
    ImputationRule("fare", (), "overall"),
)

_DATASET_MEDIAN_FILL_RULES = (
    ImputationRule("_age", ("dataset",), "dataset"),
    ImputationRule("_fare", ("dataset",), "dataset"),
)

MAX_CHILD_AGE = 15
MAX_NON_MOTHER_AGE = 18


def add_grouping_keys(passengers: DataFrame) -> DataFrame:
    """Add the grouping keys derived from each row's name, ticket, class and sex."""
    name, sex = col("full_name"), col("sex")
    parsed_df = passengers.withColumns(
        {
            "surname": parse.surname(name),
            "raw_title": parse.extract_title(name),
            "ticket_prefix": parse.extract_ticket_prefix(col("ticket")),
            "pclass_sex": composite_key(col("pclass"), sex),
        }
    )
    return parsed_df.withColumns(
        {
            "title": parse.normalize_title(col("raw_title")),
            "sex_surname": composite_key(sex, col("surname")),
        }
    )


def impute_per_dataset(passengers: DataFrame) -> DataFrame:
    """Add the grouping keys, then impute age by class and title and fare by class, using per-dataset medians."""
    keyed_df = add_grouping_keys(spread(passengers, ID_COLUMN))
    return MedianImputer.fit(keyed_df, PER_DATASET_FILL_RULES).apply(
        keyed_df, row_id=ID_COLUMN
    )


def add_row_features(imputed_df: DataFrame) -> DataFrame:
    """Add the row-level features. The input must already have grouping keys and imputed age and fare."""
    age = col("age")
    sex = col("sex")
    cabin = col("cabin")
    family_size = parse.family_size(col("sibsp"), col("parch"))
    age_group = parse.age_group(age)
    is_mother = (
        (sex == "female")
        & (col("parch") > 0)
        & (age > MAX_NON_MOTHER_AGE)
        & (col("title") == "Mrs")
    )
    return imputed_df.withColumns(
        {
            "embarked": parse.fill_missing_port(col("embarked")),
            "log_fare": log1p("fare"),
            "family_size": family_size,
            "is_alone": flag(family_size == 1),
            "family_size_group": parse.family_size_group(family_size),
            "has_cabin": flag(cabin.isNotNull()),
            "cabin_deck": parse.extract_cabin_deck(cabin),
            "age_group": age_group,
            "age_sex": composite_key(age_group, sex),
            "is_child": flag(age <= MAX_CHILD_AGE),
            "is_mother": flag(is_mother),
        }
    )


def derive_features(
    passengers: DataFrame, counted: Sequence[str] = ("ticket", "surname")
) -> DataFrame:
    """Derive all features for the union of the train and test rows.

    Each key in ``counted`` gets a ``<key>_freq`` count over both datasets, since families and bookings span them.
    Each count requires a full shuffle, so callers should omit the keys they do not need.
    """
    keyed_df = add_grouping_keys(passengers)
    imputed_df = impute_per_dataset(passengers)
    for key in counted:
        imputed_df = join_group_aggregates(
            imputed_df, keyed_df, key, size=f"{key}_freq", row_id=ID_COLUMN
        )
    features = add_row_features(imputed_df)
    return add_fare_per_person(features) if "ticket" in counted else features


def add_fare_per_person(features: DataFrame) -> DataFrame:
    """Add ``fare_per_person`` (the fare divided by ``ticket_freq``) and its log transform."""
    fare_per_person = col("fare") / greatest("ticket_freq", lit(1))
    return features.withColumns(
        {
            "fare_per_person": fare_per_person,
            "log_fare_per_person": log1p(fare_per_person),
        }
    )


def add_interaction_features(features: DataFrame) -> DataFrame:
    """Add ``age_pclass`` and ``filled_log_fare``, using the dataset's median for any age or fare that is still null."""
    with_temp_columns_df = features.withColumns(
        {"_age": col("age"), "_fare": col("fare")}
    )
    return (
        MedianImputer.fit(with_temp_columns_df, _DATASET_MEDIAN_FILL_RULES)
        .apply(with_temp_columns_df, row_id=ID_COLUMN)
        .select(
            *features.columns,
            (col("_age") * col("pclass")).alias("age_pclass"),
            log1p("_fare").alias("filled_log_fare"),
        )
    )
