"""Feature engineering jobs: cleaning, derived features, fitted transforms, CV folds and feature matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from muster.features import derive, sets
from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.features.matrix import build_feature_matrix
from muster.functions.text import composite_key
from muster.functions.values import explode_records
from muster.operators.folds import FOLD_SLOT, fold_column_name, with_shuffled_folds
from muster.operators.imputation import MedianImputer
from muster.operators.lookups import join_group_aggregates
from muster.operators.quantiles import approx_quantiles
from muster.operators.transform import (
    UNSEEN_CODE,
    count_categories,
    fit_category_codes,
    fit_scalings,
    build_scaling_table,
)
from muster.settings import FULL_SEEDS, SEED
from muster.sources.tables import (
    read_passengers,
    read_table,
    filter_train_rows,
    filter_test_rows,
)
from muster.workspace import Output, materialize

FEATURE_COLUMNS = (
    "pclass",
    "sex",
    "sibsp",
    "parch",
    "ticket",
    "title",
    "surname",
    "age",
    "fare",
    "log_fare",
    "embarked",
    "family_size",
    "is_alone",
    "family_size_group",
    "has_cabin",
    "cabin_deck",
    "age_group",
    "pclass_sex",
    "ticket_freq",
    "fare_per_person",
    "log_fare_per_person",
    "is_child",
    "is_mother",
    "surname_freq",
)


def _read_passengers_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.add_grouping_keys(read_passengers(spark, data_dir))


def name_and_ticket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passenger's surname, raw title, normalised title and ticket prefix."""
    return _read_passengers_with_keys(spark, data_dir).select(
        "dataset", ID_COLUMN, "surname", "raw_title", "title", "ticket_prefix"
    )


def fill_age_and_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with the median by class and title, and fare with the median by class, within each dataset."""
    age_filled = (col("age_source") == "group").alias("age_filled")
    fare_filled = (col("fare_source") == "class").alias("fare_filled")
    imputed = derive.impute_per_dataset(read_passengers(spark, data_dir))
    return imputed.select(
        "dataset", ID_COLUMN, "pclass", "title", "age", age_filled, "fare", fare_filled
    )


def fill_from_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare in both datasets using only training set medians, falling back to coarser groups."""
    passengers = _read_passengers_with_keys(spark, data_dir)
    imputed = MedianImputer.fit(
        filter_train_rows(passengers), derive.FALLBACK_FILL_RULES
    ).apply(passengers, row_id=ID_COLUMN)
    return imputed.select(
        "dataset", ID_COLUMN, "age", "age_source", "fare", "fare_source"
    )


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the age and fare imputation medians in one pass, using sketches with rank error well below 0.001."""
    pclass = col("pclass")
    unpivoted_values = explode_records(
        [
            {
                "variable": "age",
                "group_key": composite_key(pclass, col("title")),
                "value": col("age"),
            },
            {
                "variable": "fare",
                "group_key": pclass.cast("string"),
                "value": col("fare"),
            },
        ]
    )
    return (
        _read_passengers_with_keys(spark, data_dir)
        .select("dataset", unpivoted_values)
        .groupBy("dataset", "variable", "group_key")
        .agg(
            count("value").alias("n_values"),
            count_if(isnull("value")).alias("n_missing"),
            approx_quantiles("value", 0.5).alias("approx_median"),
        )
    )


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each passenger's ticket and surname frequencies, across both datasets and within their own dataset."""
    passengers = _read_passengers_with_keys(spark, data_dir).select(
        "dataset", ID_COLUMN, "ticket", "surname"
    )
    is_train = col("dataset") == "train"
    result = passengers
    for key in ("ticket", "surname"):
        total_col = f"{key}_freq"
        train_col = f"{key}_in_train"
        result = join_group_aggregates(
            result,
            passengers,
            key,
            count_if(is_train).alias(train_col),
            size=total_col,
            row_id=ID_COLUMN,
        )
        dataset_freq = when(is_train, col(train_col)).otherwise(
            col(total_col) - col(train_col)
        )
        result = result.withColumn(
            f"{total_col}_own", coalesce(dataset_freq, total_col)
        )
    return result.select(
        "dataset",
        ID_COLUMN,
        "ticket_freq",
        "surname_freq",
        "ticket_freq_own",
        "surname_freq_own",
    )


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned train and test passengers with all domain features."""
    return derive.derive_features(read_passengers(spark, data_dir)).select(
        "dataset", ID_COLUMN, LABEL_COLUMN, *FEATURE_COLUMNS
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extra experiment features: composite keys, age times class, and log fare with fallback imputation."""
    composite_keys = ("pclass_sex", "sex_surname", "age_sex")
    features = derive.derive_features(read_passengers(spark, data_dir), counted=())
    log_fare = col("filled_log_fare").alias("log_fare")
    return derive.add_interaction_features(features).select(
        "dataset", ID_COLUMN, *composite_keys, "age_pclass", log_fare
    )


def numeric_scaling_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the fill value, mean and standard deviation of each numeric feature."""
    features = derive.derive_features(
        read_passengers(spark, data_dir), counted=["ticket"]
    )
    scaling_params = fit_scalings(
        materialize(filter_train_rows(features).select(*sets.NUMERIC_FEATURES)),
        sets.NUMERIC_FEATURES,
    )
    return Output.of(spark, output_dir, "scaling").table(
        "scalings", build_scaling_table(spark, scaling_params)
    )


def category_code_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write each categorical feature's ordinal codes and fill value. Test-only categories get code -1."""
    derived = derive.derive_features(read_passengers(spark, data_dir), counted=())
    features = materialize(derived.select("dataset", *sets.CATEGORICAL_FEATURES))
    train_codes = fit_category_codes(
        filter_train_rows(features), sets.CATEGORICAL_FEATURES
    ).withColumnRenamed("n", "n_train")
    test_counts = count_categories(
        filter_test_rows(features), sets.CATEGORICAL_FEATURES
    ).withColumnRenamed("n", "n_test")
    code_table = (
        train_codes.join(test_counts, ["feature", "category"], "full")
        .select("feature", "category", "code", "n_train", "n_test", "is_fill")
        .fillna({"code": UNSEEN_CODE, "n_train": 0, "n_test": 0, "is_fill": False})
    )
    return Output.of(spark, output_dir, "codes").table("codes", code_table)


def stratified_folds(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = FULL_SEEDS
) -> DataFrame:
    """Split the training set into five shuffled folds, stratified by label, for each seed."""
    labels = read_table(spark, data_dir, "passengers_train").select(
        ID_COLUMN, LABEL_COLUMN
    )
    with_folds = with_shuffled_folds(
        labels, seeds, label=LABEL_COLUMN, row_id=ID_COLUMN
    )
    splits = explode_records(
        {"random_state": seed, "fold": col(fold_column_name(seed))} for seed in seeds
    )
    return with_folds.select(ID_COLUMN, LABEL_COLUMN, splits).select(
        "random_state", ID_COLUMN, LABEL_COLUMN, "fold"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 17 imputed, scaled and ordinal-encoded features for both datasets, fitted on the training set.

    If ``output_dir`` is set, the fitted transform is saved there for ``ColumnTransform.load``. Call
    ``build_feature_matrix`` directly to get the transform together with the feature names.
    """
    matrix = build_feature_matrix(
        read_passengers(spark, data_dir), sets.UNENCODED_FEATURE_SET
    )
    if output_dir:
        matrix.transform.save(Output(output_dir).path("transform"))
    return matrix.frame


def encoded_feature_matrix(
    spark: SparkSession, data_dir: str, features: sets.FeatureSet | str = "final"
) -> DataFrame:
    """Build the final model input: a feature set, its out-of-fold target encodings and the fold assignments used."""
    feature_set = sets.resolve(features)
    matrix = build_feature_matrix(read_passengers(spark, data_dir), feature_set, [SEED])
    column_renames = {
        encoding.full_name: encoding.name for encoding in feature_set.encodings
    }
    return matrix.frame.drop(FOLD_SLOT).withColumnsRenamed(
        {fold_column_name(SEED): "fold", **column_renames}
    )
