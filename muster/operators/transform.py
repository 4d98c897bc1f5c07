"""Feature preprocessing: impute and standardise numeric features, impute and ordinal-encode categorical ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    struct,
    var_pop,
)
from pyspark.sql.types import NumericType

from muster.functions.values import explode_records
from muster.operators.lookups import DimensionTable
from muster.operators.ordering import with_running_totals
from muster.operators.quantiles import exact_medians
from muster.session import run_concurrently
from muster.workspace import create_small_dataframe, write_table

# The code assigned to categories that were not seen during fitting.
UNSEEN_CODE = -1

# Features with at most this many categories are encoded with an array literal; larger ones require a join.
MAX_INLINE_CATEGORIES = 128

_SCALING_SCHEMA = (
    "feature string, n_missing bigint, fill_value double, centre double, spread double"
)


@dataclass(frozen=True)
class ScalingParams:
    """Parameters for transforming one numeric feature as ``(coalesce(x, fill_value) - centre) / spread``."""

    n_missing: int
    fill_value: float
    centre: float
    spread: float

    @classmethod
    def after_filling(cls, stats: Row, fill_value: float) -> ScalingParams:
        """Derive the imputed column's mean and population standard deviation from its non-null statistics."""
        if stats.least == stats.greatest:
            return cls(stats.n_missing, fill_value, fill_value, 1.0)
        null_fraction = stats.n_missing / (stats.n_given + stats.n_missing)
        delta = fill_value - stats.mean
        variance = (1 - null_fraction) * (
            stats.variance + null_fraction * delta * delta
        )
        return cls(
            stats.n_missing,
            fill_value,
            stats.mean + null_fraction * delta,
            variance**0.5 or 1.0,
        )


def fit_scalings(df: DataFrame, features: Sequence[str]) -> dict[str, ScalingParams]:
    """Fit imputation and scaling parameters for each feature.

    The fill value is the exact median (0 if all null). Mean and population standard deviation include imputed values.
    """
    if not features:
        return {}
    columns = {name: col(name).cast("double") for name in features}
    stats_df = df.agg(
        *[
            struct(
                count(column).alias("n_given"),
                count_if(column.isNull()).alias("n_missing"),
                avg(column).alias("mean"),
                var_pop(column).alias("variance"),
                F.min(column).alias("least"),
                F.max(column).alias("greatest"),
            ).alias(name)
            for name, column in columns.items()
        ]
    )
    unpivoted_df = df.select(
        posexplode(array(*columns.values())).alias("feature_no", "value")
    )
    stats, medians = run_concurrently(
        df.sparkSession,
        stats_df.first,
        lambda: dict(exact_medians(unpivoted_df, ["feature_no"], "value").collect()),
    )
    return {
        name: ScalingParams.after_filling(stats[name], medians.get(i, 0.0))
        for i, name in enumerate(features)
    }


def build_scaling_table(
    spark: SparkSession, scalings: Mapping[str, ScalingParams]
) -> DataFrame:
    rows = [
        (name, s.n_missing, s.fill_value, s.centre, s.spread)
        for name, s in scalings.items()
    ]
    return create_small_dataframe(spark, rows, _SCALING_SCHEMA)


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each non-null ``category`` of each ``feature`` as ``n``; ``number`` is its value, if numeric."""

    def build_record(name: str) -> dict:
        numeric_value = (
            col(name)
            if isinstance(df.schema[name].dataType, NumericType)
            else lit(None)
        )
        return {
            "feature": name,
            "number": numeric_value.cast("double"),
            "category": col(name).cast("string"),
        }

    # Pre-aggregate before unpivoting, since there are far fewer distinct combinations than rows.
    combinations_df = df.groupBy(*features).agg(count("*").alias("_n"))
    categories_df = combinations_df.select(
        "_n", explode_records(map(build_record, features))
    ).filter(col("category").isNotNull())
    return categories_df.groupBy("feature", "number", "category").agg(
        F.sum("_n").alias("n")
    )


def fit_category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each category an ordinal ``code`` in ascending order: numbers by value, strings by code point.

    ``is_fill`` marks the category used to impute nulls: the most frequent one, with ties going to the smallest.
    """
    if not features:
        schema = "feature string, category string, code int, n bigint, is_fill boolean"
        return create_small_dataframe(df.sparkSession, [], schema)
    ranked_df = with_running_totals(
        count_categories(df, features),
        ["feature"],
        ["number", "category"],
        {"rank": lit(1)},
    )
    modes_df = ranked_df.groupBy("feature").agg(
        min_by("category", struct(-col("n"), "number", "category")).alias("fill")
    )
    return ranked_df.join(broadcast(modes_df), "feature").select(
        "feature",
        "category",
        (col("rank") - 1).cast("int").alias("code"),
        "n",
        (col("category") == col("fill")).alias("is_fill"),
    )


@dataclass(frozen=True)
class FeatureTransformer:
    """Scaling parameters and category codes that are fitted on one DataFrame and can be applied to any other."""

    scalings: Mapping[str, ScalingParams]
    categorical: Sequence[str]
    codes: DimensionTable

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureTransformer:
        scalings, codes = run_concurrently(
            df.sparkSession,
            lambda: fit_scalings(df, numeric),
            lambda: DimensionTable.of(fit_category_codes(df, categorical)),
        )
        return cls(scalings, tuple(categorical), codes)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in order, numeric first."""
        return (*self.scalings, *self.categorical)

    def apply(self, df: DataFrame, *, row_id: str) -> DataFrame:
        """Replace each feature column with its transformed value, leaving other columns unchanged."""
        transformed_cols = {
            name: (coalesce(col(name).cast("double"), lit(s.fill_value)) - s.centre)
            / s.spread
            for name, s in self.scalings.items()
        }
        result_df = df
        for name in self.categorical:
            known_categories = self._first_categories[name]
            fill_value = next(
                (row.category for row in known_categories if row.is_fill), None
            )
            category = coalesce(col(name).cast("string"), lit(fill_value))
            if len(known_categories) <= MAX_INLINE_CATEGORIES:
                category_array = lit([row.category for row in known_categories]).cast(
                    "array<string>"
                )
                transformed_cols[name] = (
                    array_position(category_array, category) - 1
                ).cast("int")
            else:
                transformed_cols[name] = col(f"_{name}_code")
                lookup_cols = (
                    col("category").alias(name),
                    col("code").alias(f"_{name}_code"),
                )
                code_lookup = self.codes.part(col("feature") == name, *lookup_cols)
                result_df = code_lookup.attach(
                    result_df.withColumn(name, category), [name], row_id=row_id
                )
            transformed_cols[name] = coalesce(transformed_cols[name], lit(UNSEEN_CODE))
        return result_df.withColumns(transformed_cols).select(*df.columns)

    @cached_property
    def _first_categories(self) -> dict[str, list[Row]]:
        """Each feature's fill category and enough others to tell whether they can be inlined, sorted by code."""
        rows = self.codes.table.filter(
            f"is_fill OR code <= {MAX_INLINE_CATEGORIES}"
        ).collect()
        sorted_rows = sorted(rows, key=lambda row: row.code)
        return {
            name: [row for row in sorted_rows if row.feature == name]
            for name in self.categorical
        }

    def save(self, path: str) -> None:
        spark = self.codes.table.sparkSession
        feature_names_df = create_small_dataframe(
            spark, [(self.features,)], "features array<string>"
        )
        run_concurrently(
            spark,
            lambda: write_table(feature_names_df, f"{path}/features"),
            lambda: write_table(
                build_scaling_table(spark, self.scalings), f"{path}/scalings"
            ),
            lambda: write_table(self.codes.table, f"{path}/codes"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTransformer:
        feature_names, saved_scalings, codes = run_concurrently(
            spark,
            lambda: spark.read.parquet(f"{path}/features").first().features,
            lambda: {
                name: ScalingParams(*params)
                for name, *params in spark.read.parquet(f"{path}/scalings").collect()
            },
            lambda: DimensionTable.of(spark.read.parquet(f"{path}/codes")),
        )
        scalings = {
            name: saved_scalings[name]
            for name in feature_names
            if name in saved_scalings
        }
        return cls(
            scalings,
            tuple(name for name in feature_names if name not in saved_scalings),
            codes,
        )
