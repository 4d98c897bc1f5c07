"""Shared study components: stacking ensemble variants, their common feature matrix and their results."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import reduce
from itertools import product
from operator import or_
from statistics import fmean, pstdev
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_if, struct, xxhash64

from muster.features.derive import ID_COLUMN
from muster.features.matrix import build_examples
from muster.features.sets import FeatureSet
from muster.functions.values import predicted_class
from muster.learning.catalog import CATALOG, STACK_MODELS, Catalog, with_max_rows
from muster.learning.examples import Examples
from muster.learning.scoring import ValidationResult
from muster.learning.stacking import StackSpec, StackRunner
from muster.operators.folds import fold_column_name
from muster.settings import COMPARISON_DECIMALS, FOLDS, FULL_SEEDS, QUICK_SEEDS
from muster.sources.csv_files import publish_empty_result, publish_prediction_sets
from muster.sources.tables import read_passengers, filter_test_rows
from muster.workspace import Output, create_small_dataframe


@dataclass(frozen=True)
class StudyConfig:
    """Model settings, seed lists and number of folds for a study.

    ``max_rows`` caps the training rows for each tree model fit. A study runs hundreds to thousands of these fits,
    each on its own sample, and their cost is proportional to the cap; increase it with cluster size.
    Other models train on all rows, and accuracy is always measured on all rows.

    If ``stores_train_scores`` is false, train rows are still scored and evaluated, but only test scores are stored.
    """

    catalog: Catalog = field(default_factory=lambda: CATALOG)
    quick_seeds: tuple[int, ...] = QUICK_SEEDS
    full_seeds: tuple[int, ...] = FULL_SEEDS
    folds: int = FOLDS
    max_rows: int = 2_000
    stores_train_scores: bool = True

    def without_train_scores(self) -> StudyConfig:
        return replace(self, stores_train_scores=False)

    def scaled(self, factor: Fraction) -> StudyConfig:
        """Scale ``max_rows`` to keep the same sampling fraction on ``factor`` times as many training rows."""
        return replace(self, max_rows=math.ceil(self.max_rows * factor))

    def with_folds(self, n_folds: int) -> StudyConfig:
        """Return a copy with ``n_folds`` folds and ``max_rows`` scaled to the new training split size."""
        factor = Fraction(n_folds - 1, n_folds) / Fraction(self.folds - 1, self.folds)
        return replace(self.scaled(factor), folds=n_folds)


DEFAULT_STUDY_CONFIG = StudyConfig()


@dataclass(frozen=True)
class Variant:
    """A stacking configuration: its features and the catalog names of its base models and meta-learner.

    If ``nested``, target encodings are recomputed for each seed and fold, excluding that fold's labels.
    """

    features: FeatureSet
    models: tuple[str, ...] = STACK_MODELS
    combiner: str = "meta_c005"
    nested: bool = False

    def with_model(self, name: str) -> Variant:
        return replace(self, models=(*self.models, name))

    @property
    def inputs(self) -> tuple[str, ...]:
        """Input names for the base models, in the format expected by ``build_fold_fits``."""
        if not self.nested:
            return self.features.inputs
        return (
            *self.features.features,
            *(encoding.nested_name for encoding in self.features.encodings),
        )

    def needed(self, seeds: Sequence[int], n_folds: int) -> FeatureSet:
        """Return the features and encodings that this variant requires in the feature matrix."""
        combinations = (
            product(self.features.encodings, seeds, range(n_folds))
            if self.nested
            else ()
        )
        return self.features.plus(
            *(
                replace(e, split=fold_column_name(seed), hidden_fold=fold)
                for e, seed, fold in combinations
            )
        )


@dataclass(frozen=True)
class VariantResult:
    """A variant's accuracy per seed, measured on ``n_scored`` passengers."""

    variant: Variant
    accuracies: Mapping[int, float]
    n_scored: int

    @property
    def cv_mean(self) -> float:
        return round(fmean(self.accuracies.values()), COMPARISON_DECIMALS)

    @property
    def cv_std(self) -> float:
        return pstdev(self.accuracies.values())

    def gain_over(self, baseline: VariantResult) -> float:
        return round(self.cv_mean - baseline.cv_mean, COMPARISON_DECIMALS)

    def figures(self) -> dict[str, Any]:
        return {
            "n_features": len(self.variant.features.inputs),
            "n_models": len(self.variant.models),
            "n_scored": self.n_scored,
            "cv_mean": self.cv_mean,
            "cv_std": self.cv_std,
        }


class Study:
    """Evaluates variants on a shared feature matrix. A rerun with more seeds trains only the new seeds."""

    def __init__(self, examples: Examples, config: StudyConfig):
        self.examples = examples
        self.protocol = config
        self.spark = examples.frame.sparkSession
        stored_rows_filter = (
            "true" if config.stores_train_scores else "dataset = 'test'"
        )
        self._runs = StackRunner(
            examples,
            counted="dataset = 'train'",
            folds=config.folds,
            kept=stored_rows_filter,
        )

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        variants: Iterable[Variant],
        config: StudyConfig,
    ) -> Study:
        """Create a study whose feature matrix has all inputs for ``variants`` and fold assignments for every seed."""
        return cls.of_passengers(read_passengers(spark, data_dir), variants, config)

    @classmethod
    def of_passengers(
        cls, passengers: DataFrame, variants: Iterable[Variant], config: StudyConfig
    ) -> Study:
        """Like ``prepare``, but from an existing union of train and test rows."""
        seeds = list(dict.fromkeys([*config.quick_seeds, *config.full_seeds]))
        features = reduce(
            or_, (variant.needed(seeds, config.folds) for variant in variants)
        )
        return cls(build_examples(passengers, features, seeds, config.folds), config)

    def stack(self, variant: Variant) -> StackSpec:
        catalog = with_max_rows(self.protocol.catalog, self.protocol.max_rows)
        base_learners = tuple(catalog[name] for name in variant.models)
        return StackSpec(variant.inputs, base_learners, catalog[variant.combiner])

    def train(self, *plans: tuple[Iterable[Variant], Sequence[int]]) -> None:
        """Train each ``(variants, seeds)`` plan. Plans in the same call share passes over the data."""
        self._runs.run(
            run
            for variants, seeds in plans
            for run in product(map(self.stack, variants), seeds)
        )

    def run(
        self, variants: Mapping[Any, Variant], seeds: Sequence[int]
    ) -> dict[Any, VariantResult]:
        """Return each variant's result for ``seeds``, training any missing runs first."""
        self.train((variants.values(), seeds))
        results = {}
        for name, variant in variants.items():
            validations = {seed: self.validation(variant, seed) for seed in seeds}
            accuracies = {
                seed: validation.mean for seed, validation in validations.items()
            }
            results[name] = VariantResult(
                variant, accuracies, sum(validations[seeds[0]].sizes)
            )
        return results

    def validation(self, variant: Variant, seed: int) -> ValidationResult:
        """Return the meta-learner's per-fold validation result for an already trained run."""
        return self._runs.validation(self.stack(variant), seed)

    def scan(self, variants: Mapping[Any, Variant]) -> dict[Any, VariantResult]:
        return self.run(variants, self.protocol.quick_seeds)

    def confirm(self, variants: Mapping[Any, Variant]) -> dict[Any, VariantResult]:
        return self.run(variants, self.protocol.full_seeds)

    def scores(self, results: Mapping[str, VariantResult]) -> DataFrame:
        """Return each passenger's seed-averaged scores, with one column per named result."""
        return self.mean_scores(
            {name: (r.variant, list(r.accuracies)) for name, r in results.items()}
        )

    def mean_scores(
        self, runs: Mapping[str, tuple[Variant, Sequence[int]]]
    ) -> DataFrame:
        """Return each passenger's mean scores, with one column per named, trained ``(variant, seeds)`` pair."""
        stacks = {
            name: (self.stack(variant), seeds)
            for name, (variant, seeds) in runs.items()
        }
        return self._runs.mean_scores(stacks, ["dataset", ID_COLUMN])

    def positives(self, results: Mapping[str, VariantResult]) -> dict[str, int]:
        """Count the test passengers predicted to survive for each result."""
        return count_positives(self.scores(results), results)

    def publish(self, results: Mapping[str, VariantResult], output: Output) -> None:
        """Write a prediction set for each named result."""
        if results:
            publish_prediction_sets(
                self.scores(results),
                {name: {"proba": col(name)} for name in results},
                output,
            )
        else:
            publish_empty_result(self.spark, output)


def compute_digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()


def compute_variant_signatures(
    spark: SparkSession,
    data_dir: str,
    variants: Mapping[str, Variant],
    config: StudyConfig,
) -> dict:
    """Hash everything that each variant's result depends on: the passenger data, settings and seeds."""
    passengers = read_passengers(spark, data_dir)
    data_fingerprint = tuple(
        passengers.agg(
            count("*"), bit_xor(xxhash64(struct("*").cast("string")))
        ).first()
    )

    def compute_signature(variant: Variant) -> str:
        learners = [
            config.catalog[name] for name in (*variant.models, variant.combiner)
        ]
        return compute_digest(
            (
                data_fingerprint,
                variant,
                learners,
                config.full_seeds,
                config.folds,
                config.max_rows,
            )
        )

    return {name: compute_signature(variant) for name, variant in variants.items()}


def count_positives(scores: DataFrame, columns: Iterable[str]) -> dict[str, int]:
    count_exprs = [
        count_if(predicted_class(col(name)) == 1).alias(name) for name in columns
    ]
    return filter_test_rows(scores).agg(*count_exprs).first().asDict()


def write_results(
    spark: SparkSession,
    output: Output,
    records: Iterable[Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Write and return the ``results`` table with the given ``schema``, filling missing fields with null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return output.table(
        "results",
        create_small_dataframe(
            spark, [tuple(map(record.get, column_names)) for record in records], schema
        ),
    )
