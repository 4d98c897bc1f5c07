"""Stacking: train a meta-learner (the combiner) on the out-of-fold scores of the base models."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from muster.learning.examples import Examples
from muster.learning.fits import FitSpec, build_fold_fits
from muster.learning.learner import Learner
from muster.learning.scoring import (
    ValidationResult,
    score,
    score_and_validate,
    train_outputs,
)
from muster.operators.folds import fold_column_name, is_fold_column
from muster.session import run_concurrently
from muster.settings import FOLDS, SEED
from muster.workspace import briefly_materialized

# Maximum runs per wave. Their base models, about 100 MB in total, are trained and shipped to the tasks together.
RUNS_PER_WAVE = 40


def build_fold_fits_with_refit(
    learner: Learner,
    inputs: Sequence[Hashable],
    seed: int = SEED,
    split: str | None = None,
    folds: int = FOLDS,
) -> list[FitSpec]:
    """Return the per-fold fits, which score the labelled rows, followed by a full refit, which scores the rest."""
    return [
        *build_fold_fits(learner, inputs, seed, split, folds),
        FitSpec(learner, tuple(inputs), seed),
    ]


@dataclass(frozen=True)
class StackSpec:
    """Specification of a stacked ensemble: its inputs, base learners and combiner."""

    inputs: tuple[str, ...]
    base: tuple[Learner, ...]
    combiner: Learner


class StackRunner:
    """Runs stacked ensembles with multiple seeds on one table, caching results so that no run is trained twice.

    A seed controls both model randomness and fold assignment, so the table needs a ``fold_<seed>`` column per seed.
    Labelled rows are scored out of fold by both the base models and the combiner. Unlabelled rows are scored by
    applying the combiner to each base model's mean prediction across its fold fits. ``counted`` filters the rows
    used to compute accuracy, and ``kept`` filters the rows returned by ``mean_scores``.
    """

    def __init__(
        self,
        examples: Examples,
        counted: Column | str = "true",
        folds: int = FOLDS,
        kept: Column | str = "true",
    ):
        self.examples = examples
        self._folds = folds
        self._counted = counted
        self._kept = kept
        self._scores: dict[tuple[StackSpec, int], Examples] = {}
        self._validations: dict[tuple[StackSpec, int], ValidationResult] = {}

    def run(self, requested_runs: Iterable[tuple[StackSpec, int]]) -> None:
        """Train the (stack, seed) pairs that are not cached yet, in batches (waves) that share passes over the data.

        Wave size is limited by model size, so the number of passes does not depend on the size of the table.
        """
        pending_runs = [
            run for run in dict.fromkeys(requested_runs) if run not in self._scores
        ]
        # Within a wave, runs with the same seed share samples and bins, and also base models if their inputs match.
        pending_runs.sort(key=lambda run: (run[1], run[0].inputs))
        if pending_runs:
            for wave in batched(
                pending_runs,
                math.ceil(
                    len(pending_runs) / math.ceil(len(pending_runs) / RUNS_PER_WAVE)
                ),
            ):
                self._run_wave(wave)

    def _run_wave(self, runs: Sequence[tuple[StackSpec, int]]) -> None:
        bases_by_run = {
            (stack, seed): [(learner, stack.inputs, seed) for learner in stack.base]
            for stack, seed in runs
        }
        base_indices = {
            base: idx
            for idx, base in enumerate(dict.fromkeys(chain(*bases_by_run.values())))
        }
        combiner_fits = {
            (stack, seed): build_fold_fits_with_refit(
                stack.combiner,
                [base_indices[base] for base in bases],
                seed,
                folds=self._folds,
            )
            for (stack, seed), bases in bases_by_run.items()
        }
        base_fits = {
            idx: build_fold_fits(*base, folds=self._folds)
            for base, idx in base_indices.items()
        }
        unused_fold_cols = set(filter(is_fold_column, self.examples.carried)) - {
            fold_column_name(seed) for _, seed in runs
        }
        examples = self.examples.with_frame(self.examples.frame.drop(*unused_fold_cols))
        base_scores = score(
            examples, train_outputs(examples, base_fits), regroup=True, packed=True
        )
        with briefly_materialized(base_scores.frame) as base_scores_df:
            models = train_outputs(
                base_scores.with_frame(base_scores_df), combiner_fits
            )
            validation_examples, output_examples = (
                base_scores.with_frame(base_scores_df.filter(condition))
                for condition in (self._counted, self._kept)
            )
            validations, scores = run_concurrently(
                base_scores_df.sparkSession,
                lambda: score_and_validate(
                    validation_examples,
                    models,
                    {run: fold_column_name(run[1]) for run in runs},
                ),
                lambda: score(output_examples, models).stored(),
            )
        self._validations |= validations
        self._scores |= dict.fromkeys(runs, scores)

    def validation(self, stack: StackSpec, seed: int) -> ValidationResult:
        return self._validations[stack, seed]

    def mean_scores(
        self, runs: Mapping[str, tuple[StackSpec, Sequence[int]]], keys: Sequence[str]
    ) -> DataFrame:
        """Return each row's ``keys``, its label, and each named stack's mean score across its seeds.

        ``keys`` must uniquely identify a row.
        """
        wave_tables = {
            id(table): table
            for table in (
                self._scores[s, seed] for s, seeds in runs.values() for seed in seeds
            )
        }

        def partial_mean(
            table: Examples, stack: StackSpec, seeds: Sequence[int]
        ) -> Column:
            scores = (
                table.column((stack, seed))
                for seed in seeds
                if self._scores[stack, seed] is table
            )
            return sum(scores, lit(0.0)) / len(seeds)

        group_cols = [*keys, self.examples.label]
        partial_dfs = [
            table.frame.select(
                *group_cols,
                *(partial_mean(table, *run).alias(name) for name, run in runs.items()),
            )
            for table in wave_tables.values()
        ]
        if len(partial_dfs) == 1:
            return partial_dfs[0]
        return (
            reduce(DataFrame.union, partial_dfs)
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in runs))
        )
