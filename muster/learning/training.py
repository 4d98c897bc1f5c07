"""Train many classifiers at once.

A study needs thousands of fits that differ only in seed, fold, inputs or hyperparameters. Training them sequentially
would scan the data thousands of times. Tree models are delegated to ``sampled_training``. All other models train on
the full dataset, in passes shared by all fits:

1. Each partition computes, for every fit, partial sums of the statistics that its learner needs.
2. Spark shuffles the partial sums by cohort and merges them; the executors then compute each model's next step.
3. The steps, whose size depends only on the hyperparameters, are broadcast for the next pass.

On a large table, the fits are warm-started by training to convergence on a sample. They then need too few passes
over the full dataset to justify a shuffle and a cache, so those passes read directly from the table's files.

Tasks are stateless between passes, so losing an executor costs at most its share of one pass.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

import muster.learning
from muster.functions.values import explode_values
from muster.learning.examples import INPUTS_COLUMN, Examples, iter_blocks, decode_inputs
from muster.learning.fits import FitSpec, TrainedModel
from muster.learning.learner import (
    TrainingBlock,
    TrainingState,
    AggregatingLearner,
    Aggregates,
)
from muster.learning.sampled_training import train_on_samples
from muster.operators.ordering import top_places
from muster.session import run_concurrently
from muster.settings import FOLDS
from muster.workspace import spread

# Pickle the learners by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(muster.learning)

log = logging.getLogger(__name__)

# Maximum size of a cohort: a group of fits with the same learner and inputs that are computed together.
MAX_FITS_PER_COHORT = 50

# Maximum number of partitions whose partial sums one task merges; larger tables add levels of tree aggregation.
FAN_IN = 128

# Cache the training rows if they fit within this per-core budget. Larger tables are re-read on each pass.
CACHE_BYTES_PER_CORE = 256 << 20

# Approximate maximum size of a cached partition.
CACHE_BYTES_PER_TASK = 64 << 20

# Tables with at least this many rows are warm-started on a 1-in-N sample.
WARM_START_MIN_ROWS = 1 << 20
_WARM_START_SAMPLE_ONE_IN = 32

_MESSAGE_SCHEMA = "cohort int, payload binary"


def train(
    examples: Examples, fits: Iterable[FitSpec], fan_in: int = FAN_IN
) -> dict[FitSpec, TrainedModel]:
    """Train the distinct ``fits`` on the labelled rows of ``examples``.

    The rows are scanned repeatedly, so ``examples`` should be materialized first.
    """
    fits, n_rows = list(dict.fromkeys(fits)), examples.labelled.count()
    if not n_rows:
        raise ValueError("There are no labelled rows to train on.")
    aggregating_fits = [
        fit for fit in fits if isinstance(fit.learner, AggregatingLearner)
    ]
    sampled_fits = [
        fit for fit in fits if not isinstance(fit.learner, AggregatingLearner)
    ]
    aggregating_models, sampled_models = run_concurrently(
        examples.frame.sparkSession,
        lambda: _train_in_passes(examples, aggregating_fits, n_rows, fan_in),
        lambda: train_on_samples(examples, sampled_fits, n_rows),
    )
    return {fit: aggregating_models.get(fit) or sampled_models[fit] for fit in fits}


def _train_in_passes(
    examples: Examples, fits: Sequence[FitSpec], n_rows: int, fan_in: int
) -> dict[FitSpec, TrainedModel]:
    if not fits:
        return {}
    cohorts = _group_into_cohorts(
        fits, examples.frame.sparkSession.sparkContext.defaultParallelism
    )
    fold_cols = sorted({fit.split for fit in fits if fit.split})
    input_indices = {name: idx for idx, name in enumerate(examples.inputs)}
    init_samples = _sample_init_rows(examples, fits, n_rows)

    def init_state(cohort: Sequence[FitSpec]) -> TrainingState:
        fit = cohort[0]
        x_init = init_samples[fit.seed][
            [input_indices[name] for name in fit.inputs], : fit.learner.start_rows
        ]
        return fit.learner.start(len(cohort), x_init)

    train_examples = examples.with_frame(
        examples.labelled.select(
            examples.row_id, examples.label, INPUTS_COLUMN, *fold_cols
        )
    )
    initial_states = list(map(init_state, cohorts))
    is_large = n_rows >= WARM_START_MIN_ROWS
    if is_large:
        sample_df = train_examples.frame.filter(
            xxhash64(examples.row_id) % _WARM_START_SAMPLE_ONE_IN == 0
        )
        if n_sampled := sample_df.count():
            warm_start_steps = _train_until_converged(
                train_examples.with_frame(sample_df),
                n_sampled,
                cohorts,
                initial_states,
                fan_in,
                n_rows / n_sampled,
            )
            initial_states = [
                cohort[0].learner.start_near(cohort_steps)
                for cohort, cohort_steps in zip(cohorts, warm_start_steps)
            ]
    steps = _train_until_converged(
        train_examples, n_rows, cohorts, initial_states, fan_in, cache=not is_large
    )
    return {
        fit: TrainedModel(fit, steps[cohort_id], position)
        for cohort_id, cohort in enumerate(cohorts)
        for position, fit in enumerate(cohort)
    }


def _train_until_converged(
    examples: Examples,
    n_rows: int,
    cohorts: Sequence[Sequence[FitSpec]],
    initial_states: Sequence[TrainingState],
    fan_in: int,
    weight: float = 1,
    cache: bool = True,
) -> list[Sequence[TrainingState]]:
    """Train each cohort from its initial state until done and return its steps. Every row is weighted by ``weight``."""
    spark = examples.frame.sparkSession
    input_indices = {name: idx for idx, name in enumerate(examples.inputs)}
    train_df = _cache_training_rows(examples, n_rows) if cache else examples.frame
    history: list[Broadcast] = []
    try:
        steps = [[state] for state in initial_states]
        while active_cohorts := {
            cohort_id: cohort
            for cohort_id, cohort in enumerate(cohorts)
            if not cohort[0].learner.is_done(steps[cohort_id])
        }:
            log.info(
                "Pass %d over %d rows for %d fits",
                len(history) + 1,
                n_rows,
                sum(map(len, active_cohorts.values())),
            )
            history.append(
                spark.sparkContext.broadcast(
                    {cohort_id: steps[cohort_id][-1] for cohort_id in active_cohorts}
                )
            )
            for cohort_id, payload in (
                _TrainingPass(active_cohorts, input_indices, tuple(history), weight)
                .run(train_df, fan_in)
                .collect()
            ):
                steps[cohort_id].append(pickle.loads(payload))
    finally:
        train_df.unpersist()
        for broadcast in history:
            broadcast.destroy()
    return [
        cohort[0].learner.finish(cohort_steps)
        for cohort, cohort_steps in zip(cohorts, steps)
    ]


def _cache_training_rows(examples: Examples, n_rows: int) -> DataFrame:
    """Return the training rows, cached if they fit within the cache budget.

    Decoded rows are many times larger than their files, so they are repartitioned.
    """
    parallelism = examples.frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = 8 * n_rows * len(examples.inputs)
    if size_bytes > parallelism * CACHE_BYTES_PER_CORE:
        return spread(examples.frame, examples.row_id)
    if size_bytes <= parallelism * CACHE_BYTES_PER_TASK:
        return spread(examples.frame, examples.row_id).persist()
    return examples.frame.repartition(
        parallelism * math.ceil(size_bytes / parallelism / CACHE_BYTES_PER_TASK),
        examples.row_id,
    ).persist()


def _sample_init_rows(
    examples: Examples, fits: Sequence[FitSpec], n_rows: int
) -> dict[int, np.ndarray]:
    """Return, for each seed, the inputs of the labelled rows with the lowest hashes, for model initialization.

    The sample size is the largest ``start_rows`` of any learner, capped at ``n_rows``.
    """
    samples = {fit.seed: np.empty((len(examples.inputs), 0)) for fit in fits}
    if seeds := {fit.seed for fit in fits if fit.learner.start_rows}:
        seeded_df = examples.labelled.select(
            explode_values(seeds).alias("seed"), examples.row_id, INPUTS_COLUMN
        )
        hashed_df = seeded_df.withColumn("lot", xxhash64("seed", examples.row_id))
        sample_size = min(n_rows, max(fit.learner.start_rows for fit in fits))
        # Hashes are uniform, so prefilter to the low ones before sorting. Fall back to all rows if too few remain.
        for fraction in (min(1, (4 * sample_size + 32) / n_rows), 1):
            candidates_df = hashed_df.filter(
                col("lot") <= math.ceil(fraction * 2**64) - 2**63 - 1
            )
            ranked_df = top_places(candidates_df, ["seed"], ["lot"], sample_size)
            sample_table = (
                ranked_df.select("seed", "place", INPUTS_COLUMN)
                .toArrow()
                .sort_by("place")
            )
            if len(sample_table) == sample_size * len(seeds):
                break
        x = decode_inputs(sample_table[INPUTS_COLUMN].combine_chunks())
        samples |= {
            seed: x[:, sample_table["seed"].to_numpy() == seed] for seed in seeds
        }
    return samples


def _group_into_cohorts(
    fits: Sequence[FitSpec], parallelism: int
) -> list[tuple[FitSpec, ...]]:
    """Group fits that can share arrays into cohorts, creating enough cohorts per learner to keep all cores busy."""
    by_learner: dict[AggregatingLearner, dict[tuple, list[FitSpec]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for fit in fits:
        by_learner[fit.learner][
            fit.inputs, fit.seed if fit.learner.start_rows else None
        ].append(fit)
    cohorts = []
    for groups in by_learner.values():
        max_size = min(
            MAX_FITS_PER_COHORT,
            max(2 * FOLDS, math.ceil(sum(map(len, groups.values())) / parallelism)),
        )
        for group in groups.values():
            cohorts += batched(
                group, math.ceil(len(group) / math.ceil(len(group) / max_size))
            )
    return cohorts


@dataclass(frozen=True)
class _TrainingPass:
    """One pass over the data for the cohorts that are still training."""

    cohorts: Mapping[int, Sequence[FitSpec]]
    input_numbers: Mapping[Hashable, int]
    history: Sequence[Broadcast]
    weight: float

    def run(self, rows: DataFrame, fan_in: int) -> DataFrame:
        """Build the lazy DataFrame that computes each cohort's next step."""
        n_buckets = min(
            len(self.cohorts), rows.sparkSession.sparkContext.defaultParallelism
        )
        sums_df = rows.mapInArrow(self.measure, _MESSAGE_SCHEMA)
        n_groups = rows.rdd.getNumPartitions()
        partitions_per_group = 1
        while n_groups > fan_in:
            n_groups = math.ceil(n_groups / fan_in)
            target_partition = expr(
                f"int(spark_partition_id() div {partitions_per_group * fan_in} * {n_buckets} + cohort % {n_buckets})"
            )
            shuffled_df = sums_df.withColumn(
                "target", target_partition
            ).repartitionById(n_groups * n_buckets, "target")
            sums_df = shuffled_df.mapInArrow(
                lambda batches: _serialize_messages(
                    _merge_partial_sums(batches).items()
                ),
                _MESSAGE_SCHEMA,
            )
            partitions_per_group = n_buckets
        return sums_df.repartitionById(n_buckets, "cohort").mapInArrow(
            self.advance, _MESSAGE_SCHEMA
        )

    def steps(self, no: int) -> list[TrainingState]:
        return [broadcast.value[no] for broadcast in self.history]

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, Aggregates] = {}
        fit_by_folds = {
            (fit.split, fit.held_out): fit
            for cohort in self.cohorts.values()
            for fit in cohort
        }
        for batch, x in iter_blocks(batches):
            labels = batch[1].to_numpy().astype(float)
            train_masks = {
                folds_key: fit.trains_on(batch)
                for folds_key, fit in fit_by_folds.items()
            }
            for cohort_id, cohort in self.cohorts.items():
                inputs = x[[self.input_numbers[name] for name in cohort[0].inputs]]
                block = TrainingBlock(
                    inputs,
                    labels,
                    np.array([train_masks[fit.split, fit.held_out] for fit in cohort]),
                )
                _accumulate_sums(
                    totals,
                    cohort_id,
                    cohort[0].learner.measure(self.steps(cohort_id), block),
                )
        return _serialize_messages(
            (cohort_id, {name: self.weight * sums[name] for name in sums})
            for cohort_id, sums in totals.items()
        )

    def advance(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_messages(
            (
                cohort_id,
                self.cohorts[cohort_id][0].learner.advance(self.steps(cohort_id), sums),
            )
            for cohort_id, sums in _merge_partial_sums(batches).items()
        )


def _accumulate_sums(totals: dict[int, Aggregates], no: int, sums: Aggregates) -> None:
    totals[no] = (
        {name: totals[no][name] + value for name, value in sums.items()}
        if no in totals
        else sums
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> dict[int, Aggregates]:
    totals: dict[int, Aggregates] = {}
    for batch in batches:
        for cohort_id, payload in zip(batch["cohort"].to_pylist(), batch["payload"]):
            _accumulate_sums(totals, cohort_id, pickle.loads(payload.as_buffer()))
    return totals


def _serialize_messages(
    messages: Iterable[tuple[int, dict[str, np.ndarray]]],
) -> Iterator[pa.RecordBatch]:
    for cohort_id, arrays in messages:
        yield pa.record_batch(
            {
                "cohort": pa.array([cohort_id], pa.int32()),
                "payload": [pickle.dumps(arrays)],
            }
        )
