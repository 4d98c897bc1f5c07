"""Train many tree models in parallel, each on a bounded sample of the labelled rows.

One scan counts the eligible rows for each fit, and a second selects all samples by seeded hashes of the row ids. Each
sample is binned once, to one byte per value, and joined to the fits that use it. Spark distributes the fits across the
cluster, and only the models are collected. Results do not depend on row order or partitioning, so retries are safe.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    expr,
    get,
    posexplode,
    xxhash64,
)

from muster.learning.examples import INPUTS_COLUMN, Examples, decode_inputs
from muster.learning.fits import FitSpec, TrainedModel
from muster.learning.growth import CUTS_PER_INPUT, compute_split_candidates, to_bins
from muster.learning.trees import LANE_ROWS, BinnedSample
from muster.workspace import briefly_materialized, create_small_dataframe

_SAMPLE_SPEC_SCHEMA = "sample int, seed int, long_seed bigint, held_out array<int>, closed array<int>, split int, highest bigint"


@dataclass(frozen=True)
class _SampleSpec:
    """A sample of the ``size`` lowest-hash labelled rows whose ``split`` value is non-null and not in ``held_out``."""

    split: str | None
    held_out: tuple[int, ...]
    seed: int
    size: int

    @classmethod
    def of(cls, fit: FitSpec) -> _SampleSpec:
        return cls(fit.split, fit.held_out, fit.seed, fit.learner.max_rows)

    @property
    def closed(self) -> tuple[int, ...]:
        """The folds excluded from sampling, where -1 stands for a null fold."""
        return (-1, *self.held_out) if self.split else ()

    @property
    def seed_by_width(self) -> tuple[int | None, int | None]:
        """The seed as an (int, bigint) pair with one side null. The types hash differently, and hashing skips nulls."""
        return (self.seed, None) if -(2**31) <= self.seed < 2**31 else (None, self.seed)

    def highest_lot(self, fold_sizes: Mapping[int, int]) -> int:
        """Return the hash threshold needed to fill the sample, with a safety margin of eight standard deviations."""
        n_eligible = sum(
            count for fold, count in fold_sizes.items() if fold not in self.closed
        )
        fraction = min(
            1, (self.size + 8 * math.sqrt(self.size) + 32) / max(n_eligible, 1)
        )
        return math.ceil(fraction * 2**64) - 2**63 - 1


def _select_candidate_rows(
    examples: Examples, specs: Sequence[_SampleSpec]
) -> DataFrame:
    """Slightly oversample rows for each spec, with the spec index in ``sample`` and the row hash in ``lot``.

    The specs are joined as a small table, since one expression per spec would exceed the JVM's codegen size limit.
    """
    splits = list(dict.fromkeys(spec.split for spec in specs))
    folds = {
        f"fold_{i}": expr(f"coalesce(`{split}`, -1)" if split else "0")
        for i, split in enumerate(splits)
    }
    df = examples.labelled.select(
        examples.row_id, examples.label, INPUTS_COLUMN, *folds.values()
    )
    df = df.toDF("id", "label", INPUTS_COLUMN, *folds)
    fold_sizes = defaultdict(dict)
    for split, fold, count in (
        df.select(posexplode(F.array(*folds))).groupBy("pos", "col").count().collect()
    ):
        fold_sizes[splits[split]][fold] = count
    spec_rows = [
        (
            i,
            *s.seed_by_width,
            s.held_out,
            s.closed,
            splits.index(s.split),
            s.highest_lot(fold_sizes[s.split]),
        )
        for i, s in enumerate(specs)
    ]
    row_hash = xxhash64("seed", "long_seed", "held_out", "id")
    # An array column of a row's folds would be rebuilt for every spec, so build it only after the hash filter passes.
    is_candidate = (row_hash <= col("highest")) & ~array_contains(
        "closed", get(F.array(*folds), "split")
    )
    candidates_df = df.join(
        broadcast(
            create_small_dataframe(df.sparkSession, spec_rows, _SAMPLE_SPEC_SCHEMA)
        ),
        is_candidate,
    )
    return candidates_df.select("sample", row_hash.alias("lot"), "label", INPUTS_COLUMN)


def _build_binned_samples(
    examples: Examples, specs: Sequence[_SampleSpec]
) -> DataFrame:
    """Return one row per non-empty sample: its index, and its labels, thresholds and bins serialized as bytes."""
    sizes = [spec.size for spec in specs]

    def bin_sample(table: pa.Table) -> pa.Table:
        sample_id = table["sample"][0].as_py()
        sampled = table.sort_by("lot")[: sizes[sample_id]]
        x = decode_inputs(sampled[INPUTS_COLUMN].combine_chunks())
        cuts = np.array([compute_split_candidates(values) for values in x])
        arrays = {
            "y": sampled["label"].to_numpy().astype(np.uint8),
            "cuts": cuts,
            "bins": to_bins(x, cuts),
        }
        return pa.table(
            {
                "sample": [sample_id],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    by_sample = _select_candidate_rows(examples, specs).groupBy("sample")
    return by_sample.applyInArrow(
        bin_sample, "sample bigint, y binary, cuts binary, bins binary"
    )


def _decode_sample(
    row: dict, n_features: int, feature_idx: Sequence[int]
) -> BinnedSample:
    cuts = (
        np.frombuffer(row["cuts"])
        if row["cuts"]
        else np.full(n_features * CUTS_PER_INPUT, np.inf)
    )
    y, bins = (np.frombuffer(row[name] or b"", np.uint8) for name in ("y", "bins"))
    return BinnedSample(
        bins.reshape(n_features, len(y))[feature_idx],
        cuts.reshape(n_features, CUTS_PER_INPUT)[feature_idx],
        y,
    )


def _group_fits_into_tasks(
    fits: Sequence[FitSpec], n_rows: int, parallelism: int
) -> list[Sequence[int]]:
    """Group the indices of fits that can be trained in one batch. Fits with the most trees come first."""
    groups = defaultdict(list)
    for fit_id, fit in enumerate(fits):
        groups[fit.learner, len(fit.inputs)].append(fit_id)
    tasks = []
    for (learner, _), fit_ids in sorted(
        groups.items(), key=lambda item: -item[0][0].trees
    ):
        max_batch_size = min(
            1 + LANE_ROWS // min(learner.max_rows, n_rows),
            math.ceil(len(fits) / (2 * parallelism)),
        )
        tasks += batched(
            fit_ids, math.ceil(len(fit_ids) / math.ceil(len(fit_ids) / max_batch_size))
        )
    return tasks


def train_on_samples(
    examples: Examples, fits: Sequence[FitSpec], n_rows: int
) -> dict[FitSpec, TrainedModel]:
    """Train the distinct tree ``fits`` on ``examples``, which has ``n_rows`` labelled rows."""
    if not fits:
        return {}
    spark = examples.frame.sparkSession
    features = examples.inputs
    sample_ids = {
        spec: i for i, spec in enumerate(dict.fromkeys(map(_SampleSpec.of, fits)))
    }
    tasks = _group_fits_into_tasks(fits, n_rows, spark.sparkContext.defaultParallelism)
    task_rows = [
        (task, i, sample_ids[_SampleSpec.of(fits[i])])
        for task, fit_ids in enumerate(tasks)
        for i in fit_ids
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("task")
        ):
            rows = list(group)
            task_fits = [fits[row["fit"]] for row in rows]
            samples = [
                _decode_sample(
                    row, len(features), list(map(features.index, fit.inputs))
                )
                for row, fit in zip(rows, task_fits)
            ]
            models = task_fits[0].learner.grow(samples, [fit.seed for fit in task_fits])
            yield pa.record_batch(
                {
                    "fit": [row["fit"] for row in rows],
                    "model": list(map(pickle.dumps, models)),
                }
            )

    with briefly_materialized(
        _build_binned_samples(examples, list(sample_ids))
    ) as samples_df:
        tasks_df = create_small_dataframe(
            spark, task_rows, "task int, fit int, sample bigint"
        ).join(samples_df, "sample", "left")
        models_df = tasks_df.repartitionById(len(tasks), col("task")).mapInArrow(
            train_partition, "fit bigint, model binary"
        )
        return {
            fits[i]: TrainedModel(fits[i], [pickle.loads(model)])
            for i, model in models_df.collect()
        }
