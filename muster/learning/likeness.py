"""Co-locate rows that follow similar paths through tree models. This affects scoring speed, never the scores."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from muster.functions.values import flag, total
from muster.learning.examples import Examples
from muster.learning.fits import TrainedModel
from muster.learning.trees import TreeEnsemble

# Limits on the sort key. A feature with more thresholds than the coarse limit is at first only split into two halves.
_MAX_SORT_KEY_INPUTS = 12
_MAX_COARSE_CUTS = 7

# Within a region, those features are then bisected in turn into this many buckets. The full key fits into a bigint.
_REFINEMENT_BUCKET_COUNTS = (4, 8)

# Range boundaries are estimated, so the target partition size is only this fraction of a block.
_BLOCK_FILL_FACTOR = 0.85


def partition_by_similarity(
    examples: Examples, models: Iterable[TrainedModel], block_rows: int
) -> DataFrame:
    """Range-partition the rows by feature-space region, about one block per partition. Skewed regions are split."""
    parallelism = examples.frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism,
        math.ceil(examples.frame.count() / (_BLOCK_FILL_FACTOR * block_rows)),
    )
    return examples.frame.repartitionByRange(
        n_partitions, _build_region_key(examples, models), examples.row_id
    )


def _build_region_key(examples: Examples, models: Iterable[TrainedModel]) -> Column:
    """Build an integer sort key from feature buckets, coarse to fine, with the highest-gain features first."""
    gains, thresholds = Counter(), {}
    for model in models:
        if isinstance(model.fit.learner, TreeEnsemble):
            for (name, gain), cuts in zip(
                model.importances().items(), model.steps[0]["cuts"]
            ):
                if cuts := cuts[np.isfinite(cuts)].tolist():
                    gains[name] += gain / math.log2(1 + len(cuts))
                    thresholds[name] = cuts
    top_features = {
        name: thresholds[name] for name, _ in gains.most_common(_MAX_SORT_KEY_INPUTS)
    }

    def bucketize(name: Hashable, cuts: Iterable[float]) -> Column:
        value = examples.column(name)
        return total(flag(value > cut) for cut in cuts)

    key = lit(0).cast("bigint")
    for name, cuts in top_features.items():
        key = key * (_MAX_COARSE_CUTS + 1) + bucketize(
            name, cuts if len(cuts) <= _MAX_COARSE_CUTS else [cuts[len(cuts) // 2]]
        )
    for n_buckets, (name, cuts) in product(
        _REFINEMENT_BUCKET_COUNTS, top_features.items()
    ):
        if len(cuts) > _MAX_COARSE_CUTS:
            key = (
                key * 2
                + bucketize(
                    name,
                    (cuts[len(cuts) * i // n_buckets] for i in range(1, n_buckets)),
                )
                % 2
            )
    return key
