"""Tests for the partition size of the cached training data."""

import numpy as np

from muster.learning import training
from muster.learning.examples import Examples
from muster.learning.fits import FitSpec
from muster.learning.linear import Logistic


def test_cached_partitions_are_bounded_and_preserve_row_count(spark, monkeypatch):
    class RowCountingLearner(Logistic):
        def measure(self, steps, block):
            return {
                "rows": np.array(len(block.y)),
                "large": np.array(int(len(block.y) > 600)),
            }

        def advance(self, steps, sums):
            return sums

        def is_done(self, steps):
            return len(steps) > 1

    n_rows = 1000 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).selectExpr("id", "double(id) AS x", "int(id % 2) AS y")
    monkeypatch.setattr(training, "CACHE_BYTES_PER_TASK", 8 * 500)
    (model,) = training.train(
        Examples.of(df, ["x"], row_id="id", label="y"),
        [FitSpec(RowCountingLearner(), ("x",))],
    ).values()
    assert model.steps[-1] == {"rows": n_rows, "large": 0}
