"""Tests that kernel model initialization rows are sampled without a full table sort."""

import pytest

from muster.learning import training
from muster.learning.examples import Examples
from muster.learning.fits import FitSpec
from muster.learning.linear import KernelSVM


@pytest.mark.parametrize(("n_ids", "most_sorted"), [(20_000, 400), (2, 40_000)])
def test_init_sampling_avoids_full_sort_unless_ids_are_duplicated(
    spark, monkeypatch, n_ids, most_sorted
):
    df = spark.range(20_000).selectExpr(
        f"id % {n_ids} AS id", f"double(id % {n_ids}) AS x", "1 AS y"
    )
    sorted_row_counts = []
    original_top_places = training.top_places

    def spy_top_places(candidates_df, *args):
        sorted_row_counts.append(candidates_df.count())
        return original_top_places(candidates_df, *args)

    monkeypatch.setattr(training, "top_places", spy_top_places)
    fits = [FitSpec(KernelSVM(landmarks=16), ("x",), seed) for seed in (42, 7)]
    init_rows = training._sample_init_rows(
        Examples.of(df, ["x"], row_id="id", label="y"), fits, 20_000
    )
    for seed in (42, 7):
        lowest_hash_rows = (
            df.selectExpr("x", f"xxhash64({seed}, id) AS lot").orderBy("lot").take(16)
        )
        assert init_rows[seed].tolist() == [[row.x for row in lowest_hash_rows]]
    assert max(sorted_row_counts) <= most_sorted
