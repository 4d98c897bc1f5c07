"""Check that multiple samples are drawn with a single compact query plan."""

import re

from pyspark.sql.functions import lit, xxhash64

from muster.learning import sampled_training
from muster.learning.examples import Examples
from muster.learning.fits import FitSpec
from muster.learning.trees import Forest

FOREST = Forest(trees=1, depth=1, max_rows=60)


def draw_binned_samples(spark, fits):
    df = spark.range(3000).selectExpr(
        "id", "nullif(int(id % 4), 3) AS fold", "hash(id) & 1 AS y", "double(id) AS x"
    )
    examples = Examples.of(df, ["x"], row_id="id", label="y")
    return df, sampled_training._build_binned_samples(
        examples, [sampled_training._SampleSpec.of(fit) for fit in fits]
    )


def test_each_sample_contains_training_rows_with_lowest_hashes(spark):
    cases = [
        (1, None, ()),
        (-2, "fold", ()),
        (2**40, "fold", (0,)),
        (7, "fold", (1, 2)),
    ]
    fits = [FitSpec(FOREST, ("x",), *case) for case in cases]
    df, samples_df = draw_binned_samples(spark, fits)
    for fit, sample in zip(fits, sorted(samples_df.collect()), strict=True):
        row_hash = xxhash64(*map(lit, (fit.seed, *fit.held_out)), "id")
        assert list(sample.y) == [
            row.y
            for row in df.filter(fit.training_condition).orderBy(row_hash).take(60)
        ]


def test_hash_expression_count_is_independent_of_sample_count(spark):
    def count_hash_expressions(n_samples):
        _, samples_df = draw_binned_samples(
            spark,
            [FitSpec(FOREST, ("x",), seed, "fold", (0,)) for seed in range(n_samples)],
        )
        return len(
            re.findall(
                "xxhash64", samples_df._jdf.queryExecution().optimizedPlan().toString()
            )
        )

    assert count_hash_expressions(20) == count_hash_expressions(2)
