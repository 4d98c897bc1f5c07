"""Scores used only to compute accuracy are aggregated within tasks instead of being materialized."""

import pytest

from muster.learning.examples import Examples
from muster.learning.linear import Logistic
from muster.learning.scoring import (
    score,
    score_and_validate,
    train_outputs,
    validate_scores,
)
from muster.learning.stacking import build_fold_fits_with_refit
from muster.learning.trees import Forest


@pytest.mark.parametrize("learner", [Logistic(), Forest(trees=3, depth=2)])
def test_in_task_validation_matches_separate_scoring_and_validation(spark, learner):
    label_expr = "if(id % 9 = 0, NULL, int(sin(id) > cos(7 * id))) AS y"
    df = spark.range(500).selectExpr(
        "id", "sin(id) AS x", label_expr, "int(id % 3) AS a", "int(2 * (id % 2)) AS b"
    )
    examples = Examples.of(df, ["x"], row_id="id", label="y")
    splits = {"second": "b", "first": "a"}
    fits = {
        name: build_fold_fits_with_refit(learner, ["x"], split=splits[name], folds=3)
        for name in sorted(splits)
    }
    models = train_outputs(examples, fits)
    actual = score_and_validate(examples, models, splits)
    assert actual == validate_scores(score(examples, models), splits) and actual[
        "second"
    ].folds == (0, 2)
