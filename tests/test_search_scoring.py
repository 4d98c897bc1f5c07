"""Tests for scoring and validating the candidate models of a search."""

from muster.learning.examples import INPUTS_COLUMN, Examples
from muster.learning.scoring import ValidationResult, validate_scores


def test_selected_scores_are_validated_on_their_own_folds(spark):
    columns = (
        "int(id < 4) AS y",
        "int(id % 2) AS two",
        "int(id % 3) AS three",
        f"array(0.5D, 0.9D, 0D) AS {INPUTS_COLUMN}",
    )
    scores = Examples(
        spark.range(6).selectExpr("id", *columns), ("yes", "unused", "no"), "id", "y"
    )
    assert validate_scores(scores, {"no": "three", "yes": "two"}) == {
        "no": ValidationResult((0, 1, 2), (2, 2, 2), (2, 1, 1), (0, 1, 1)),
        "yes": ValidationResult((0, 1), (3, 3), (2, 2), (2, 2)),
    }
