"""A synthetic feature matrix and linear models for testing what a study materializes."""

from muster.features.sets import WIDE_FEATURE_SET
from muster.learning.catalog import CATALOG
from muster.learning.examples import Examples
from muster.learning.linear import Logistic
from muster.studies.study import StudyConfig, Study

LINEAR_PROTOCOL = StudyConfig(
    dict.fromkeys(CATALOG, Logistic()), quick_seeds=(42,), full_seeds=(42,)
)


def create_small_feature_matrix(spark):
    """Create 200 training and 100 test rows with every column of the wide feature set."""
    df = spark.range(0, 300, 1, 1).selectExpr(
        "if(id < 200, 'train', 'test') AS dataset",
        "id AS passenger_id",
        "if(id < 200, int(sin(id) > 0.3 * cos(37 * id)), NULL) AS survived",
        "if(id < 200, int(id % 5), NULL) AS fold_42",
        *(
            f"sin({i} * id) AS {name}"
            for i, name in enumerate(WIDE_FEATURE_SET.inputs, start=1)
        ),
    )
    return Examples.of(
        df, WIDE_FEATURE_SET.inputs, row_id="passenger_id", label="survived"
    )


def patch_study_prepare(monkeypatch):
    monkeypatch.setattr(
        Study,
        "prepare",
        lambda spark, _, __, protocol: Study(
            create_small_feature_matrix(spark), protocol
        ),
    )


def spy_on_stored_datasets(monkeypatch):
    """Return a list that records row counts by dataset for each score table materialized after this call."""
    row_counts, original_stored = [], Examples.stored

    def stored_spy(examples):
        materialized = original_stored(examples)
        if examples.inputs != WIDE_FEATURE_SET.inputs:
            row_counts.append(
                dict(materialized.frame.groupBy("dataset").count().collect())
            )
        return materialized

    monkeypatch.setattr(Examples, "stored", stored_spy)
    return row_counts
