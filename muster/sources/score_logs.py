"""Read the score logs of previous runs, deduplicating repeated rows and reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from muster.functions.values import predicted_class
from muster.operators.ordering import latest
from muster.sources.tables import read_table

RUN_KEY = ("run_name", "passenger_id")
SCORE_KEY = (*RUN_KEY, "random_state")

# Deduplication order: keep the latest score per key, breaking ties by highest probability.
SCORE_VERSION = ("scored_at", "proba")


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest score per run, passenger and seed, ignoring failed (null) scores."""
    return latest(score_log.filter(col("proba").isNotNull()), SCORE_KEY, SCORE_VERSION)


def average_over_seeds(scores: DataFrame) -> DataFrame:
    """Return the mean score and predicted class per run and passenger."""
    return scores.groupBy(*RUN_KEY).agg(
        count("*").cast("int").alias("n_states"),
        F.max("scored_at").alias("last_scored_at"),
        avg("proba").alias("proba"),
        predicted_class(avg("proba")).alias("survived"),
    )


def read_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed-averaged test scores of all stored runs."""
    return average_over_seeds(
        get_latest_scores(
            read_table(spark, data_dir, "test_scores", required=["proba"])
        )
    )


def read_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated held-out scores joined to the labelled passengers."""
    scores = read_table(
        spark, data_dir, "heldout_scores", required=["proba"]
    ).distinct()
    return scores.join(read_table(spark, data_dir, "passengers_train"), "passenger_id")
