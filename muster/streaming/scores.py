"""Incrementally update encodings, predictions and seed averages as passengers and scores arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

from muster.features.derive import LABEL_COLUMN, add_grouping_keys
from muster.features.sets import SMOOTHED_ENCODINGS
from muster.learning.catalog import CATALOG
from muster.learning.learner import Learner
from muster.operators.target_encoding import count_labels_by_key, build_lookup_table
from muster.plans.encodings import LOOKUP_COUNT_ALIASES
from muster.plans.serving import Scorer
from muster.sources.merged_table import MergedTable, sum_by_key, keep_latest_by_key
from muster.sources.score_logs import (
    RUN_KEY,
    SCORE_KEY,
    SCORE_VERSION,
    average_over_seeds,
    get_latest_scores,
)
from muster.sources.tables import read_table, stream_table
from muster.streaming.runner import process_available_batches
from muster.workspace import Output


def stream_encoding_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate incoming labelled passengers into ``group_counts`` and return the target encoding lookup table.

    Only counts are stored. The prior changes with every passenger, so encodings are computed on read.
    """
    output = Output.of(spark, output_dir, "lookup-stream")
    schema = "key_name string, key_value string, rows bigint, positives bigint"
    group_counts = MergedTable(
        spark,
        output.path("group_counts"),
        schema,
        sum_by_key(["key_name", "key_value"]),
    )
    totals = MergedTable(
        spark, output.path("totals"), "rows bigint, positives bigint", sum_by_key([])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        group_counts.upsert(
            count_labels_by_key(batch_df, SMOOTHED_ENCODINGS, label=LABEL_COLUMN),
            batch_id,
        )
        totals.upsert(
            batch_df.agg(
                count("*").alias("rows"), F.sum(LABEL_COLUMN).alias("positives")
            ),
            batch_id,
        )

    keyed_df = add_grouping_keys(
        stream_table(spark, data_dir, "passengers_train", files_per_batch)
    )
    process_available_batches(
        keyed_df.select(
            LABEL_COLUMN, *(encoding.key for encoding in SMOOTHED_ENCODINGS)
        ),
        output,
        process_batch,
    )
    prior = totals.read().select(try_divide("positives", "rows")).scalar()
    return build_lookup_table(
        group_counts.read(), SMOOTHED_ENCODINGS, prior
    ).withColumnsRenamed(LOOKUP_COUNT_ALIASES)


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    learner: Learner = CATALOG["logistic"],
) -> DataFrame:
    """Score unlabelled passengers as they arrive and append them to ``predictions``.

    The first run fits the scorer on the labelled rows and saves it. Restarts load the saved scorer, so all
    predictions in the output directory come from the same model.
    """
    output = Output.of(spark, output_dir, "scoring-stream")
    scorer_path = output.path("scorer")
    if not Scorer.is_saved(spark, scorer_path):
        train_df, folds_df = (
            read_table(spark, data_dir, name)
            for name in ("passengers_train", "saved_folds")
        )
        Scorer.fit(train_df, folds_df, learner).save(scorer_path)
    scorer = Scorer.load(spark, scorer_path)
    predictions = MergedTable(
        spark,
        output.path("predictions"),
        "passenger_id bigint, proba double, prediction int",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.upsert(scorer.score(batch_df), batch_id)

    process_available_batches(
        stream_table(spark, data_dir, "passengers_test", files_per_batch),
        output,
        process_batch,
    )
    return predictions.read()


def stream_seed_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each run's seed-averaged ``predictions``, recomputing only the passengers affected by each batch."""
    output = Output.of(spark, output_dir, "average-stream")
    score_log = stream_table(spark, data_dir, "test_scores", files_per_batch)
    scores = MergedTable(
        spark,
        output.path("scores"),
        score_log.schema,
        keep_latest_by_key(SCORE_KEY, SCORE_VERSION),
        RUN_KEY,
    )
    schema = average_over_seeds(score_log).schema.add("batch", "long")
    predictions = MergedTable(
        spark,
        output.path("predictions"),
        schema,
        keep_latest_by_key(RUN_KEY, ["batch"]),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = scores.upsert(get_latest_scores(batch_df), batch_id).select(
            *RUN_KEY
        )
        averages = average_over_seeds(
            scores.read(before=batch_id + 1, only=affected_keys)
        )
        predictions.upsert(
            averages.withColumn("batch", lit(batch_id).cast("long")), batch_id
        )

    process_available_batches(score_log, output, process_batch)
    return predictions.read().drop("batch")
