"""Incrementally update passengers and survival rates as new files and corrections arrive.

Late data is always accepted, so no watermark could expire the state. State is therefore kept in stored tables,
which readers can also query, instead of the executors' state store. The tables are clustered by key, so a
micro-batch reads only the affected row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.operators.ordering import latest
from muster.plans.ingest import quarantine_new_lines, quarantine_table
from muster.sources.deliveries import VERSION, accepted_lines, judge_lines
from muster.sources.merged_table import MergedTable, sum_by_key, keep_latest_by_key
from muster.sources.tables import stream_table
from muster.streaming.runner import process_available_batches
from muster.workspace import Output


def _validate_batch(lines: DataFrame) -> DataFrame:
    """Repartition and validate incoming lines. A batch is often one file, and parsing costs more than a shuffle."""
    return judge_lines(
        lines.repartition(
            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    )


def stream_passenger_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert accepted lines into ``passengers`` and write each rejected line to ``quarantine`` once.

    Returns the latest version of each passenger.
    """
    output = Output.of(spark, output_dir, "delivery-stream")
    validated = _validate_batch(
        stream_table(spark, data_dir, "manifest_lines", files_per_batch)
    )
    passengers = MergedTable(
        spark,
        output.path("passengers"),
        accepted_lines(validated).schema,
        keep_latest_by_key(["labelled", ID_COLUMN], VERSION),
    )
    quarantine = quarantine_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_new_lines(quarantine, batch_df.persist(), batch_id)
        passengers.upsert(passengers.merge(accepted_lines(batch_df)), batch_id)
        batch_df.unpersist()

    process_available_batches(validated, output, process_batch)
    return passengers.read()


def stream_survival_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update survival rates by sex and class in ``rates``, and return the latest snapshot.

    A correction retracts the contribution of the passenger's previous version.
    """
    output = Output.of(spark, output_dir, "rate-stream")
    group_keys = ["sex", "pclass"]
    lines = stream_table(spark, data_dir, "manifest_lines", files_per_batch).filter(
        "labelled"
    )
    accepted = accepted_lines(_validate_batch(lines)).select(
        ID_COLUMN, *group_keys, LABEL_COLUMN, *VERSION
    )
    passengers = MergedTable(
        spark,
        output.path("passengers"),
        accepted.schema,
        keep_latest_by_key([ID_COLUMN], VERSION),
        [ID_COLUMN],
    )
    schema = (
        "sex string, pclass int, n_passengers bigint, n_survived bigint, rate double"
    )
    rates = MergedTable(spark, output.path("rates"), schema)

    def to_count_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            *group_keys,
            f"{sign}L AS n_passengers",
            f"{sign}L * {LABEL_COLUMN} AS n_survived",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted = passengers.upsert(passengers.merge(batch_df), batch_id)
        previous = passengers.read(before=batch_id, only=upserted.select(ID_COLUMN))
        current = latest(previous.unionByName(upserted), [ID_COLUMN], VERSION)
        deltas = to_count_deltas(current, 1).union(to_count_deltas(previous, -1))
        counts = sum_by_key(group_keys)(
            rates.read(before=batch_id).drop("rate").union(deltas)
        ).filter("n_passengers > 0")
        rates.replace(
            counts.withColumn("rate", col("n_survived") / col("n_passengers")), batch_id
        )

    process_available_batches(accepted, output, process_batch)
    return rates.read()
