"""Run a checkpointed streaming query over all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from muster.workspace import Output


def process_available_batches(
    stream_df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID, and return when no input is left.

    Progress is checkpointed in the output directory, so the next call resumes from there. On restart, Spark replays
    an interrupted batch with the same ID, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", output.path("checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
