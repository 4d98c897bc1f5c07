"""Test that operators that shuffle and materialize data return the same results when tasks fail and are retried."""

import pytest
from pyspark import TaskContext

from muster.llm.near_duplicates import find_near_duplicate_groups
from muster.llm.packing import pack_documents
from muster.workspace import materialize
from tests.llm.corpus import create_documents_df, random_text


@pytest.fixture(scope="module")
def stored(spark):
    """Materialize ten texts, each with two near-duplicates, across three files."""
    return materialize(
        create_documents_df(
            spark, [f"{random_text(i % 10)} Page {i}." for i in range(30)]
        ).repartition(3)
    )


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_task_retry_does_not_drop_or_duplicate_edges(stored):
    groups_df = find_near_duplicate_groups(inject_transient_failure(stored)).select(
        "doc_id", "component_id"
    )
    assert sorted(groups_df.collect()) == [
        (doc_id, doc_id % 10) for doc_id in range(30)
    ]


def test_task_retry_produces_same_packed_sequences(stored, merges):
    baseline_rows, retried_rows = (
        pack_documents(df, merges).collect()
        for df in (stored, inject_transient_failure(stored))
    )
    assert sorted(baseline_rows) == sorted(retried_rows)
