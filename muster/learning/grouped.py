"""Fit one logistic regression per group, in a number of passes that does not depend on the number of groups.

The weights are stored in a table with one row per group. Each pass joins them to the rows and aggregates the loss,
gradient and Hessian by group. The Newton step then runs on the executors, in the partition holding each group's sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from muster.learning.linear import Logistic, check_convergence, newton_step
from muster.operators.lookups import DimensionTable

_NEWTON_STATE_SCHEMA = (
    "weights array<double>, accepted array<double>, loss double, done boolean"
)


def _margin(inputs: Sequence[str], weights: str) -> str:
    return " + ".join(
        [
            *(f"{weights}[{i}] * `{name}`" for i, name in enumerate(inputs)),
            f"{weights}[{len(inputs)}]",
        ]
    )


def logistic_probability(inputs: Sequence[str], weights: str = "weights") -> Column:
    """Return the probability of class 1 given a column of fitted weights, or null if the weights are null."""
    return expr(f"1 / (1 + exp(-({_margin(inputs, weights)})))")


def _newton_sums(
    rows: DataFrame, keys: Sequence[str], inputs: Sequence[str], label: str
) -> DataFrame:
    design_terms = [*(f"`{name}`" for name in inputs), "1"]
    gradient_sql = ", ".join(f"sum((_chance - `{label}`) * {x})" for x in design_terms)
    upper_indices = zip(*np.triu_indices(len(design_terms)))
    hessian_sql = ", ".join(
        f"sum(_chance * (1 - _chance) * {design_terms[i]} * {design_terms[j]})"
        for i, j in upper_indices
    )
    agg_exprs = (
        "count(*) AS rows",
        f"sum(`{label}`) AS positives",
        f"sum(greatest(_margin, 0) - `{label}` * _margin + log1p(exp(-abs(_margin)))) AS summed_loss",
        f"array({gradient_sql}) AS gradient",
        f"array({hessian_sql}) AS bends",
    )
    scored_df = rows.withColumns(
        {
            "_margin": expr(_margin(inputs, "weights")),
            "_chance": logistic_probability(inputs),
        }
    )
    return scored_df.groupBy(*keys).agg(*map(expr, agg_exprs))


def fit_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    learner: Logistic,
    *,
    label: str,
    row_id: str,
) -> DimensionTable:
    """Fit every group that contains both classes and return its ``keys`` and ``weights`` (intercept last).

    ``rows`` is scanned once per pass, so it should be materialized.
    """
    n_weights, c = len(inputs) + 1, learner.c
    schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(_NEWTON_STATE_SCHEMA)]
    )

    def apply_newton_step(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {
                name: np.array(batch[name].to_pylist())
                for name in batch.schema.names[len(keys) :]
            }
            hessian, (i, j) = np.empty(
                (len(batch), n_weights, n_weights)
            ), np.triu_indices(n_weights)
            hessian[:, i, j] = hessian[:, j, i] = arrays["bends"]
            next_state = newton_step(
                arrays, arrays | {"loss": arrays["summed_loss"], "hessian": hessian}, c
            )
            columns = [
                pa.array(next_state[name].tolist())
                for name in schema.names[len(keys) :]
            ]
            yield pa.record_batch(
                [*batch.columns[: len(keys)], *columns], names=schema.names
            )

    zeros = f"array_repeat(0D, {n_weights})"
    two_class_groups_df = (
        rows.groupBy(*keys)
        .agg((F.min(label) < F.max(label)).alias("_mixed"))
        .filter("_mixed")
    )
    state = DimensionTable.of(
        two_class_groups_df.selectExpr(
            *keys, zeros, zeros, "double('inf')", "false"
        ).toDF(*schema.names)
    )
    for iteration in count():
        weights = DimensionTable(state.table.select(*keys, "weights"), state.is_small)
        if check_convergence(state.table.filter("NOT done").isEmpty(), iteration):
            return weights
        joined_df = weights.attach(rows, keys, row_id=row_id).filter(
            "weights IS NOT NULL"
        )
        sums_df = _newton_sums(joined_df, keys, inputs, label)
        state = DimensionTable.of(
            sums_df.join(state.table, list(keys)).mapInArrow(apply_newton_step, schema)
        )
