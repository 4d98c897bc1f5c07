"""Helpers for building input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.sources.tables import SCHEMAS


def write_rows(data_dir, table: str, rows, part: int = 0) -> None:
    """Write the given tuples to an input table as one Parquet part file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    write_part(data_dir, table, pa.Table.from_pylist(records, schema), part)


def write_part(data_dir, table: str, rows: pa.Table, part: int = 0) -> None:
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{part}.parquet")


def read_input(data_dir, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_prediction_sets(output_dir) -> dict[str, dict[int, int]]:
    """Read a job's prediction CSVs without Spark and return the predicted class by passenger ID for each set."""
    prediction_sets = {}
    for partition_dir in Path(output_dir, "predictions").glob("set=*"):
        lines_per_file = [
            file.read_text().splitlines() for file in partition_dir.glob("*.csv")
        ]
        assert {lines[0] for lines in lines_per_file} == {"PassengerId,Survived"}
        rows = [
            tuple(map(int, line.split(",")))
            for lines in lines_per_file
            for line in lines[1:]
        ]
        assert len(dict(rows)) == len(rows)
        prediction_sets[partition_dir.name.removeprefix("set=")] = dict(rows)
    return prediction_sets


def assert_calibrated_by_sex(data_dir, scores: pd.DataFrame) -> None:
    """Assert that mean test ``proba`` for male and female passengers is close to each group's training survival rate."""
    train, test = (
        read_input(data_dir, f"passengers_{name}").to_pandas()
        for name in ("train", "test")
    )
    calibration_errors = (
        test.merge(scores, on="passenger_id").groupby("sex").proba.mean()
        - train.groupby("sex").survived.mean()
    )
    assert (calibration_errors[["male", "female"]].abs() < 0.1).all()


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2
    )


def fit_reference_logistic(x, y, c: float = 1.0):
    """Fit L2-regularized logistic regression with an independent solver; return a function that predicts probabilities."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(design.shape[1] - 1), 0)
    inv_hessian_bound = np.linalg.inv(c * design.T @ design / 4 + np.diag(penalty))
    weights = np.zeros(design.shape[1])
    for _ in range(100_000):
        step = inv_hessian_bound @ (
            c * design.T @ (1 / (1 + np.exp(-design @ weights)) - np.asarray(y))
            + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-11:
            break
    return lambda features: 1 / (
        1 + np.exp(-(np.asarray(features, float) @ weights[:-1] + weights[-1]))
    )
