"""Impute missing numeric values with the group median, optionally falling back to coarser groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from muster.functions.values import case_when, explode_records
from muster.operators.lookups import DimensionTable
from muster.operators.quantiles import exact_medians
from muster.workspace import write_table


@dataclass(frozen=True)
class ImputationRule:
    """Impute ``column`` with its median grouped by ``keys``. ``source`` identifies the rule in the output."""

    column: str
    keys: tuple[str, ...]
    source: str

    @property
    def name(self) -> str:
        return f"{self.column}_by_{self.source}"


@dataclass(frozen=True)
class MedianImputer:
    """A fitted median imputer. Rules for the same column are tried in order until one has a median for the row."""

    rules: tuple[ImputationRule, ...]
    medians: DimensionTable

    @classmethod
    def fit(cls, df: DataFrame, rules: Sequence[ImputationRule]) -> MedianImputer:
        """Compute the exact medians for all rules in a single scan of ``df``."""
        keys = list(dict.fromkeys(key for rule in rules for key in rule.keys))
        null_keys = {key: lit(None).cast(df.schema[key].dataType) for key in keys}
        values_df = df.select(
            explode_records(
                {
                    "rule": rule.name,
                    **null_keys,
                    **{key: col(key) for key in rule.keys},
                    "value": col(rule.column),
                }
                for rule in rules
            )
        )
        return cls(
            tuple(rules),
            DimensionTable.of(exact_medians(values_df, ["rule", *keys], "value")),
        )

    def apply(self, df: DataFrame, *, row_id: str) -> DataFrame:
        """Fill nulls in each rule's column and add ``<column>_source``: ``given``, the rule's source, or ``none``."""
        joined_df = df
        for rule in self.rules:
            median = col("median").alias(rule.name)
            medians = self.medians.part(col("rule") == rule.name, *rule.keys, median)
            if rule.keys:
                joined_df = medians.attach(joined_df, rule.keys, row_id=row_id)
            else:
                joined_df = joined_df.withColumn(rule.name, medians.table.scalar())

        updates = {}
        for column in dict.fromkeys(rule.column for rule in self.rules):
            candidates = {"given": column} | {
                rule.source: rule.name for rule in self.rules if rule.column == column
            }
            updates[column] = coalesce(*candidates.values())
            updates[f"{column}_source"] = case_when(
                [
                    (col(candidate).isNotNull(), source)
                    for source, candidate in candidates.items()
                ],
                "none",
            )
        return joined_df.withColumns(updates).drop(*[rule.name for rule in self.rules])

    def save(self, path: str) -> None:
        write_table(self.medians.table, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, rules: Sequence[ImputationRule]
    ) -> MedianImputer:
        return cls(tuple(rules), DimensionTable.of(spark.read.parquet(path)))
