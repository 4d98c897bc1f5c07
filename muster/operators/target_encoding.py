"""Out-of-fold target encoding: encode a key by its mean label, excluding the labels in each row's own fold.

Each key is aggregated once to per-fold counts and joined back once. The out-of-fold rate for any fold and smoothing
strength is then a row-level expression, so additional folds or strengths do not add a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    when,
)

from muster.functions.values import explode_values, recode, explode_records
from muster.operators.lookups import (
    detect_low_cardinality_keys,
    frequency_aware_join,
    join_group_aggregates,
)
from muster.session import run_concurrently
from muster.settings import FOLDS

# Labelled rows that are missing from a saved split go into a separate fold.
UNASSIGNED_FOLD = -1
ALL_FOLDS = range(UNASSIGNED_FOLD, FOLDS)


@dataclass(frozen=True)
class TargetEncoding:
    """A target encoding of column ``key``, smoothed toward the global mean with a pseudo-count of ``strength``.

    ``hidden_fold`` excludes that fold's labels for all rows, for a model that is validated on it. ``allow_leak``
    includes a row's own fold and label; this inflates validation accuracy and is only for measuring target leakage.
    ``split`` names a fold column to use instead of the default one.
    """

    key: str
    strength: int = 0
    hidden_fold: int | None = None
    allow_leak: bool = False
    split: str | None = None

    @property
    def name(self) -> str:
        return f"{self.key}_enc"

    @property
    def full_name(self) -> str:
        """A name that is unique among all encodings of the same key."""
        hidden_suffix = (
            "" if self.hidden_fold is None else f"_without_{self.hidden_fold}"
        )
        split_suffix = f"_of_{self.split}" if self.split else ""
        return f"{self.key}_k{self.strength}{hidden_suffix}{split_suffix}{'_leaky' if self.allow_leak else ''}"

    @property
    def nested_name(self) -> str:
        """A format string for ``full_name``, with placeholders for the hidden ``{fold}`` and the ``{split}``."""
        return f"{self.key}_k{self.strength}_without_{{fold}}_of_{{split}}"


def smoothed_rate(
    n_rows: Column, n_positive: Column, prior: Column, strength: Column | int
) -> Column:
    """Return ``(n_positive + strength * prior) / (n_rows + strength)``, or exactly the prior if there are no rows."""
    return when(
        n_rows > 0, (n_positive + strength * prior) / (n_rows + strength)
    ).otherwise(prior)


def mean_label(frame: DataFrame, label: str) -> Column:
    """Return the mean label of ``frame`` as a scalar subquery that can be used in any other DataFrame."""
    return frame.agg(avg(label)).scalar()


def _compute_priors(
    frame: DataFrame, label: str, fold: str
) -> dict[int | None, float | None]:
    """Map each non-empty fold to its out-of-fold mean label, and None to the global mean."""
    fold_stats = (
        frame.filter(col(fold).isNotNull())
        .groupBy(fold)
        .agg(F.count("*"), F.sum(label))
        .collect()
    )
    n_rows = sum(n for _, n, _ in fold_stats)
    n_positive = sum(pos for _, _, pos in fold_stats)
    return {
        fold_id: (n_positive - pos) / (n_rows - n) if n_rows > n else None
        for fold_id, n, pos in [*fold_stats, (None, 0, 0)]
    }


def _aggregate_fold_counts(
    label: str, fold: str, folds: int = FOLDS, count: str = "count_if"
) -> Column:
    """Aggregate a group to one array: the labelled and positive row counts for each fold, followed by their totals.

    Using one array instead of fourteen columns keeps a join's generated code small enough for the JVM to compile.
    """
    fold_ids = range(UNASSIGNED_FOLD, folds)
    row_counts = [f"{count}(`{fold}` <=> {fold_id})" for fold_id in fold_ids]
    positive_counts = [
        f"{count}(`{fold}` <=> {fold_id} AND `{label}` = 1)" for fold_id in fold_ids
    ]
    count_pairs = [
        *zip(row_counts, positive_counts),
        (" + ".join(row_counts), " + ".join(positive_counts)),
    ]
    return expr(f"array({', '.join(chain(*count_pairs))})")


def _with_fold_counts(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    splits: Sequence[str],
    *,
    label: str,
    row_id: str,
    folds: int = FOLDS,
    is_coarse: bool = False,
) -> DataFrame:
    """Join the per-fold counts for each row's key as ``_<key>_<split>``. They are null for keys that occur only once."""
    fold_counts = [
        _aggregate_fold_counts(label, split, folds).alias(f"_{key}_{split}")
        for split in splits
    ]
    return join_group_aggregates(
        target_df,
        source_df,
        key,
        *fold_counts,
        size=f"_{key}_size",
        row_id=row_id,
        is_coarse=is_coarse,
    )


def _out_of_fold_counts(counts_col: str, *excluded_folds: str) -> tuple[Column, Column]:
    """Return the labelled and positive row counts from ``counts_col``, minus those in ``excluded_folds``.

    The excluded folds are SQL expressions and must refer to distinct folds.
    """

    def get_remaining_count(offset: int) -> Column:
        excluded_counts = [
            f"coalesce(get(`{counts_col}`, 2 * {fold} + {offset - 2 * UNASSIGNED_FOLD}), 0)"
            for fold in excluded_folds
        ]
        return expr(
            " - ".join([f"element_at(`{counts_col}`, {offset - 2})", *excluded_counts])
        )

    return get_remaining_count(0), get_remaining_count(1)


def _get_excluded_folds(encoding: TargetEncoding, fold: str) -> list[str]:
    hidden_folds = [] if encoding.hidden_fold is None else [str(encoding.hidden_fold)]
    own_fold = f"nullif(`{fold}`, {hidden_folds[0]})" if hidden_folds else f"`{fold}`"
    return hidden_folds if encoding.allow_leak else [*hidden_folds, own_fold]


def with_out_of_fold_encodings(
    frame: DataFrame,
    encodings: Mapping[str, TargetEncoding],
    *,
    label: str,
    fold: str,
    row_id: str,
    folds: int = FOLDS,
) -> DataFrame:
    """Add a named column for each encoding. Unlabelled rows, whose fold is null, are encoded from all ``folds``.

    ``frame`` is scanned once per key, once per split and once more, so it should be materialized.
    """
    splits = list(
        dict.fromkeys(encoding.split or fold for encoding in encodings.values())
    )
    priors = dict(
        zip(
            splits,
            run_concurrently(
                frame.sparkSession,
                *[partial(_compute_priors, frame, label, s) for s in splits],
            ),
        )
    )
    keys = list(dict.fromkeys(encoding.key for encoding in encodings.values()))
    encoded_df = frame
    low_cardinality_keys = detect_low_cardinality_keys(frame, keys)
    for key in keys:
        encoded_df = _with_fold_counts(
            encoded_df,
            frame,
            key,
            splits,
            label=label,
            row_id=row_id,
            folds=folds,
            is_coarse=key in low_cardinality_keys,
        )
        rates = {}
        for name, encoding in encodings.items():
            if encoding.key != key:
                continue
            split = encoding.split or fold
            counts_col = f"_{key}_{split}"
            if encoding.allow_leak:
                single_row_counts = _aggregate_fold_counts(
                    label, split, folds, count="bigint"
                )
                encoded_df = encoded_df.withColumn(
                    counts_col, coalesce(counts_col, single_row_counts)
                )
            prior = lit(
                priors[split].get(encoding.hidden_fold, priors[split][None])
            ).cast("double")
            rates[name] = smoothed_rate(
                *_out_of_fold_counts(counts_col, *_get_excluded_folds(encoding, split)),
                prior,
                encoding.strength,
            )
        encoded_df = encoded_df.withColumns(rates)
    return encoded_df.select(*frame.columns, *encodings)


def with_nested_encodings(
    frame: DataFrame,
    encodings: Mapping[str, TargetEncoding],
    *,
    label: str,
    fold: str,
    row_id: str,
) -> DataFrame:
    """Repeat each labelled row for every ``outer_fold`` and encode it out of fold, also excluding that fold's labels."""
    priors = {
        fold_id: prior
        for fold_id, prior in _compute_priors(frame, label, fold).items()
        if fold_id is not None
    }
    prior_by_outer_fold = create_map(*map(lit, chain(*priors.items()))).cast(
        "map<int, double>"
    )
    with_counts_df = frame
    for key in dict.fromkeys(encoding.key for encoding in encodings.values()):
        with_counts_df = _with_fold_counts(
            with_counts_df, frame, key, [fold], label=label, row_id=row_id
        )
    excluded_folds = ("outer_fold", f"nullif(`{fold}`, outer_fold)")
    rates = [
        smoothed_rate(
            *_out_of_fold_counts(f"_{encoding.key}_{fold}", *excluded_folds),
            col("_prior"),
            encoding.strength,
        ).alias(name)
        for name, encoding in encodings.items()
    ]
    exploded_df = with_counts_df.select(
        "*", explode(prior_by_outer_fold).alias("outer_fold", "_prior")
    )
    return exploded_df.select("outer_fold", *frame.columns, *rates)


def scores_by_method(
    frame: DataFrame, encodings: Sequence[TargetEncoding], *, label: str, fold: str
) -> DataFrame:
    """Return the encoded values of labelled rows per ``key_name`` and ``method``, with ``pos`` and ``neg`` row counts.

    The methods are ``in_sample`` (the whole group's rate, which leaks the label), ``oof`` and ``oof_smoothed``. No join
    back to the rows is needed: groups with identical fold counts get identical values, so they are only counted.
    """
    strength = recode(
        col("key_name"), {encoding.key: encoding.strength for encoding in encodings}
    )
    total_counts = _out_of_fold_counts("_key_tallies")
    oof_counts = _out_of_fold_counts("_key_tallies", "own_fold")
    prior = col("prior")
    fold_rows, fold_positives = (
        total - oof for total, oof in zip(total_counts, oof_counts)
    )
    methods = {
        "in_sample": smoothed_rate(*total_counts, prior, 0),
        "oof": smoothed_rate(*oof_counts, prior, 0),
        "oof_smoothed": smoothed_rate(*oof_counts, prior, strength),
    }
    return (
        frame.select(
            label,
            fold,
            explode_records({"key_name": e.key, "key": col(e.key)} for e in encodings),
        )
        .groupBy("key_name", "key")
        .agg(_aggregate_fold_counts(label, fold).alias("_key_tallies"))
        .groupBy("key_name", "_key_tallies")
        .agg(F.count("*").alias("n_groups"))
        .withColumn("prior", mean_label(frame, label))
        .withColumn("own_fold", explode_values(ALL_FOLDS))
        .filter(fold_rows > 0)
        .select(
            "key_name",
            explode_records(
                {"method": method, "score": score} for method, score in methods.items()
            ),
            (col("n_groups") * fold_positives).alias("pos"),
            (col("n_groups") * (fold_rows - fold_positives)).alias("neg"),
        )
    )


def count_labels_by_key(
    frame: DataFrame, encodings: Sequence[TargetEncoding], *, label: str
) -> DataFrame:
    """Count ``rows`` and ``positives`` per ``key_name`` and ``key_value``."""
    unpivoted_df = frame.select(
        label,
        explode_records(
            {"key_name": e.key, "key_value": col(e.key)} for e in encodings
        ),
    )
    return (
        unpivoted_df.filter(col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("rows"), F.sum(label).alias("positives"))
    )


def build_lookup_table(
    counts_df: DataFrame, encodings: Sequence[TargetEncoding], prior: Column
) -> DataFrame:
    """Add the ``prior`` and each group's encoded value ``enc`` to the output of ``count_labels_by_key``."""
    strength = recode(
        col("key_name"), {encoding.key: encoding.strength for encoding in encodings}
    )
    rate = smoothed_rate(col("rows"), col("positives"), col("prior"), strength)
    return counts_df.withColumn("prior", prior).withColumn("enc", rate)


def with_lookup_encodings(
    frame: DataFrame,
    lookup_df: DataFrame,
    encodings: Sequence[TargetEncoding],
    prior: float,
    *,
    row_id: str,
) -> DataFrame:
    """Encode new rows using the output of ``build_lookup_table``; unseen keys fall back to ``prior``.

    The table includes every label it was fitted on, so applying it to those same rows would leak the target.
    """
    encoded_df = frame
    for encoding in encodings:
        key_lookup_df = lookup_df.filter(col("key_name") == encoding.key).select(
            col("key_value").alias(encoding.key), col("enc").alias(encoding.name)
        )
        encoded_df = frequency_aware_join(
            encoded_df, key_lookup_df, [encoding.key], row_id=row_id, demand=frame
        )
    return encoded_df.withColumns(
        {encoding.name: coalesce(encoding.name, lit(prior)) for encoding in encodings}
    )
