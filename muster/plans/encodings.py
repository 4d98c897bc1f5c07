"""Target encoding jobs: out-of-fold survival rates on the saved split, an inference lookup table and a leakage audit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from muster.features import derive, sets
from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.functions.values import round_for_comparison
from muster.operators import target_encoding as encoder
from muster.operators.metrics import roc_summary
from muster.operators.target_encoding import TargetEncoding
from muster.sources.tables import read_passengers, read_table
from muster.workspace import Output, materialize

LOOKUP_COUNT_ALIASES = {"rows": "n_passengers", "positives": "n_survived"}

AUDITED_ENCODINGS = (
    TargetEncoding("surname", 3),
    sets.SEX_SURNAME_ENCODING,
    sets.TICKET_ENCODING,
)


def with_saved_folds(passengers_df: DataFrame, saved_folds: DataFrame) -> DataFrame:
    """Add each passenger's saved ``fold``: ``UNASSIGNED_FOLD`` if labelled but not in the split, null if unlabelled."""
    fold = when(
        col(LABEL_COLUMN).isNotNull(), coalesce("fold", lit(encoder.UNASSIGNED_FOLD))
    )
    return passengers_df.join(saved_folds, ID_COLUMN, "left").withColumn("fold", fold)


def _encodings_by_name(
    encodings: Iterable[TargetEncoding],
) -> dict[str, TargetEncoding]:
    return {encoding.name: encoding for encoding in encodings}


def _materialize_encoder_input(
    spark: SparkSession,
    data_dir: str,
    keyed: DataFrame,
    encodings: Iterable[TargetEncoding],
) -> DataFrame:
    """Materialize only the columns the encoders need, since they scan their input once per key."""
    columns = dict.fromkeys(
        ["dataset", ID_COLUMN, LABEL_COLUMN, *(encoding.key for encoding in encodings)]
    )
    projected_df = keyed.select(*[name for name in columns if name in keyed.columns])
    return materialize(
        with_saved_folds(projected_df, read_table(spark, data_dir, "saved_folds"))
    )


def _read_train_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.add_grouping_keys(read_table(spark, data_dir, "passengers_train"))


def _encode_train_and_test(
    spark: SparkSession, data_dir: str, encodings: Mapping[str, TargetEncoding]
) -> DataFrame:
    input_df = _materialize_encoder_input(
        spark,
        data_dir,
        derive.add_grouping_keys(read_passengers(spark, data_dir)),
        encodings.values(),
    )
    encoded_df = encoder.with_out_of_fold_encodings(
        input_df, encodings, label=LABEL_COLUMN, fold="fold", row_id=ID_COLUMN
    )
    return encoded_df.select("dataset", ID_COLUMN, "fold", *encodings)


def oof_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode surname and ticket by their unsmoothed out-of-fold survival rates."""
    return _encode_train_and_test(
        spark, data_dir, _encodings_by_name(sets.UNSMOOTHED_ENCODINGS)
    )


def oof_smoothed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``sex_surname`` and ``ticket`` by out-of-fold survival rates, smoothed toward the global mean."""
    return _encode_train_and_test(
        spark, data_dir, _encodings_by_name(sets.SMOOTHED_ENCODINGS)
    )


def oof_smoothing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both smoothed encodings for every strength in the search grid, at the cost of a single strength."""
    grid = [
        *(
            TargetEncoding("sex_surname", strength)
            for strength in sets.SURNAME_SMOOTHING_STRENGTHS
        ),
        *(
            TargetEncoding("ticket", strength)
            for strength in sets.TICKET_SMOOTHING_STRENGTHS
        ),
    ]
    return _encode_train_and_test(
        spark, data_dir, {encoding.full_name: encoding for encoding in grid}
    )


def oof_coarse_key_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed encodings of three low-cardinality keys: ticket prefix, age by sex and class by sex."""
    features_df = derive.derive_features(read_passengers(spark, data_dir), counted=())
    input_df = _materialize_encoder_input(
        spark, data_dir, features_df, sets.COARSE_ENCODINGS
    )
    encodings = _encodings_by_name(sets.COARSE_ENCODINGS)
    encoded_df = encoder.with_out_of_fold_encodings(
        input_df, encodings, label=LABEL_COLUMN, fold="fold", row_id=ID_COLUMN
    )
    return encoded_df.select(
        "dataset",
        ID_COLUMN,
        "fold",
        *[name for e in sets.COARSE_ENCODINGS for name in (e.key, e.name)],
    )


def nested_oof_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode for each validation fold, so that its labels never leak into the features used to predict it."""
    encodings = _encodings_by_name(sets.SMOOTHED_ENCODINGS)
    input_df = _materialize_encoder_input(
        spark, data_dir, _read_train_with_keys(spark, data_dir), sets.SMOOTHED_ENCODINGS
    )
    encoded_df = encoder.with_nested_encodings(
        input_df, encodings, label=LABEL_COLUMN, fold="fold", row_id=ID_COLUMN
    )
    return encoded_df.select("outer_fold", ID_COLUMN, "fold", *encodings)


def encoding_lookup_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the smoothed encodings on all labelled rows and write them, along with the prior used for unseen keys."""
    train_df = _read_train_with_keys(spark, data_dir)
    counts_df = encoder.count_labels_by_key(
        train_df, sets.SMOOTHED_ENCODINGS, label=LABEL_COLUMN
    )
    lookup_df = encoder.build_lookup_table(
        counts_df, sets.SMOOTHED_ENCODINGS, encoder.mean_label(train_df, LABEL_COLUMN)
    )
    return Output.of(spark, output_dir, "lookup").table(
        "lookup", lookup_df.withColumnsRenamed(LOOKUP_COUNT_ALIASES)
    )


def encoding_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing the accuracy and AUC of in-sample and out-of-fold encodings as scores."""
    train_df = with_saved_folds(
        _read_train_with_keys(spark, data_dir),
        read_table(spark, data_dir, "saved_folds"),
    )
    scores_df = encoder.scores_by_method(
        train_df, AUDITED_ENCODINGS, label=LABEL_COLUMN, fold="fold"
    )
    groups = ["key_name", "method"]
    counts_df = scores_df.groupBy(
        *groups, round_for_comparison(col("score")).alias("threshold")
    ).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return roc_summary(counts_df, groups).select(*groups, "accuracy", "auc")
