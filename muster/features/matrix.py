"""Build numeric feature matrices from raw passenger records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from muster.features.derive import (
    ID_COLUMN,
    LABEL_COLUMN,
    derive_features,
    add_interaction_features,
)
from muster.features.sets import FeatureSet
from muster.learning.examples import INPUTS_COLUMN, Examples
from muster.operators.folds import (
    FOLD_SLOT,
    fold_column_name,
    slot_to_fold,
    with_folds,
    with_fold_slot_columns,
    with_fold_slots,
)
from muster.operators.target_encoding import with_out_of_fold_encodings
from muster.operators.transform import FeatureTransformer
from muster.session import compilable_stages
from muster.settings import FOLDS, SEED
from muster.sources.tables import filter_train_rows
from muster.workspace import materialize

_BASE_COLUMNS = ("dataset", ID_COLUMN, LABEL_COLUMN)

# Maps each grouping key to the features that depend on its frequency count.
_COUNT_FEATURES_BY_KEY = {
    "ticket": {"ticket_freq", "fare_per_person", "log_fare_per_person"},
    "surname": {"surname_freq"},
}


@dataclass(frozen=True)
class FeatureMatrix:
    """One row per passenger: ``dataset``, id, label, fold slot and default fold (if assigned), then ``inputs`` in order.

    ``transform`` is fitted on the train rows and can be applied to new rows with the same derived features.
    """

    frame: DataFrame
    inputs: tuple[str, ...]
    transform: FeatureTransformer

    def examples(self, seeds: Sequence[int] = (), folds: int = FOLDS) -> Examples:
        """Materialize the matrix for training, with a fold column per seed. Raise unless both classes are present."""
        examples = Examples.of(
            self.frame, self.inputs, row_id=ID_COLUMN, label=LABEL_COLUMN
        )
        examples_with_folds = examples.with_frame(
            with_folds(examples.frame, seeds, folds).drop(FOLD_SLOT)
        )
        with compilable_stages(self.frame.sparkSession):
            return examples_with_folds.stored().require_both_classes()


def _derive_raw_features(passengers: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the base columns, the untransformed features and the target encoding keys."""
    count_keys = [
        key
        for key, dependents in _COUNT_FEATURES_BY_KEY.items()
        if dependents.intersection(features.features)
    ]
    derived_df = derive_features(passengers, count_keys)
    if "age_pclass" in features.features:
        derived_df = add_interaction_features(derived_df)
    return derived_df.select(
        *dict.fromkeys(
            [*_BASE_COLUMNS, *features.features, *(e.key for e in features.encodings)]
        )
    )


def build_feature_matrix(
    passengers: DataFrame,
    features: FeatureSet,
    seeds: Sequence[int] = (),
    folds: int = FOLDS,
) -> FeatureMatrix:
    """Derive, transform and encode ``features`` for the union of the train and test rows.

    Folds are assigned if there are ``seeds`` or target encodings. An encoding uses the default seed's folds regardless
    of the validation seed, unless its ``split`` names the fold column of one of the ``seeds``.
    """
    derived_df = _derive_raw_features(passengers, features)
    passthrough_columns = list(_BASE_COLUMNS)

    # Materialize the rows because they are read several times below. Assigning fold slots already does this.
    with compilable_stages(passengers.sparkSession):
        if seeds or features.encodings:
            df = with_folds(
                with_fold_slots(
                    derived_df, label=LABEL_COLUMN, row_id=ID_COLUMN, folds=folds
                ),
                [SEED, *seeds],
                folds,
            )
            passthrough_columns += [FOLD_SLOT, fold_column_name(SEED)]
        else:
            df = materialize(derived_df)
        transformer = FeatureTransformer.fit(
            filter_train_rows(df), features.numeric, features.categorical
        )

    if features.encodings:
        encodings = {encoding.full_name: encoding for encoding in features.encodings}
        df = with_out_of_fold_encodings(
            df,
            encodings,
            label=LABEL_COLUMN,
            fold=fold_column_name(SEED),
            row_id=ID_COLUMN,
            folds=folds,
        )
    matrix_df = transformer.apply(df, row_id=ID_COLUMN).select(
        *passthrough_columns, *features.inputs
    )
    return FeatureMatrix(matrix_df, features.inputs, transformer)


def build_examples(
    passengers: DataFrame,
    features: FeatureSet,
    seeds: Sequence[int] = (),
    folds: int = FOLDS,
) -> Examples:
    """Build the feature matrix and materialize it for training."""
    return build_feature_matrix(passengers, features, seeds, folds).examples(
        seeds, folds
    )


def build_examples_by_fold_count(
    passengers: DataFrame,
    features: FeatureSet,
    seeds: Sequence[int],
    fold_counts: Sequence[int],
) -> dict[int, Examples]:
    """Like ``build_examples``, but for several fold counts that share all shuffles and one materialized table."""
    seed_by_split = {fold_column_name(seed): seed for seed in (SEED, *seeds)}

    def add_suffix(name: str, folds: int) -> str:
        return f"{name}_in_{folds}"

    derived_df = _derive_raw_features(passengers, features)
    fold_count_by_slot_column = {
        add_suffix(FOLD_SLOT, folds): folds for folds in fold_counts
    }
    with compilable_stages(passengers.sparkSession):
        df = with_fold_slot_columns(
            derived_df, fold_count_by_slot_column, label=LABEL_COLUMN, row_id=ID_COLUMN
        )
        transformer = FeatureTransformer.fit(
            filter_train_rows(df), features.numeric, features.categorical
        )

    fold_exprs, encodings, input_arrays = {}, {}, {}
    for slot_column, folds in fold_count_by_slot_column.items():
        fold_exprs |= {
            add_suffix(split, folds): slot_to_fold(slot_column, seed, folds)
            for split, seed in seed_by_split.items()
        }
        suffixed_encodings = {
            add_suffix(e.full_name, folds): replace(
                e, split=add_suffix(e.split or fold_column_name(SEED), folds)
            )
            for e in features.encodings
        }
        encodings |= suffixed_encodings
        input_arrays[add_suffix(INPUTS_COLUMN, folds)] = array(
            *features.features, *suffixed_encodings
        ).cast("array<double>")
    if encodings:
        encoding_folds = {e.split: fold_exprs[e.split] for e in encodings.values()}
        df = with_out_of_fold_encodings(
            df.withColumns(encoding_folds),
            encodings,
            label=LABEL_COLUMN,
            fold=next(iter(encoding_folds)),
            row_id=ID_COLUMN,
            folds=max(fold_counts),
        )
    matrix_df = transformer.apply(df, row_id=ID_COLUMN).withColumns(
        fold_exprs | input_arrays
    )
    with compilable_stages(passengers.sparkSession):
        materialized_df = materialize(
            matrix_df.select(*_BASE_COLUMNS, *fold_exprs, *input_arrays)
        )

    def select_examples(folds: int) -> Examples:
        examples_df = materialized_df.select(
            *_BASE_COLUMNS,
            *(
                col(add_suffix(name, folds)).alias(name)
                for name in (*seed_by_split, INPUTS_COLUMN)
            ),
        )
        return Examples(
            examples_df, features.inputs, ID_COLUMN, LABEL_COLUMN
        ).require_both_classes()

    return {
        folds: select_examples(folds) for folds in fold_count_by_slot_column.values()
    }
