"""Inference pipeline for scoring new passengers, fitted on labelled rows only and saved as one bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, explode, lit

from muster.features import derive
from muster.features.derive import ID_COLUMN, LABEL_COLUMN
from muster.features.sets import FINAL_FEATURE_SET
from muster.functions.values import predicted_class
from muster.learning.examples import Examples
from muster.learning.fits import FitSpec, TrainedModel
from muster.learning.learner import Learner
from muster.learning.scoring import score
from muster.learning.store import load_model, save_model
from muster.learning.training import train
from muster.operators import target_encoding as encoder
from muster.operators.imputation import MedianImputer
from muster.operators.transform import FeatureTransformer
from muster.plans.encodings import with_saved_folds
from muster.session import run_concurrently
from muster.sources.clustered import (
    BUCKET_COLUMN,
    build_pushdown_filter,
    write_clustered,
)
from muster.workspace import is_write_complete, materialize, spread


@dataclass(frozen=True)
class Scorer:
    """Imputer, transformer, target encodings and model for the final feature set. Rows are scored independently."""

    fill: MedianImputer
    transform: FeatureTransformer
    lookup: DataFrame
    prior: float
    model: TrainedModel

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, saved_folds: DataFrame, learner: Learner
    ) -> Scorer:
        """Fit on raw labelled passengers. The model trains on out-of-fold target encodings based on ``saved_folds``."""
        keyed_df = derive.add_grouping_keys(spread(labelled_df, ID_COLUMN))
        imputer = MedianImputer.fit(keyed_df, derive.FALLBACK_FILL_RULES)
        features_df = derive.add_row_features(imputer.apply(keyed_df, row_id=ID_COLUMN))
        selected_df = features_df.select(
            ID_COLUMN,
            LABEL_COLUMN,
            *FINAL_FEATURE_SET.features,
            *(encoding.key for encoding in FINAL_FEATURE_SET.encodings),
        )
        train_df = materialize(with_saved_folds(selected_df, saved_folds))

        transformer = FeatureTransformer.fit(
            train_df, FINAL_FEATURE_SET.numeric, FINAL_FEATURE_SET.categorical
        )
        encodings = {
            encoding.name: encoding for encoding in FINAL_FEATURE_SET.encodings
        }
        encoded_df = encoder.with_out_of_fold_encodings(
            train_df, encodings, label=LABEL_COLUMN, fold="fold", row_id=ID_COLUMN
        )
        input_cols = (*transformer.features, *encodings)
        feature_matrix = transformer.apply(encoded_df, row_id=ID_COLUMN).select(
            ID_COLUMN, LABEL_COLUMN, *input_cols
        )
        examples = (
            Examples.of(
                feature_matrix, input_cols, row_id=ID_COLUMN, label=LABEL_COLUMN
            )
            .stored()
            .require_both_classes()
        )
        (model,) = train(examples, [FitSpec(learner, input_cols)]).values()

        label_counts = encoder.count_labels_by_key(
            train_df, FINAL_FEATURE_SET.encodings, label=LABEL_COLUMN
        )
        (prior,) = train_df.agg(avg(LABEL_COLUMN)).first()
        return cls(
            imputer,
            transformer,
            encoder.build_lookup_table(
                label_counts, FINAL_FEATURE_SET.encodings, lit(prior)
            ),
            prior,
            model,
        )

    def score(self, passengers: DataFrame) -> DataFrame:
        """Return each raw passenger's survival probability and predicted class. Saved lookups use filter pushdown."""
        keyed_df = derive.add_grouping_keys(passengers)
        lookup = self.lookup
        if BUCKET_COLUMN in lookup.columns:
            keys_df = keyed_df.select(
                explode(array(*(e.key for e in FINAL_FEATURE_SET.encodings))).alias(
                    "key_value"
                )
            )
            lookup = lookup.filter(build_pushdown_filter(keys_df, ["key_value"]))
        encoded_df = encoder.with_lookup_encodings(
            keyed_df, lookup, FINAL_FEATURE_SET.encodings, self.prior, row_id=ID_COLUMN
        )
        feature_matrix = self.transform.apply(
            derive.add_row_features(self.fill.apply(encoded_df, row_id=ID_COLUMN)),
            row_id=ID_COLUMN,
        )
        input_cols = self.model.fit.inputs
        scores = score(
            Examples.of(
                feature_matrix.select(ID_COLUMN, *input_cols),
                input_cols,
                row_id=ID_COLUMN,
                label=LABEL_COLUMN,
            ),
            {"proba": [self.model]},
        )
        return scores.named({"proba": "proba"}).select(
            ID_COLUMN, "proba", predicted_class(col("proba")).alias("prediction")
        )

    def save(self, path: str) -> None:
        """Write the bundle. The model is written last, so it acts as the commit marker for the whole bundle."""
        spark = self.lookup.sparkSession
        run_concurrently(
            spark,
            lambda: self.fill.save(f"{path}/medians"),
            lambda: self.transform.save(f"{path}/transform"),
            lambda: write_clustered(self.lookup, ["key_value"], f"{path}/lookup"),
        )
        save_model(spark, self.model, f"{path}/model")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return is_write_complete(spark, f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        lookup = spark.read.parquet(f"{path}/lookup")
        imputer, transformer, prior, model = run_concurrently(
            spark,
            lambda: MedianImputer.load(
                spark, f"{path}/medians", derive.FALLBACK_FILL_RULES
            ),
            lambda: FeatureTransformer.load(spark, f"{path}/transform"),
            lambda: lookup.first().prior,
            lambda: load_model(spark, f"{path}/model"),
        )
        return cls(imputer, transformer, lookup, prior, model)
