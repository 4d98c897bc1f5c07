"""PII detection by scoring candidate spans with gradient-boosted trees.

High-recall generators produce overlapping candidate spans, boosted trees from Spark ML score them on format and
context features, and thresholds calibrated on held-out texts select the spans to redact. Inference runs map-side,
so a scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    floor,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from muster.llm.batches import map_texts, scan_with_prefilter
from muster.llm.columns import expand_struct
from muster.llm.pii_candidates import (
    PREFILTER_PATTERN,
    PII_KINDS,
    find_base_spans,
    find_candidates,
    features,
)
from muster.llm.pii_examples import generate_examples
from muster.llm.spans import SPANS_SCHEMA, Span, redact_batch
from muster.workspace import briefly_materialized

_CANDIDATES_PER_CHUNK = 4096
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Thresholds are whole percentages starting at 50, so a candidate that is more likely not to be PII is never selected.
_THRESHOLD_PERCENTS = range(50, 100)


@dataclass(frozen=True)
class FlattenedTrees:
    """Boosted trees stored as flat arrays of nodes in pre-order.

    Leaves have ``feature`` -1. ``value`` is an internal node's split threshold or a leaf's weighted prediction.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    right_child: np.ndarray

    @classmethod
    def of(cls, model: GBTClassificationModel) -> FlattenedTrees:
        roots = []
        feature = []
        value = []
        right_child = []
        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(len(feature))
            pending_splits = []
            for feature_index, threshold, prediction in _TREE_NODE_PATTERN.findall(
                tree.toDebugString
            ):
                feature.append(int(feature_index or -1))
                value.append(
                    float(threshold) if feature_index else weight * float(prediction)
                )
                right_child.append(0)
                if feature_index:
                    pending_splits.append(len(feature) - 1)
                elif pending_splits:
                    right_child[pending_splits.pop()] = len(feature)
        return cls(*map(np.array, (roots, feature, value, right_child)))

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
                <= self.value[nodes]
            )
            nodes = np.where(
                is_internal,
                np.where(goes_left, nodes + 1, self.right_child[nodes]),
                nodes,
            )
        return self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, Platt scaling parameters (margin to log odds), and a probability threshold per PII kind."""

    trees: FlattenedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        prefiltered = {
            row: text
            for row, matches in enumerate(
                scan_with_prefilter(texts, PREFILTER_PATTERN, lambda t: [t])
            )
            for text in matches
        }
        selected: dict[int, list[Span]] = {row: [] for row in prefiltered}
        candidates = (
            (row, candidate)
            for row, text in prefiltered.items()
            for candidate in find_candidates(text)
        )
        for chunk in batched(candidates, _CANDIDATES_PER_CHUNK):
            margins = self.trees.margins(
                np.array(
                    [features(prefiltered[row], *candidate) for row, candidate in chunk]
                )
            )
            probabilities = 0.5 + 0.5 * np.tanh(
                (self.slope * margins + self.intercept) / 2
            )
            for (row, candidate), probability in zip(chunk, probabilities.tolist()):
                if probability >= self.thresholds[candidate[0]]:
                    selected[row].append((*candidate, False, probability))
        return [
            _merge_spans(prefiltered[row], selected[row]) if row in prefiltered else []
            for row in range(len(texts))
        ]


def _merge_spans(text: str, selected: list[Span]) -> list[Span]:
    """Return all base spans plus the non-overlapping selected spans that cover additional text.

    Overlaps between selected spans are resolved greedily, highest probability first.
    """
    spans = find_base_spans(text)
    base_mask, selected_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in spans:
        base_mask[start:end] = True
    for span in sorted(
        selected, key=lambda span: (-span[4], span[1] - span[2], span[1], span[0])
    ):
        span_slice = slice(span[1], span[2])
        if not selected_mask[span_slice].any():
            selected_mask[span_slice] = True
            if not base_mask[span_slice].all():
                spans.append(span)
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1], span[2]))


def _build_labelled_candidates(annotated_df: DataFrame) -> DataFrame:
    def featurize_candidates(text: str) -> list:
        return [
            (candidate, features(text, *candidate))
            for candidate in find_candidates(text)
        ]

    fields_ddl = "proposed array<struct<span: struct<kind: string, start: int, end: int>, described: array<double>>>"
    candidates_df = expand_struct(
        annotated_df,
        map_texts(
            "text",
            lambda texts: [
                scan_with_prefilter(texts, PREFILTER_PATTERN, featurize_candidates)
            ],
            fields_ddl,
        ),
    )
    held_out = (pmod(F.hash("text"), lit(4)) == 0).alias("held_out")
    span = col("span")
    is_positive = exists(
        "spans",
        lambda gold: (gold.kind == span.kind)
        & (gold.start == span.start)
        & (gold.end == span.end),
    )
    return candidates_df.select(held_out, "spans", inline("proposed")).select(
        "held_out",
        span.kind.alias("kind"),
        coalesce(is_positive, lit(False)).cast("double").alias("label"),
        array_to_vector("described").alias("features"),
    )


def _threshold(buckets: Sequence[Row], min_precision: float) -> float:
    """Return the lowest threshold that reaches ``min_precision`` on held-out candidates, or infinity if none does."""
    for percent in _THRESHOLD_PERCENTS:
        above = [bucket for bucket in buckets if bucket.percent >= percent]
        if above and sum(bucket.true for bucket in above) >= min_precision * sum(
            bucket.proposed for bucket in above
        ):
            return percent / 100
    return np.inf


def train_pii_detector(
    annotated_df: DataFrame,
    max_texts: int = 200_000,
    num_trees: int = 24,
    max_depth: int = 6,
    min_precision: float = 0.98,
) -> PiiDetector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (kind, start, end); null ``spans`` means no PII.

    Up to about ``max_texts`` rows are sampled by hash. Three quarters are used to train the trees. The rest are used to
    calibrate probabilities with Platt scaling and to pick the lowest threshold per kind that reaches ``min_precision``.
    A kind that never reaches it adds no spans. Raises ``ValueError`` unless both splits contain positive and negative
    candidates.
    """
    sample_modulus = max(1, -(-annotated_df.count() // max_texts))
    sample_df = annotated_df.filter(
        pmod(xxhash64("text"), lit(sample_modulus)) == 0
    ).select("text", "spans")
    # Materialise the sample first, since chained Python operators in one task each hold their own worker process.
    with briefly_materialized(sample_df) as materialized_df, briefly_materialized(
        _build_labelled_candidates(materialized_df)
    ) as labelled_df:
        if labelled_df.select("held_out", "label").distinct().count() < 4:
            raise ValueError(
                "The annotated texts hold too few true and false candidates to fit and calibrate on."
            )
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.5,
            seed=0,
            checkpointInterval=-1,
        )
        model = classifier.fit(labelled_df.filter(~col("held_out")))
        margin = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1))
        margins_df = model.transform(labelled_df.filter("held_out")).select(
            "kind", "label", margin.alias("features")
        )
        calibrator = LogisticRegression(regParam=1e-4, tol=1e-4).fit(margins_df)
        percent = floor(100 * vector_to_array("probability")[1]).alias("percent")
        aggregations = F.sum("label").alias("true"), count("*").alias("proposed")
        buckets = (
            calibrator.transform(margins_df)
            .groupBy("kind", percent)
            .agg(*aggregations)
            .collect()
        )
    thresholds = {
        kind: _threshold(
            [bucket for bucket in buckets if bucket.kind == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(
        FlattenedTrees.of(model),
        float(calibrator.coefficients[0]),
        calibrator.intercept,
        thresholds,
    )


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on synthetic texts. It depends on no input data, so it is cached for the session."""
    return train_pii_detector(generate_examples(spark, 12_000))


def find_pii(
    documents: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, ordered by kind as in ``PII_KINDS`` and then by start offset.

    Fixed-pattern matches are always kept, and the detector adds to them. Overlaps between added spans are resolved by
    highest probability, then longest span, then earliest start. A null or empty text has no spans, and long texts are
    not truncated. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    An existing ``spans`` column is replaced.
    """
    return expand_struct(
        documents,
        map_texts(
            text_column, lambda texts: [detector.spans(texts)], f"spans {SPANS_SCHEMA}"
        ),
    )


def redact_pii(
    documents: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace every span that ``find_pii`` detects with ``[KIND]``. Null texts and all other columns are unchanged."""
    redacted = map_texts(
        text_column,
        lambda texts: [redact_batch(texts, detector.spans(texts))],
        "text string",
    ).text
    return documents.withColumn(
        text_column, when(col(text_column).isNotNull(), redacted)
    )
