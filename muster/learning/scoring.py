"""Score rows with trained models and compute per-fold validation metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import chain
from operator import truediv
from statistics import pstdev

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
)
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from muster.functions.values import predicted_class
from muster.learning.examples import (
    BLOCK_ROWS,
    INPUTS_COLUMN,
    Examples,
    iter_blocks,
    get_scoring_block_rows,
    encode_inputs,
)
from muster.learning.fits import FitSpec, TrainedModel
from muster.learning.learner import deduplicate_binned_rows
from muster.learning.likeness import partition_by_similarity
from muster.learning.training import train
from muster.learning.trees import (
    TreeEnsemble,
    predict_raw_binned,
    find_unique_bin_patterns,
)
from muster.workspace import spread

_FOLD_COUNTS_SCHEMA = (
    "no bigint, fold bigint, size bigint, positives bigint, right bigint"
)


def score(
    examples: Examples,
    outputs: Mapping[Hashable, Sequence[TrainedModel]],
    *,
    regroup: bool = False,
    packed: bool = False,
) -> Examples:
    """Replace each row's inputs with one positive-class probability per output, in a single pass.

    Each output averages the predictions of its models that held the row out. If no model held the row out, it
    averages its models trained on all rows, falling back to all of its models if there are none.

    ``regroup`` first repartitions by row similarity, which is worth the shuffle when scoring many thousands of trees.
    ``packed`` stores and transfers each row's scores as a single binary value instead of an array.
    """
    models_by_output = [list(models) for models in outputs.values()]
    input_indices = {name: idx for idx, name in enumerate(examples.inputs)}
    passthrough_cols = examples.carried
    block_rows = get_scoring_block_rows(len(input_indices) + len(models_by_output))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x in iter_blocks(batches, block_rows):
            scores = _scores(models_by_output, input_indices, block, x)
            passthrough = block.select(passthrough_cols)
            for start in range(0, block.num_rows, BLOCK_ROWS):
                encoded_scores = encode_inputs(
                    scores[:, start : start + BLOCK_ROWS], packed
                )
                yield passthrough.slice(start, BLOCK_ROWS).append_column(
                    INPUTS_COLUMN, encoded_scores
                )

    scores_type = BinaryType() if packed else ArrayType(DoubleType())
    fields = [
        *(examples.frame.schema[name] for name in passthrough_cols),
        StructField(INPUTS_COLUMN, scores_type),
    ]
    df = (
        partition_by_similarity(examples, chain(*models_by_output), block_rows)
        if regroup
        else spread(examples.frame, examples.row_id)
    )
    return replace(
        examples,
        frame=df.mapInArrow(score_partition, StructType(fields)),
        inputs=tuple(outputs),
    )


def _scores(
    models_by_output: Sequence[Sequence[TrainedModel]],
    input_indices: Mapping[Hashable, int],
    block: pa.RecordBatch,
    x: np.ndarray,
) -> np.ndarray:
    """Return the scores for one block as an array of shape (outputs, rows)."""
    mask_cache = {}
    model_counts = []
    by_steps = defaultdict(list)
    by_sample = defaultdict(list)
    for output_idx, models in enumerate(models_by_output):
        folds_key = tuple((model.fit.split, model.fit.held_out) for model in models)
        if folds_key not in mask_cache:
            mask = _build_scoring_mask([model.fit for model in models], block)
            mask_cache[folds_key] = mask, mask.sum(axis=0)
        model_counts.append(mask_cache[folds_key][1])
        for model, is_scored in zip(models, mask_cache[folds_key][0]):
            if isinstance(model.fit.learner, TreeEnsemble):
                sample_key = (
                    model.fit.seed,
                    model.fit.split,
                    model.fit.held_out,
                    model.fit.learner.max_rows,
                )
                by_sample[sample_key, np.packbits(is_scored).tobytes()].append(
                    (model, output_idx, is_scored)
                )
            else:
                by_steps[id(model.steps), model.fit.inputs].append(
                    (model, output_idx, is_scored)
                )

    # Models that share training steps are evaluated together on all rows; the rest only on the rows they score.
    scores = np.zeros((len(models_by_output), block.num_rows))
    for group in by_steps.values():
        model, output_idx, is_scored = group[0]
        selected_inputs = [input_indices[name] for name in model.fit.inputs]
        if len(group) > 1:
            for start in range(0, block.num_rows, BLOCK_ROWS):
                rows = slice(start, start + BLOCK_ROWS)
                probabilities = model.fit.learner.predict(
                    model.steps, x[selected_inputs, rows]
                )
                for member, output_idx, is_scored in group:
                    scores[output_idx, rows] += (
                        probabilities[member.position] * is_scored[rows]
                    )
        elif len(rows := np.flatnonzero(is_scored)):
            x_subset = np.array([x[idx].take(rows) for idx in selected_inputs])
            scores[output_idx][rows] += model.fit.learner.predict(
                model.steps, x_subset
            )[model.position]
    for group in by_sample.values():
        _add_tree_scores(group, input_indices, x, scores)
    for output_scores, model_count in zip(scores, model_counts):
        output_scores /= model_count
    return scores


def _add_tree_scores(
    group: Sequence[tuple[TrainedModel, int, np.ndarray]],
    input_indices: Mapping[Hashable, int],
    x: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Add the predictions of tree models that score the same rows to ``scores``, in place.

    The rows are binned once and each model is evaluated once. Models trained on the same sample share bin edges
    for a given input, regardless of which other inputs they use.
    """
    if not len(rows := np.flatnonzero(group[0][2])):
        return
    column_indices = {}
    models_by_columns = defaultdict(lambda: defaultdict(list))
    for model, output_idx, _ in group:
        binnings = zip(
            model.fit.inputs, map(np.ndarray.tobytes, model.steps[0]["cuts"])
        )
        models_by_columns[
            tuple(
                column_indices.setdefault(binning, len(column_indices))
                for binning in binnings
            )
        ][model].append(output_idx)
    x_subset = np.array(
        [x[input_indices[name]].take(rows) for name, _ in column_indices]
    )
    all_bins, all_pattern_ids = find_unique_bin_patterns(
        x_subset, np.array([np.frombuffer(cuts) for _, cuts in column_indices])
    )
    for used_columns, outputs_by_model in models_by_columns.items():
        bins = all_bins[list(used_columns)]
        pattern_ids = all_pattern_ids
        if len(used_columns) < len(column_indices):
            unique_indices, inverse_indices = deduplicate_binned_rows(bins)
            bins = bins.take(unique_indices, axis=1)
            pattern_ids = inverse_indices.take(pattern_ids)
        for model, output_indices in outputs_by_model.items():
            probabilities = model.fit.learner.chance(
                predict_raw_binned(model.steps[0], bins)
            ).take(pattern_ids)
            for output_idx in output_indices:
                scores[output_idx][rows] += probabilities


def _build_scoring_mask(fits: Sequence[FitSpec], block: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of shape (fits, rows) marking the rows that each fit scores."""
    held_out = np.array([fit.holds_out(block) for fit in fits])
    is_full_fit = np.array([[not fit.held_out] for fit in fits])
    return np.where(held_out.any(axis=0), held_out, is_full_fit | ~is_full_fit.any())


def train_outputs(
    examples: Examples, outputs: Mapping[Hashable, Sequence[FitSpec]]
) -> dict[Hashable, list[TrainedModel]]:
    """Train the fits of all outputs together and return the models for each output."""
    models = train(examples, (fit for fits in outputs.values() for fit in fits))
    return {name: [models[fit] for fit in fits] for name, fits in outputs.items()}


def train_and_score(
    examples: Examples, outputs: Mapping[Hashable, Sequence[FitSpec]]
) -> Examples:
    """Train the fits of all outputs together, then score every row and materialize the result."""
    return score(examples, train_outputs(examples, outputs)).stored()


@dataclass(frozen=True)
class ValidationResult:
    """Row counts for each non-empty fold: total, positive, and correctly classified at a 0.5 threshold."""

    folds: tuple[int, ...]
    sizes: tuple[int, ...]
    positives: tuple[int, ...]
    right: tuple[int, ...]

    @property
    def accuracies(self) -> tuple[float, ...]:
        return tuple(map(truediv, self.right, self.sizes))

    @property
    def mean(self) -> float:
        """Mean fold accuracy, computed with exact fractions so that equally accurate models tie exactly."""
        return float(sum(map(Fraction, self.right, self.sizes)) / len(self.sizes))

    @property
    def std(self) -> float:
        return pstdev(self.accuracies)


def validate_scores(
    scores: Examples, splits: Mapping[Hashable, str]
) -> dict[Hashable, ValidationResult]:
    """Compute per-fold metrics on the labelled rows. ``splits`` maps each score to evaluate to its fold column."""
    fold_cols = list(dict.fromkeys(splits.values()))
    # Look up fold columns in an array literal so that the generated code stays small for any number of scores.
    fold_col_indices = lit(
        [
            fold_cols.index(splits[name]) if name in splits else 0
            for name in scores.inputs
        ]
    )
    fold_counts_df = (
        scores.labelled.select(
            col(scores.label).alias("label"),
            array(*fold_cols).alias("folds"),
            INPUTS_COLUMN,
        )
        .select("label", "folds", posexplode_outer(INPUTS_COLUMN).alias("no", "score"))
        .groupBy("no", get("folds", get(fold_col_indices, "no")).alias("fold"))
        .agg(
            count("*"),
            F.sum("label"),
            count_if(predicted_class(col("score")) == col("label")),
        )
    )
    return _validations(fold_counts_df, scores.inputs, splits)


def score_and_validate(
    examples: Examples,
    outputs: Mapping[Hashable, Sequence[TrainedModel]],
    splits: Mapping[Hashable, str],
) -> dict[Hashable, ValidationResult]:
    """Compute the result of ``score`` followed by ``validate_scores``, with tasks returning counts instead of scores.

    Every labelled row must have its folds assigned.
    """
    models_by_output = [list(outputs[name]) for name in splits]
    fold_cols = list(splits.values())
    input_indices = {name: idx for idx, name in enumerate(examples.inputs)}
    label_col = examples.label
    has_trees = any(
        isinstance(model.fit.learner, TreeEnsemble)
        for model in chain(*models_by_output)
    )
    block_rows = (
        get_scoring_block_rows(len(input_indices) + len(models_by_output))
        if has_trees
        else BLOCK_ROWS
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(3, np.int64))
        for block, x in iter_blocks(batches, block_rows):
            is_positive = block[label_col].to_numpy() == 1
            is_correct = (
                _scores(models_by_output, input_indices, block, x) >= 0.5
            ) == is_positive
            for output_idx, fold_col in enumerate(fold_cols):
                folds = block[fold_col].to_numpy()
                for fold in block[fold_col].unique().to_pylist():
                    in_fold = folds == fold
                    masks = (
                        in_fold,
                        in_fold & is_positive,
                        in_fold & is_correct[output_idx],
                    )
                    totals[output_idx, fold] += list(map(np.count_nonzero, masks))
        if rows := [(*key, *counts.tolist()) for key, counts in totals.items()]:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                ["no", "fold", "size", "positives", "right"],
            )

    labelled_df = spread(examples.labelled, examples.row_id).select(
        label_col, *dict.fromkeys(fold_cols), INPUTS_COLUMN
    )
    fold_counts_df = (
        labelled_df.mapInArrow(count_partition, _FOLD_COUNTS_SCHEMA)
        .groupBy("no", "fold")
        .sum("size", "positives", "right")
    )
    return _validations(fold_counts_df, list(splits), splits)


def _validations(
    fold_counts_df: DataFrame,
    output_names: Sequence[Hashable],
    requested_names: Iterable[Hashable],
) -> dict[Hashable, ValidationResult]:
    counts = defaultdict(list)
    for output_idx, *fold_counts in fold_counts_df.collect():
        counts[output_names[output_idx]].append(fold_counts)
    return {
        name: ValidationResult(*zip(*sorted(counts[name]))) for name in requested_names
    }


def rank_by_accuracy(accuracies: Mapping[Hashable, float]) -> list[Hashable]:
    """Return the names sorted by descending accuracy; ties keep their input order."""
    return sorted(accuracies, key=lambda name: -accuracies[name])
