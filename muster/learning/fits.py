"""Training specifications and the models trained from them."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from muster.learning.learner import Learner, TrainingState
from muster.operators.folds import fold_column_name
from muster.settings import FOLDS, SEED


@dataclass(frozen=True)
class FitSpec:
    """Specification of a model to train and its training rows.

    Training uses all labelled rows or, if ``split`` names a fold column, those with an assigned fold that is not in
    ``held_out``. A tree model samples up to ``max_rows`` of these rows.
    """

    learner: Learner
    inputs: tuple[Hashable, ...]
    seed: int = SEED
    split: str | None = None
    held_out: tuple[int, ...] = ()

    def holds_out(self, block: pa.RecordBatch) -> np.ndarray:
        return self._fold_is_among(block, self.held_out)

    def trains_on(self, block: pa.RecordBatch) -> np.ndarray:
        return ~self._fold_is_among(block, (-1, *self.held_out))

    @property
    def training_condition(self) -> str:
        """The SQL predicate equivalent to ``trains_on``."""
        excluded_folds = ", ".join(map(str, (-1, *self.held_out)))
        return (
            "true"
            if self.split is None
            else f"coalesce(`{self.split}`, -1) NOT IN ({excluded_folds})"
        )

    def _fold_is_among(
        self, block: pa.RecordBatch, folds: tuple[int, ...]
    ) -> np.ndarray:
        mask = np.zeros(block.num_rows, bool)
        if self.split is not None:
            column = block[self.split]
            fold_ids = (
                column.fill_null(-1) if column.null_count else column
            ).to_numpy()
            for fold in folds:
                mask |= fold_ids == fold
        return mask


@dataclass(frozen=True, eq=False)
class TrainedModel:
    """A trained model, stored at index ``position`` within training states (``steps``) that other fits may share."""

    fit: FitSpec
    steps: Sequence[TrainingState]
    position: int = 0

    def importances(self) -> dict[Hashable, float]:
        """Return the learner's feature importances by input, or an empty dict if it provides none."""
        values = self.fit.learner.importances(self.steps)
        return (
            {}
            if values is None
            else dict(zip(self.fit.inputs, values[self.position].tolist()))
        )


def build_fold_fits(
    learner: Learner,
    inputs: Sequence[Hashable],
    seed: int = SEED,
    split: str | None = None,
    folds: int = FOLDS,
) -> list[FitSpec]:
    """Build one ``FitSpec`` per held-out fold of ``split``, which defaults to the fold column of ``seed``.

    ``{split}`` and ``{fold}`` placeholders in input names are replaced with each fit's split and held-out fold.
    """
    split = split or fold_column_name(seed)

    def resolve_inputs(fold: int) -> tuple[Hashable, ...]:
        return tuple(
            name.format(split=split, fold=fold) if isinstance(name, str) else name
            for name in inputs
        )

    return [
        FitSpec(learner, resolve_inputs(fold), seed, split, (fold,))
        for fold in range(folds)
    ]
