"""Tests for what a release check materializes and how its fits select training and held-out rows."""

import pyarrow as pa
import pytest

from muster.learning.fits import FitSpec
from muster.learning.linear import Logistic


@pytest.mark.parametrize("folds", [[0, 1, 2, 1], [0, None, 2, 1]])
@pytest.mark.parametrize("held_out", [(), (1,), (0, 2)])
def test_fit_row_masks_with_and_without_null_folds(folds, held_out):
    fit = FitSpec(Logistic(), (), 0, "fold", held_out)
    batch = pa.record_batch({"fold": pa.array(folds, pa.int32())})
    assert fit.holds_out(batch).tolist() == [fold in held_out for fold in folds]
    assert fit.trains_on(batch).tolist() == [
        fold not in (None, *held_out) for fold in folds
    ]
