"""Check that every type of meta-model trains identically on binary-packed scores and score arrays."""

import numpy as np
import pyarrow as pa
import pytest

from muster.learning.examples import Examples, decode_inputs, encode_inputs
from muster.learning.fits import FitSpec
from muster.learning.linear import KernelSVM, Logistic
from muster.learning.scoring import score, train_outputs
from muster.learning.training import train
from muster.learning.trees import Forest


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_sliced_packed_column_round_trips(kind):
    x = np.random.default_rng(0).normal(size=(3, 10))
    assert (
        decode_inputs(encode_inputs(x, packed=True).cast(kind)[2:7]) == x[:, 2:7]
    ).all()


def test_meta_models_match_on_packed_and_unpacked_scores(spark):
    df = spark.range(400).selectExpr(
        "id", "sin(id) AS a", "cos(3 * id) AS b", "int(sin(id) > cos(7 * id)) AS y"
    )
    examples = Examples.of(df, ["a", "b"], row_id="id", label="y")
    base_models = train_outputs(
        examples, {name: [FitSpec(Logistic(), (name,))] for name in examples.inputs}
    )
    fits = [
        FitSpec(learner, ("a", "b"))
        for learner in (Logistic(), KernelSVM(landmarks=8), Forest(trees=3, depth=2))
    ]
    unpacked, packed = (
        score(examples, base_models, packed=packed).stored() for packed in (False, True)
    )
    assert dict(packed.frame.dtypes)["inputs"] == "binary"
    reference_models = train(unpacked, fits)
    x = np.random.default_rng(0).random((2, 50))
    for fit, model in train(packed, fits).items():
        actual, expected = (
            fit.learner.predict(steps, x)
            for steps in (model.steps, reference_models[fit].steps)
        )
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
