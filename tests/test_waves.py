"""Tests for how stacking runs are grouped into batches and which base models each batch trains."""

from itertools import product
from muster.learning.linear import Logistic
from muster.learning.stacking import StackSpec, StackRunner


def test_runs_sharing_base_models_are_batched_together(monkeypatch):
    stacks = [StackSpec((name,), (Logistic(),), Logistic()) for name in "abcdef"]
    requested_runs = list(
        product(
            [*stacks, StackSpec(("a",), (Logistic(), Logistic(2)), Logistic())],
            range(10),
        )
    )
    batches = []
    monkeypatch.setattr(
        StackRunner, "_run_wave", lambda _, batch: batches.append(batch)
    )
    StackRunner(None).run(requested_runs)
    base_models_per_batch = [
        {
            (learner, stack.inputs, seed)
            for stack, seed in batch
            for learner in stack.base
        }
        for batch in batches
    ]
    assert list(map(len, batches)) == [35, 35] and set().union(*batches) == set(
        requested_runs
    )
    assert not base_models_per_batch[0] & base_models_per_batch[1]
