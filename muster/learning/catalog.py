"""Named models and their default hyperparameters. Jobs accept a catalog of this form as a parameter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from types import MappingProxyType

from muster.learning.learner import Learner
from muster.learning.linear import KernelSVM, Logistic
from muster.learning.trees import Boosting, Forest, TreeEnsemble

Catalog = Mapping[str, Learner]

_LEAFWISE_BOOSTING = Boosting(
    trees=500, leaves=31, rate=0.05, row_share=0.8, feature_share=0.8, min_leaf=20
)

CATALOG: Catalog = MappingProxyType(
    {
        "logistic": Logistic(c=1.0),
        "forest": Forest(trees=300, depth=8, min_split=10),
        "boost": Boosting(trees=200, depth=4, rate=0.1),
        "boost_sampled": Boosting(
            trees=500, depth=4, rate=0.05, row_share=0.8, feature_share=0.8, l2=1.0
        ),
        "boost_leafy": _LEAFWISE_BOOSTING,
        "svm": KernelSVM(c=1.0),
        "boost_slow": replace(_LEAFWISE_BOOSTING, trees=569, rate=0.01),
        "boost_slow_33": replace(_LEAFWISE_BOOSTING, trees=569, rate=0.01, leaves=33),
        "boost_deep": Boosting(trees=500, depth=6, rate=0.05, l2=3.0),
        "meta_c1": Logistic(c=1.0),
        "meta_c01": Logistic(c=0.1),
        "meta_c005": Logistic(c=0.05),
        "meta_c001": Logistic(c=0.01),
        "meta_forest": Forest(trees=100, depth=3),
        "meta_boost": Boosting(trees=100, depth=2, rate=0.1),
    }
)

# The models that are compared, saved and used for ensemble voting. Their order breaks ties.
BASE_MODELS = ("logistic", "forest", "boost", "boost_sampled", "boost_leafy", "svm")
TREE_MODELS = ("forest", "boost", "boost_sampled", "boost_leafy")

# The base models of the seed-averaged stacking ensemble.
STACK_MODELS = ("logistic", "forest", "boost", "boost_sampled", "boost_slow")


def with_max_rows(catalog: Catalog, max_rows: int) -> Catalog:
    """Return a copy of the catalog in which tree models train on at most ``max_rows`` labelled rows per fit."""
    return {
        name: (
            replace(learner, max_rows=max_rows)
            if isinstance(learner, TreeEnsemble)
            else learner
        )
        for name, learner in catalog.items()
    }


def select_learners(catalog: Catalog, names: Iterable[str]) -> dict[str, Learner]:
    return {name: catalog[name] for name in names}
