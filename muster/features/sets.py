"""Named feature sets and helpers for building variants of them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from muster.operators.target_encoding import TargetEncoding

NUMERIC_FEATURES = (
    "age",
    "fare",
    "sibsp",
    "parch",
    "family_size",
    "ticket_freq",
    "log_fare",
)
CATEGORICAL_FEATURES = (
    "pclass",
    "sex",
    "embarked",
    "title",
    "is_alone",
    "has_cabin",
    "cabin_deck",
    "family_size_group",
    "age_group",
    "pclass_sex",
)

# Derived features that are available to experiments but not part of any named set.
OPTIONAL_NUMERIC_FEATURES = (
    "age_pclass",
    "fare_per_person",
    "log_fare_per_person",
    "surname_freq",
)
OPTIONAL_CATEGORICAL_FEATURES = ("is_child", "is_mother")

_KNOWN_FEATURES = (
    *NUMERIC_FEATURES,
    *OPTIONAL_NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
    *OPTIONAL_CATEGORICAL_FEATURES,
)

SEX_SURNAME_ENCODING = TargetEncoding("sex_surname", 3)
TICKET_ENCODING = TargetEncoding("ticket", 5)
TICKET_PREFIX_ENCODING = TargetEncoding("ticket_prefix", 3)
AGE_SEX_ENCODING = TargetEncoding("age_sex", 3)
PCLASS_SEX_ENCODING = TargetEncoding("pclass_sex", 3)

SMOOTHED_ENCODINGS = (SEX_SURNAME_ENCODING, TICKET_ENCODING)
UNSMOOTHED_ENCODINGS = (TargetEncoding("surname"), TargetEncoding("ticket"))
COARSE_ENCODINGS = (TICKET_PREFIX_ENCODING, AGE_SEX_ENCODING, PCLASS_SEX_ENCODING)

# Candidate smoothing strengths for the grid search.
SURNAME_SMOOTHING_STRENGTHS = (1, 2, 3, 5, 7, 10)
TICKET_SMOOTHING_STRENGTHS = (1, 3, 5, 7, 10)


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features to scale, then categorical features to encode, plus out-of-fold target encodings."""

    features: tuple[str, ...]
    encodings: tuple[TargetEncoding, ...] = SMOOTHED_ENCODINGS

    def __post_init__(self) -> None:
        _validate_feature_names(self.features, _KNOWN_FEATURES)
        object.__setattr__(
            self, "features", tuple(dict.fromkeys((*self.numeric, *self.categorical)))
        )
        object.__setattr__(self, "encodings", tuple(dict.fromkeys(self.encodings)))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in self.features
            if name in (*NUMERIC_FEATURES, *OPTIONAL_NUMERIC_FEATURES)
        )

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.numeric)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature matrix columns used as model inputs."""
        return (*self.features, *(encoding.full_name for encoding in self.encodings))

    def plus(self, *additions: str | TargetEncoding) -> FeatureSet:
        features = [item for item in additions if isinstance(item, str)]
        encodings = [item for item in additions if isinstance(item, TargetEncoding)]
        return FeatureSet((*self.features, *features), (*self.encodings, *encodings))

    def without(self, *features: str) -> FeatureSet:
        _validate_feature_names(features, self.features)
        return replace(
            self, features=tuple(name for name in self.features if name not in features)
        )

    def smoothed(self, k_surname: int, k_ticket: int) -> FeatureSet:
        """Return a copy whose encodings are ``sex_surname`` and ``ticket`` with the given smoothing strengths."""
        return replace(
            self,
            encodings=(
                replace(SEX_SURNAME_ENCODING, strength=k_surname),
                replace(TICKET_ENCODING, strength=k_ticket),
            ),
        )

    def __or__(self, other: FeatureSet) -> FeatureSet:
        return self.plus(*other.features, *other.encodings)


def _validate_feature_names(names: tuple[str, ...], known: tuple[str, ...]) -> None:
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(f"Unknown features {unknown}; choose from {list(known)}.")


WIDE_FEATURE_SET = FeatureSet((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
UNENCODED_FEATURE_SET = replace(WIDE_FEATURE_SET, encodings=())
MINIMAL_FEATURE_SET = FeatureSet(
    ("age", "fare", "family_size", "pclass", "sex", "title", "has_cabin", "pclass_sex")
)
LEAN_FEATURE_SET = MINIMAL_FEATURE_SET.without("family_size")
FINAL_FEATURE_SET = MINIMAL_FEATURE_SET.plus("cabin_deck", "family_size_group")

FEATURE_SETS_BY_NAME = {
    "wide": WIDE_FEATURE_SET,
    "minimal": MINIMAL_FEATURE_SET,
    "lean": LEAN_FEATURE_SET,
    "final": FINAL_FEATURE_SET,
}


def resolve(features: FeatureSet | str) -> FeatureSet:
    """Look up a feature set by name, or return a ``FeatureSet`` unchanged."""
    if isinstance(features, FeatureSet):
        return features
    if features not in FEATURE_SETS_BY_NAME:
        raise ValueError(
            f"Unknown feature set {features!r}; choose from {list(FEATURE_SETS_BY_NAME)}."
        )
    return FEATURE_SETS_BY_NAME[features]
