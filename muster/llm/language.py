"""Language identification: pick the character model with the lowest cross-entropy and reject out-of-distribution text.

Rejection is calibrated on labelled texts held out from an initial fit. For each language's model, texts in that
language are the in-distribution examples, and texts in the other languages serve as a proxy for unseen languages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from muster.llm.batches import map_texts
from muster.llm.columns import text_or_empty, expand_struct
from muster.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
    symbol_table,
)
from muster.workspace import briefly_materialized

UNDETERMINED_LANGUAGE = "und"

# Resolution and range of the cross-entropy histogram used for calibration. Larger values go into the last bin.
_BINS_PER_BIT = 32
_NUM_BINS = 20 * _BINS_PER_BIT

# Assumed cross-entropy of out-of-distribution text when there is no other language to estimate it from.
_FOREIGN_BITS = 12.0
_MIN_VARIANCE = 0.25


@dataclass(frozen=True)
class Calibration:
    """Per-language calibration: log odds are ``slope * (even_bits - bits)``; text above ``max_bits`` is rejected."""

    even_bits: float = _FOREIGN_BITS
    slope: float = 1.0
    max_bits: float = math.inf

    @classmethod
    def fit(
        cls,
        target_hist: np.ndarray,
        other_hist: np.ndarray,
        max_false_rejections: float,
    ) -> Calibration:
        """Fit a linear discriminant to the cross-entropy histograms of the target language and all other languages.

        The rejection threshold is raised as needed to keep the false rejection rate within ``max_false_rejections``.
        """
        if not target_hist.any():
            return cls()
        bits = np.arange(len(target_hist)) / _BINS_PER_BIT
        other_hist = other_hist if other_hist.any() else bits == _FOREIGN_BITS
        target_mean = np.average(bits, weights=target_hist)
        other_mean = np.average(bits, weights=other_hist)
        variance = (
            np.average((bits - target_mean) ** 2, weights=target_hist)
            + np.average((bits - other_mean) ** 2, weights=other_hist)
        ) / 2
        quantile = bits[
            np.searchsorted(
                np.cumsum(target_hist), (1 - max_false_rejections) * target_hist.sum()
            )
        ]
        midpoint = (target_mean + other_mean) / 2
        return cls(
            float(midpoint),
            float(max(other_mean - target_mean, 0) / max(variance, _MIN_VARIANCE)),
            float(max(midpoint, quantile)),
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier: the symbol lookup table plus a character model and calibration per language."""

    order: int
    symbols: np.ndarray
    models: Mapping[str, CharacterModel]
    calibrations: Sequence[Calibration]

    def verdict(self, text: str) -> Column:
        """Return a struct of the prediction columns that ``identify_language`` adds."""
        if not self.models:
            return struct(
                lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
                lit(0.0).alias("score"),
                lit(None).cast("double").alias("bits_per_char"),
                text_or_empty(text).rlike(r"\p{L}").alias("accepted"),
            )
        languages = np.array([*self.models, UNDETERMINED_LANGUAGE], object)
        even_bits, slope, max_bits = np.array(
            [(c.even_bits, c.slope, c.max_bits) for c in self.calibrations]
        ).T

        def predict_batch(texts: pa.Array) -> list:
            entropies = compute_cross_entropies(
                texts, list(self.models.values()), self.order, self.symbols
            )
            no_letters = np.isnan(entropies[:, 0])
            best = entropies.argmin(axis=1)
            odds = np.exp(
                np.clip(slope * (even_bits - np.nan_to_num(entropies)), -500, 500)
            )
            row_indices = np.arange(len(best))
            bits = entropies[row_indices, best]
            score = odds[row_indices, best] / (1 + odds.sum(axis=1))
            predictions = languages[np.where(no_letters, -1, best)]
            return [
                predictions,
                np.where(no_letters, 0, score),
                pa.array(bits, mask=no_letters),
                bits <= max_bits[best],
            ]

        return map_texts(
            text,
            predict_batch,
            "lang_pred string, score double, bits_per_char double, accepted boolean",
        )


def _calibrate(
    holdout_df: DataFrame,
    models: Mapping[str, CharacterModel],
    order: int,
    max_false_rejections: float,
) -> dict[str, Calibration]:
    if not models:
        return {}
    symbol_map = symbol_table()

    def score_batch(texts: pa.Array) -> list:
        return [
            list(
                compute_cross_entropies(texts, list(models.values()), order, symbol_map)
            )
        ]

    scored_df = expand_struct(
        holdout_df, map_texts("text", score_batch, "entropies array<double>")
    )
    entropies_df = scored_df.select(
        "language", posexplode("entropies").alias("model", "bits")
    ).filter(~isnan("bits"))
    is_other_language = lit(list(models))[col("model")] != col("language")
    bin_index = least(ceil(col("bits") * _BINS_PER_BIT), lit(_NUM_BINS))
    *indices, counts = (
        c.to_numpy()
        for c in entropies_df.groupBy("model", is_other_language.cast("int"), bin_index)
        .count()
        .toArrow()
    )
    histograms = np.zeros((len(models), 2, _NUM_BINS + 1))
    histograms[tuple(indices)] = counts
    return {
        language: Calibration.fit(*hist_pair, max_false_rejections)
        for language, hist_pair in zip(models, histograms)
    }


def train_language_identifier(
    documents: DataFrame,
    label: str = "lang",
    text: str = "text",
    order: int = 4,
    max_grams: int = 1_000_000,
    hold_back_one_in: int = 8,
    max_false_rejections: float = 0.005,
) -> LanguageIdentifier:
    """Train a model for every language that has labelled text with letters, skipping rows with a null label or text.

    ``order`` is the maximum n-gram length (at least 2), and ``max_grams`` caps the combined size of all models. The
    holdout set is selected by text hash, so duplicates land in the same split; the final models train on both splits.
    At most a fraction ``max_false_rejections`` of a language's holdout texts would be rejected. Rejection is disabled
    for languages without holdout texts.
    """
    holdout_flag = (pmod(xxhash64(text), lit(hold_back_one_in)) == 0).cast("long")
    labelled_df = documents.dropna(subset=[label, text]).select(
        col(label).cast("string").alias("language"),
        holdout_flag.alias("part"),
        text_or_empty(text).alias("text"),
    )
    with briefly_materialized(count_ngrams(labelled_df, order)) as counts_df:
        initial_models = estimate_models(counts_df.filter("part = 0"), order, max_grams)
        calibrations = _calibrate(
            labelled_df.filter("part = 1"), initial_models, order, max_false_rejections
        )
        models = estimate_models(counts_df, order, max_grams)
    return LanguageIdentifier(
        order,
        symbol_table(),
        models,
        [calibrations.get(language, Calibration()) for language in models],
    )


def identify_language(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, ``bits_per_char`` and an ``accepted`` flag.

    Predictions use only the text, which is never truncated. Ties go to the first language in sort order. Text that is
    null or has no letters is labelled ``und`` with score 0 and rejected. If the identifier has no models, all texts are
    labelled ``und`` and those containing a letter are accepted. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    return expand_struct(documents, identifier.verdict(text))


def filter_identified_documents(
    documents: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Return the documents that ``identify_language`` accepts, leaving the schema unchanged."""
    return documents.filter(identifier.verdict(text).accepted)
