"""Detect secrets with fixed patterns and randomness tests, using length-aware false discovery rate (FDR) control.

Every long token that is not a plain word is scored by its deviation from randomness. Its p-value is the fraction of
decoys (synthetic identifiers) of the same encoding and length with an equal or lower deviation, using a fitted tail
where decoys are too sparse to count. The Benjamini-Hochberg procedure then sets a threshold per encoding and length
band from all distinct tokens in the corpus. Short tokens, for which the tests have the least power, therefore get the
strictest thresholds in a corpus with many identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from muster.llm.batches import map_texts, scan_with_prefilter
from muster.llm.columns import expand_struct
from muster.llm.randomness import generate_decoys, compute_deviations, infer_encoding
from muster.llm.spans import SPANS_SCHEMA, Span, redact_batch

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")
_BASE_PREFILTER = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{16}"""
)

# Minimum token length of each band. Decoys are generated at this length, where the tests are weakest.
LENGTH_BANDS = (20, 24, 32, 40, 48, 64, 96)
_TOKEN_PATTERN = re.compile(rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}")
_ALPHANUMERIC_PATTERN = re.compile(rf"[A-Za-z0-9]{{{LENGTH_BANDS[0]},}}")

# Deviations are binned. A token in the overflow bin is treated as non-random regardless of the corpus.
_BIN_WIDTH = 0.25
_MAX_BIN = 100
_NUM_DECOYS = 4000

# Number of lowest-deviation (most random-looking) decoys used to fit the p-value tail.
_NUM_TAIL_DECOYS = 100

# Maps (encoding, length band) to the minimum FDR at which each deviation bin is accepted.
DiscoveryRates = Mapping[tuple[str, int], np.ndarray]


def base_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each fixed pattern that meet its minimum length.

    An assignment span covers both the name and the value.
    """
    matches = {
        "assign": (
            match for match in _ASSIGNMENT_PATTERN.finditer(text) if len(match[1]) >= 12
        ),
        "access": _ACCESS_KEY_PATTERN.finditer(text),
        "hex": _HEX_PATTERN.finditer(text),
    }
    return [
        (kind, *match.span(), True, 1.0)
        for kind in BASE_KINDS
        for match in matches[kind]
    ]


def _tokens(text: str) -> list[tuple[int, str, str]]:
    """Return ``(start, token, encoding)`` for long tokens and their long segments, such as a key after a prefix."""
    candidates = []
    for outer in _TOKEN_PATTERN.finditer(text):
        for match in (
            [outer]
            if outer[0].isalnum()
            else [outer, *_ALPHANUMERIC_PATTERN.finditer(text, *outer.span())]
        ):
            token = match[0]
            is_word = token.isalpha() and (token[1:].islower() or token.isupper())
            if (
                not is_word
                and not token.isdigit()
                and (encoding := infer_encoding(token))
            ):
                candidates.append((match.start(), token, encoding))
    return candidates


def _bin_deviations(deviations: np.ndarray) -> np.ndarray:
    return np.minimum(deviations / _BIN_WIDTH, _MAX_BIN).astype(np.int64)


def _score_tokens(texts: pa.Array) -> Iterator[tuple[int, int, str, str, int, int]]:
    """``(row, start, token, encoding, band, step)`` for every token of the texts."""
    tokens_by_row = enumerate(
        scan_with_prefilter(texts, _TOKEN_PATTERN.pattern, _tokens)
    )
    for batch in batched(
        ((row, *token) for row, tokens in tokens_by_row for token in tokens), 8192
    ):
        _, _, values, encodings = zip(*batch)
        for entry, bin_index in zip(
            batch, _bin_deviations(compute_deviations(values, encodings)).tolist()
        ):
            yield *entry, LENGTH_BANDS[
                bisect_right(LENGTH_BANDS, len(entry[2])) - 1
            ], bin_index


@cache
def _estimate_p_values(encoding: str, band: int) -> np.ndarray:
    """Estimate, for each bin, the probability that a human-written token falls in that bin or a lower one.

    Empirical p-values cannot go below ``1 / _NUM_DECOYS``, which is too coarse to detect a rare key among many tokens.
    Near zero the probability follows a power law in the deviation, so the lowest decoys are replaced by a fitted tail
    whose exponent comes from the Hill estimator.
    """
    deviations = np.sort(
        compute_deviations(
            generate_decoys(encoding, band, _NUM_DECOYS), [encoding] * _NUM_DECOYS
        )
    )
    empirical_counts = 1 + np.cumsum(
        np.bincount(_bin_deviations(deviations), minlength=_MAX_BIN + 1)
    )
    tail_cutoff = deviations[_NUM_TAIL_DECOYS]
    bin_ends = np.append(_BIN_WIDTH * np.arange(1, _MAX_BIN + 1), np.inf)
    exponent = 1 / np.log(tail_cutoff / deviations[:_NUM_TAIL_DECOYS]).mean()
    fitted_counts = (1 + _NUM_TAIL_DECOYS) * (bin_ends / tail_cutoff) ** exponent
    return np.where(bin_ends < tail_cutoff, fitted_counts, empirical_counts) / (
        1 + _NUM_DECOYS
    )


def adjust_p_values(p_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Apply the Benjamini-Hochberg adjustment to ascending ``p_values``, given the ``counts`` of tests at each."""
    rates = p_values * counts.sum() / np.maximum(np.cumsum(counts), 1)
    return np.minimum.accumulate(np.minimum(rates, 1)[::-1])[::-1]


def fit_discovery_rates(documents: DataFrame, text: str = "text") -> DiscoveryRates:
    """Fit false discovery rates on the deduplicated tokens of the corpus. Only a histogram is collected."""

    def hash_and_score_tokens(texts: pa.Array) -> list:
        scored_tokens = [[] for _ in range(len(texts))]
        for row, _, token, *histogram_key in _score_tokens(texts):
            scored_tokens[row].append(
                (xxhash.xxh3_64_digest(token.encode()), *histogram_key)
            )
        return [scored_tokens]

    schema = (
        "tested array<struct<token: binary, encoding: string, band: int, step: int>>"
    )
    tokens = documents.select(
        inline(map_texts(text, hash_and_score_tokens, schema).tested)
    ).distinct()
    histograms = defaultdict(lambda: np.zeros(_MAX_BIN + 1))
    for encoding, band, bin_index, count in (
        tokens.groupBy("encoding", "band", "step").count().collect()
    ):
        histograms[encoding, band][bin_index] = count
    return {
        family: adjust_p_values(_estimate_p_values(*family), counts)
        for family, counts in histograms.items()
    }


def _find_secret_spans(
    texts: pa.Array, rates: DiscoveryRates, max_rate: float
) -> list[list[Span]]:
    random_spans = defaultdict(list)
    for row, start, token, encoding, band, bin_index in _score_tokens(texts):
        if (
            bin_index < _MAX_BIN
            and (encoding, band) in rates
            and (rate := rates[encoding, band][bin_index]) <= max_rate
        ):
            random_spans[row].append(
                ("random", start, start + len(token), False, float(1 - rate))
            )
    spans = scan_with_prefilter(texts, _BASE_PREFILTER, base_spans)
    for row, new_spans in random_spans.items():
        sorted_spans = sorted(
            [*spans[row], *new_spans], key=lambda span: (span[1], -span[2], not span[3])
        )
        max_end = 0
        spans[row] = []
        for span in sorted_spans:
            if span[3] or span[2] > max_end:
                spans[row].append(span)
            max_end = max(max_end, span[2])
    return [
        sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for row_spans in spans
    ]


def find_secrets(
    documents: DataFrame, max_discovery_rate: float = 0.05, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected secrets, sorted by start and then by ``KINDS`` order. Scans the texts twice.

    Fixed-pattern matches are always kept. The randomness tests add spans of kind ``random`` that are not contained in
    another span, scored as one minus their FDR. Null or empty texts have no spans, and long texts are never truncated.
    Duplicate rows are preserved and do not affect the thresholds. Empty input gives empty output, and an existing
    ``spans`` column is overwritten.
    """
    rates = fit_discovery_rates(documents, text)
    result = map_texts(
        text,
        lambda texts: [_find_secret_spans(texts, rates, max_discovery_rate)],
        f"spans {SPANS_SCHEMA}",
    )
    return expand_struct(documents, result)


def redact_secrets(
    documents: DataFrame, max_discovery_rate: float = 0.05, text: str = "text"
) -> DataFrame:
    """Replace every span that ``find_secrets`` detects with ``[KIND]``. Null texts and other columns are unchanged."""
    rates = fit_discovery_rates(documents, text)

    def redact(texts: pa.Array) -> list:
        return [
            redact_batch(texts, _find_secret_spans(texts, rates, max_discovery_rate))
        ]

    return documents.withColumn(
        text, when(col(text).isNotNull(), map_texts(text, redact, "text string").text)
    )
