"""Character n-gram models with interpolated Kneser-Ney smoothing.

Counting and smoothing run in Spark; tasks score text by looking up n-grams in sorted hash arrays. Text is normalized
to lowercase Unicode letters and marks, with a single space after each run of them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    log2,
    map_from_arrays,
    struct,
    substring,
)

from muster.llm.batches import (
    factorize,
    limit_batch_size,
    lengths_to_offsets,
    iter_slices,
)
from muster.workspace import briefly_materialized

MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Unicode has no letters beyond the first four planes. The second constant approximates the models' alphabet size.
_MAX_CODE_POINT = 0x3FFFF
_SYMBOLS_PER_CHUNK = 1 << 17


@cache
def symbol_table() -> np.ndarray:
    """Return a lookup table that maps each code point to its normalized symbol."""
    characters = map(chr, range(_MAX_CODE_POINT + 1))
    return np.array(
        [
            (
                ord(c.lower()[0])
                if unicodedata.category(c)[0] in "LM"
                else _SPACE_CODE_POINT
            )
            for c in characters
        ],
        "<u4",
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of a symbol matrix. Leading zeros do not affect the hash, so shorter n-grams can be left-padded."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


def _extract_ngrams(
    texts: pa.Array, order: int, symbol_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows, the index of the n-gram ending at each symbol, and symbol counts by text."""
    code_points = np.frombuffer(
        " ".join([*texts.to_numpy(zero_copy_only=False), ""]).encode("utf-32-le"), "<u4"
    )
    symbols = symbol_map.take(code_points, mode="clip")
    keep_mask = symbols != _SPACE_CODE_POINT
    keep_mask[1:] |= symbols[:-1] != _SPACE_CODE_POINT
    lengths = np.add.reduceat(
        keep_mask,
        lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[:-1],
        dtype=np.int64,
    )
    # Left-pad each text with spaces to provide its initial context.
    starts = lengths_to_offsets(lengths)
    windows = sliding_window_view(
        np.insert(symbols[keep_mask], np.repeat(starts, order), _SPACE_CODE_POINT),
        order,
    )[1:]
    boundary_indices = (starts[1:] + order * np.arange(len(lengths)))[
        :, None
    ] + np.arange(order)
    valid_mask = np.ones(len(windows), bool)
    valid_mask[boundary_indices] = False
    codes = factorize(_hash_ngrams(windows)[valid_mask])
    unique_indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    unique_indices[codes] = np.flatnonzero(valid_mask)
    return windows[unique_indices], codes, lengths


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model stored as parallel arrays sorted by ``hashes``.

    For each hashed string, ``shares`` holds its discounted probability as an n-gram and ``leftovers`` holds its backoff
    weight as a context.
    """

    hashes: np.ndarray
    shares: np.ndarray
    leftovers: np.ndarray

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last symbol given the preceding symbols."""
        probabilities = np.full(len(ngrams), 1 / _SYMBOLS_PER_CHUNK)
        for start in reversed(range(ngrams.shape[1])):
            backoff_weights = self._find(self.leftovers, ngrams[:, start:-1], 1.0)
            probabilities = (
                self._find(self.shares, ngrams[:, start:], 0.0)
                + backoff_weights * probabilities
            )
        return -np.log2(probabilities)

    def _find(
        self, values: np.ndarray, ngrams: np.ndarray, default: float
    ) -> np.ndarray:
        query_hashes = _hash_ngrams(ngrams)
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(self.hashes[indices] == query_hashes, values[indices], default)


def compute_cross_entropies(
    texts: pa.Array,
    models: Sequence[CharacterModel],
    order: int,
    symbol_map: np.ndarray,
) -> np.ndarray:
    """Return a (texts, models) matrix of cross-entropies in bits per symbol, with NaN for texts without letters."""
    ngrams, codes, lengths = _extract_ngrams(texts, order, symbol_map)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    entropies = np.full((len(texts), len(models)), np.nan)
    if len(codes):
        is_letter = np.strings.isalpha(ngrams[:, -1].copy().view("<U1"))
        symbol_counts = np.where(
            np.logical_or.reduceat(is_letter[codes], starts),
            lengths[lengths > 0],
            np.nan,
        )
        for i, model in enumerate(models):
            entropies[lengths > 0, i] = (
                np.add.reduceat(model.bits(ngrams)[codes], starts) / symbol_counts
            )
    return entropies


def count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams by language and integer ``part``. Expects non-null ``language``, ``part`` and ``text`` columns."""
    limit_batch_size()
    symbol_map = symbol_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                [batch["language"], batch["part"], np.arange(len(batch))],
                ["language", "part", "row"],
            )
            for group in (
                indexed_keys.group_by(["language", "part"], False)
                .aggregate([("row", "list")])
                .to_pylist()
            ):
                texts = batch["text"].take(group["row_list"])
                for row_slice in iter_slices(texts):
                    ngrams, codes, _ = _extract_ngrams(
                        texts[row_slice], order, symbol_map
                    )
                    key_columns = [
                        pa.repeat(group[name], len(ngrams))
                        for name in ("language", "part")
                    ]
                    columns = [
                        *key_columns,
                        pa.array(ngrams.view(f"<U{order}").ravel(), pa.string()),
                        np.bincount(codes),
                    ]
                    yield pa.record_batch(
                        columns, names=["language", "part", "gram", "count"]
                    )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "language string, part long, gram string, count long"
    )
    return partial_counts_df.groupBy("language", "part", "gram").agg(
        F.sum("count").alias("count")
    )


def _compute_adjusted_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for lower orders.

    ``total`` sums the counts over an n-gram's context; each window partition has at most one row per symbol.
    ``level`` is the count's log-scale bucket.
    """
    highest_order_df = counts_df.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    suffixes_df = highest_order_df.select(
        "language", explode(suffixes).alias("longer")
    ).distinct()
    lower_order_df = suffixes_df.groupBy(
        "language", substring("longer", 2, order).alias("gram")
    ).count()
    context_window = Window.partitionBy("language", left("gram", length("gram") - 1))
    return highest_order_df.union(lower_order_df).withColumns(
        {
            "total": F.sum("count").over(context_window),
            "size": length("gram"),
            "level": F.round(4 * log2("count")),
        }
    )


def _estimate_discounts(histogram: Sequence[Row], order: int) -> np.ndarray:
    """Compute Ney's discount estimate per order from the n-grams seen once and twice, clipped away from 0 and 1."""
    count_of_counts = Counter(
        {(row.size, row.level): row["count"] for row in histogram}
    )
    n1, n2 = (
        np.array([count_of_counts[size, level] for size in range(order + 1)])
        for level in (0, 4)
    )
    return np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9)


def _find_pruning_threshold(histogram: Sequence[Row], max_grams: int) -> float:
    """Return the lowest level such that at most ``max_grams`` n-grams are at or above it."""
    budget = max_grams
    for row in sorted(histogram, key=lambda row: -row.level):
        budget -= row["count"]
        if budget < 0:
            return row.level + 1
    return 0.0


def _find_pruning_thresholds_by_order(
    histogram: Sequence[Row], order: int, max_grams: int
) -> list[float]:
    """Return the minimum level to keep for each order from 1 up. Each order gets the budget left by lower orders.

    Counts are not comparable across orders: highest-order counts grow with the corpus, while continuation counts grow
    only with the alphabet.
    """
    budget, thresholds = max_grams, []
    for size in range(1, order + 1):
        bins = [row for row in histogram if row.size == size]
        thresholds.append(_find_pruning_threshold(bins, budget))
        budget -= sum(row["count"] for row in bins if row.level >= thresholds[-1])
    return thresholds


def _build_character_model(
    ngram_table: pa.Table, discounts: np.ndarray, order: int
) -> CharacterModel:
    padded = "".join(pc.utf8_lpad(ngram_table["gram"], order, "\0").to_pylist())
    ngrams = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, order)
    probs = (
        ngram_table["count"].to_numpy() - discounts[ngram_table["size"].to_numpy()]
    ) / ngram_table["total"].to_numpy()
    all_hashes = np.concatenate(
        [_hash_ngrams(ngrams), _hash_ngrams(ngrams[:, :-1]), np.zeros(1, np.uint64)]
    )
    hashes, inverse = np.unique(all_hashes, return_inverse=True)
    ngram_probs, context_mass = (
        np.bincount(indices, probs, len(hashes))
        for indices in np.split(inverse[:-1], 2)
    )
    return CharacterModel(
        hashes,
        ngram_probs.astype(np.float32),
        np.maximum(1 - context_mass, 1e-15).astype(np.float32),
    )


def estimate_models(
    counts_df: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Estimate one smoothed model per language from the output of ``count_ngrams``, sorted by language.

    Statistics are computed over all n-grams. The models are then pruned to ``max_grams`` n-grams in total, preferring
    lower orders and, within an order, higher counts. Pruned probability mass backs off to shorter contexts. This bounds
    the data collected to the driver and sent to tasks.
    """
    with briefly_materialized(_compute_adjusted_counts(counts_df, order)) as ngrams_df:
        bins_df = ngrams_df.groupBy("language", "size", "level").count()
        histograms_df = bins_df.groupBy("language").agg(
            collect_list(struct("size", "level", "count"))
        )
        histograms = dict(histograms_df.orderBy("language").take(MAX_LANGUAGES + 1))
        if len(histograms) > MAX_LANGUAGES:
            raise ValueError(
                f"There are more than {MAX_LANGUAGES} different language labels."
            )
        if not histograms:
            return {}
        thresholds = [
            _find_pruning_thresholds_by_order(
                histogram, order, max_grams // len(histograms)
            )
            for histogram in histograms.values()
        ]
        min_level = map_from_arrays(lit(list(histograms)), lit(thresholds))[
            col("language")
        ][col("size") - 1]
        ngram_table = (
            ngrams_df.filter(col("level") >= min_level).toArrow().sort_by("gram")
        )
    return {
        language: _build_character_model(
            ngram_table.filter(pc.field("language") == language),
            _estimate_discounts(histogram, order),
            order,
        )
        for language, histogram in histograms.items()
    }
