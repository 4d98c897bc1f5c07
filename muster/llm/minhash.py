"""Compute shingle sets and MinHash signatures, and compare documents within a bounded-size block."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from muster.llm.batches import factorize, map_texts, lengths_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 512
BYTES_PER_MINHASH = 2


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Texts match if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    A shingle is an n-gram of ``shingle_words`` words, stored as a 64-bit hash. Text is ASCII-lowercased and split on
    ASCII whitespace. A text with fewer words yields one shingle, and a text with no words yields none. With the
    default bands, the false negative rate is 3 in a million at exactly 80% similarity, and under 1 in 100 million
    at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def sketch(self, text: str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and the ``signature``."""

        def compute_fields(texts: pa.Array) -> list:
            shingle_sets = self._shingle_sets(texts)
            return [
                list(map(len, shingle_sets)),
                list(map(xxhash.xxh3_128_digest, shingle_sets)),
                self._signatures(shingle_sets),
            ]

        return map_texts(
            text,
            compute_fields,
            "n_shingles long, fingerprint binary, signature binary",
        )

    def full_set(self, text: str) -> Column:
        """Return a struct of ``n_shingles``, the ``signature`` and the full set of ``shingles``."""

        def compute_fields(texts: pa.Array) -> list:
            shingle_sets = self._shingle_sets(texts)
            return [
                list(map(len, shingle_sets)),
                self._signatures(shingle_sets),
                [shingles.view(np.int64) for shingles in shingle_sets],
            ]

        return map_texts(
            text,
            compute_fields,
            "n_shingles long, signature binary, shingles array<long>",
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        vocabulary, codes, row_indices = split_words(pc.ascii_lower(texts))
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_counts = np.bincount(row_indices, minlength=len(texts))
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        padded = np.zeros(len(codes) + (len(texts) + 1) * width, np.uint64)
        padded[np.arange(len(codes)) + row_indices * width] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), "u8"
        )[codes]
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = (hashes ^ hashes >> np.uint64(29)) * _HASH_MULTIPLIER + padded[
                shift : shift - width
            ]
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(hashes[start : start + count])
            for start, count in zip(
                lengths_to_offsets(word_counts + width), shingle_counts
            )
        )
        return [
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            for shingles in sorted_shingles
        ]

    def _signatures(self, shingle_sets: list[np.ndarray]) -> list[bytes]:
        """Compute signatures from multiply-add hashes modulo 2**64, keeping 16 distinguishing bits of each minimum."""
        num_hashes = self.bands * self.band_rows
        multipliers, increments = (
            np.random.PCG64(self.seed)
            .random_raw(2 * num_hashes)
            .reshape(2, num_hashes, 1)
        )
        multipliers |= np.uint64(1)
        signatures = []
        for shingles in shingle_sets:
            min_hashes = np.full(num_hashes, np.iinfo(np.uint64).max, np.uint64)
            for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                hashes = multipliers * shingles[start : start + _SHINGLES_PER_CHUNK]
                hashes += increments
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            signatures.append((min_hashes >> np.uint64(16)).astype("<u2").tobytes())
        return signatures

    def join_similar(self, block: pa.Table, labels: np.ndarray) -> np.ndarray:
        """Merge the cluster ``labels`` of similar rows in a block of full shingle sets.

        Rows that already share a label are skipped. Other pairs are prefiltered by signature: exact Jaccard similarity
        is computed only if their number of matching hashes is no more than five standard deviations below the number
        expected at the threshold.
        """
        num_hashes = self.bands * self.band_rows
        threshold = self.min_percent / 100
        min_matching_hashes = num_hashes * threshold - 5 * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        signatures = np.frombuffer(
            b"".join(block["signature"].to_pylist()), "<u2"
        ).reshape(-1, num_hashes)
        set_sizes = block["n_shingles"].to_numpy()
        shingles = factorize(pc.list_flatten(block["shingles"]).to_numpy())
        offsets = lengths_to_offsets(set_sizes)
        labels = labels.copy()
        in_current_row = np.zeros(len(shingles), bool)
        for row in range(len(labels) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = candidates[
                np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
                >= min_matching_hashes
            ]
            if not len(candidates):
                continue
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            start = candidates[0]
            stop = candidates[-1] + 1
            in_current_row[row_shingles] = True
            is_shared = in_current_row[shingles[offsets[start] : offsets[stop]]]
            in_current_row[row_shingles] = False
            intersection_sizes = np.add.reduceat(
                is_shared, offsets[start:stop] - offsets[start], dtype=np.int64
            )[candidates - start]
            similar_rows = candidates[
                100 * intersection_sizes
                >= self.min_percent
                * (set_sizes[row] + set_sizes[candidates] - intersection_sizes)
            ]
            if len(similar_rows):
                labels[np.isin(labels, labels[similar_rows])] = labels[row]
        return labels
