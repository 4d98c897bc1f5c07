"""Compute leaf indices for a block of rows. Row sets are stored as bitsets, so a split routes 64 rows at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from muster.learning.growth import NO_SPLIT
from muster.learning.learner import TrainingState

# Trees are traversed in batches, sized so that one bitset per tree totals about this many words and fits in cache.
_WORDS_PER_CHUNK = 1 << 13

# The bit swaps that transpose 8x8 bit matrices, as (shift, mask of the lower bits in each pair).
_BIT_TRANSPOSE_STEPS = (
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)

# Trees whose leaf indices need at most this many bits are packed into a shared byte.
_BUNDLED_BITS = 4

_SPLIT_FIELDS = ("leaf", "input", "cut")


def prune_trees(model: TrainingState, bins: np.ndarray) -> TrainingState:
    """Prune branches outside these rows' bin ranges and sort the trees smallest first. Valid for these rows only."""
    (n_trees, n_splits), features, cuts = (
        model["cut"].shape,
        model["input"].T.astype(np.intp, "C"),
        model["cut"].T,
    )
    has_left = bins.min(axis=1).take(features) <= cuts
    has_right = bins.max(axis=1).take(features) > cuts
    offsets = model["leaf"].T.astype(np.intp, "C") * n_trees + np.arange(n_trees)
    keep_mask = has_left & has_right
    # Each leaf's new index plus one, or 0 while the leaf is unreachable.
    leaf_ids = np.ones((n_splits + 1, n_trees), np.int32)
    parents = np.empty(keep_mask.shape, np.int32)
    sizes = np.ones(n_trees, np.int32)
    for split, (offset, parent, is_kept) in enumerate(zip(offsets, parents, keep_mask)):
        leaf_ids.take(offset, out=parent, mode="wrap")
        is_kept &= parent > 0
        sizes += is_kept
        leaf_ids[split + 1] = np.where(is_kept, sizes, parent * has_right[split])
        leaf_ids.put(offset, parent * has_left[split])

    order = np.argsort(sizes, kind="stable")
    is_split = np.arange(1, sizes.max()) < sizes[:, None]
    old_idx = np.flatnonzero(keep_mask.T)
    new_idx = np.flatnonzero(is_split)
    trees = {
        name: np.full(is_split.shape, NO_SPLIT * (name == "cut"), model[name].dtype)
        for name in _SPLIT_FIELDS
    }
    for name, entries in zip(
        _SPLIT_FIELDS, (parents.T - 1, model["input"], model["cut"])
    ):
        trees[name].put(new_idx, entries.take(old_idx))
    reachable = np.flatnonzero(leaf_ids > 0)
    values = np.zeros((n_trees, sizes.max()), model["values"].dtype)
    values[reachable % n_trees, leaf_ids.take(reachable) - 1] = model["values"].T.take(
        reachable
    )
    return model | {
        name: array[order] for name, array in (trees | {"values": values}).items()
    }


def bundle_trees(model: TrainingState) -> tuple[TrainingState, list[np.ndarray]]:
    """Bundle trees from ``prune_trees`` whose leaf indices fit into one byte together, summing their leaf values.

    Returns the model with its ``runs`` of same-shaped bundles (first tree, end, trees per bundle, bits per tree), and
    each bundle's lookup table of values. Trees without a split are added to ``base``.
    """
    sizes = 1 + np.count_nonzero(model["cut"] < NO_SPLIT, axis=1)
    values = np.zeros((len(sizes), max(1 << _BUNDLED_BITS, sizes[-1])))
    values[:, : sizes[-1]] = model["values"]
    start, runs, tables = np.count_nonzero(sizes == 1), [], []
    base = model["base"] + values[:start, 0].sum()
    for bits in range(1, _BUNDLED_BITS + 1):
        bundle_size = 8 // bits
        if n_bundles := np.count_nonzero(sizes[start:] <= 1 << bits) // bundle_size:
            end = start + n_bundles * bundle_size
            sums, *remaining = (
                values[start:end, : 1 << bits]
                .reshape(n_bundles, bundle_size, -1)
                .swapaxes(0, 1)
            )
            for terms in remaining:
                sums = (terms[:, :, None] + sums[:, None]).reshape(n_bundles, -1)
            runs.append((start, end, bundle_size, bits))
            tables.extend(sums)
            start = end
    tables.extend(
        leaf_values[:size]
        for leaf_values, size in zip(values[start:], sizes[start:].tolist())
    )
    return (
        model | {"base": base, "runs": np.array([*runs, (start, len(sizes), 1, 0)])},
        tables,
    )


def leaves_of(model: TrainingState, bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every row's leaf index for each tree, or for each bundle if the model comes from ``bundle_trees``."""
    n_rows, (n_trees, n_leaves) = bins.shape[1], model["values"].shape
    bin_bitsets, first_idx, last_idx = _build_bin_bitsets(bins)
    mask_ids = np.minimum(
        first_idx[model["input"]] + model["cut"], last_idx[model["input"]]
    )
    batch_size = min(n_trees, math.ceil(_WORDS_PER_CHUNK / bin_bitsets.shape[1]))
    batches = []
    for first, end, bundle_size, bits in (
        model["runs"].tolist() if "runs" in model else [(0, n_trees, 1, 0)]
    ):
        step = bundle_size * math.ceil(batch_size / bundle_size)
        batches += [
            (slice(start, min(start + step, end)), bundle_size, bits)
            for start in range(first, end, step)
        ]
    buffer = np.empty((n_leaves * (batch_size + 7), bin_bitsets.shape[1]), np.uint64)
    for trees, bundle_size, bits in batches:
        n_splits = np.count_nonzero((model["cut"][trees] < NO_SPLIT).any(axis=0))
        leaves = model["leaf"][trees, :n_splits].astype(np.intp)
        leaf_bitsets = buffer[: (n_splits + 1) * len(leaves)].reshape(
            n_splits + 1, len(leaves), -1
        )
        leaf_bitsets[0] = ~np.uint64(0)
        for parents, mask_id, right in zip(
            leaves.T * len(leaves) + np.arange(len(leaves)),
            mask_ids[trees].T,
            leaf_bitsets[1:],
        ):
            left = buffer.take(parents, axis=0)
            bin_bitsets.take(mask_id, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            buffer[parents] = left
        yield from _bitsets_to_leaf_indices(leaf_bitsets, bundle_size, bits)[:, :n_rows]


def _build_bin_bitsets(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bitsets of the rows above each bin, and the indices of each feature's first and last (empty) bitset.

    Bit ``j`` of each byte covers the ``j``-th eighth of the rows; ``_bitsets_to_leaf_indices`` restores the row order.
    """
    sizes = bins.max(axis=1, initial=0).astype(np.intp) + 1
    padded = np.zeros((len(bins), 64 * (bins.shape[1] // 64 + 1)), np.uint8)
    padded[:, : bins.shape[1]] = bins
    interleaved = padded.reshape(len(bins), 8, -1).swapaxes(1, 2).reshape(len(bins), -1)
    is_above = (
        values > np.arange(size, dtype=np.uint8)[:, None]
        for values, size in zip(interleaved, sizes)
    )
    bitsets = np.concatenate(
        [np.packbits(flags, axis=1, bitorder="little") for flags in is_above]
    )
    return bitsets.view(np.uint64), np.cumsum(sizes) - sizes, np.cumsum(sizes) - 1


def _bitsets_to_leaf_indices(
    leaf_bitsets: np.ndarray, bundle_size: int, bits: int
) -> np.ndarray:
    """Convert bitsets with shape (leaves, trees, words) to leaf indices with shape (bundles, rows).

    The indices of a bundle's ``bundle_size`` trees are packed ``bits`` apart. Overwrites ``leaf_bitsets``.
    """
    n_bits = (len(leaf_bitsets) - 1).bit_length()
    n_bundles = leaf_bitsets.shape[1] // bundle_size
    bit_planes = np.zeros(
        (8 * max(1, math.ceil(n_bits / 8)), n_bundles, leaf_bitsets.shape[2]), np.uint64
    )
    for bit in reversed(range(n_bits)):
        upper = leaf_bitsets[1 << bit : 2 << bit]
        tree_planes = np.bitwise_or.reduce(upper).reshape(n_bundles, bundle_size, -1)
        bit_planes[bit + bits * np.arange(bundle_size)] = tree_planes.swapaxes(0, 1)
        leaf_bitsets[1 : len(upper)] |= upper[1:]
    for shift, mask in _BIT_TRANSPOSE_STEPS:
        for low, high in bit_planes.reshape(-1, 2, shift * bit_planes[0].size):
            delta = low >> shift
            delta ^= high
            delta &= mask
            high ^= delta
            delta <<= shift
            low ^= delta
    indices, *high_bytes = (
        bit_planes.view(np.uint8)
        .reshape(len(bit_planes) // 8, 8, n_bundles, -1)
        .swapaxes(1, 2)
    )
    for i, byte in enumerate(high_bytes, start=1):
        indices = indices | byte.astype(np.uint32) << 8 * i
    return indices.reshape(n_bundles, -1)
