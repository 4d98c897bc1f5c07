"""Load the merge list of a byte-level BPE tokenizer, compute the lookahead it needs, and apply it to words."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Words up to this length use the vectorized merge, in chunks small enough for their arrays to fit in the CPU cache.
_SHORT_WORD_BYTES = 256
_WORDS_PER_CHUNK = 16384


def _build_byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def compute_lookahead_bytes(
    rules: Sequence[tuple[int, int, int]], token_sizes: Sequence[int]
) -> int:
    """Return a lookahead such that appending input cannot change a token followed by at least that many bytes.

    Consider applying the ``(left, right, merged)`` rules in order to a text and to any extension of it. The two
    tokenizations agree up to a boundary, initially the end of the text. A rule moves the boundary back only if its
    right token starts there, and then by the size of its left token. ``max_distance[token]`` bounds how far back a
    boundary at which ``token`` starts can be after the rules applied so far.
    """
    max_distance = [0] * len(token_sizes)
    for left, right, merged in rules:
        max_distance[left] = max(
            max_distance[left], max_distance[right] + token_sizes[left]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance)


class MergeList:
    """BPE vocabulary and merge rules.

    ``tokens`` holds the bytes of each token id, and ``rules`` holds ``(left, right, merged)`` ids in rank order.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        rules: Sequence[tuple[int, int, int]],
        special_ids: Mapping[bytes, int],
    ):
        used_ids: set[int] = set()
        for left, right, merged in rules:
            if merged in used_ids:
                raise ValueError(
                    f"Token {merged} is used before it is made, so no lookahead is sufficient."
                )
            used_ids.update((left, right))
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self.tokens = pa.array(tokens, pa.large_binary())
        self.special_ids = dict(special_ids)
        self._sizes = np.array([len(token) for token in tokens], np.int32)
        self.lookahead = compute_lookahead_bytes(rules, self._sizes.tolist())
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        left_ids, right_ids, self._merged = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        self._pairs = self._pair(left_ids, right_ids)

    @classmethod
    def load(cls, path: str | None = None) -> MergeList:
        """Load a ``tokenizers`` JSON file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8")
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            spec["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            ),
        ]
        if any(unsupported):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}
        id_to_token = {token_id: token for token, token_id in special_ids.items()}
        id_to_token |= {
            token_id: bytes(map(alphabet.__getitem__, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_token
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            rules,
            special_ids,
        )

    def encode_words(self, words: pa.Array, fixed_ids: Mapping[bytes, int]) -> pa.Array:
        """Return the token ids of each complete word. Words in ``fixed_ids`` map directly to the given id."""
        has_fixed_id = pc.is_in(words, pa.array(fixed_ids.keys(), words.type)).to_numpy(
            zero_copy_only=False
        )
        is_unbatched = has_fixed_id | (
            pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        )
        short_words = words.filter(~is_unbatched)
        encoded_chunks = [
            self._merge_together(short_words[start : start + _WORDS_PER_CHUNK])
            for start in range(0, len(short_words), _WORDS_PER_CHUNK)
        ]
        unbatched_ids = [
            [fixed_ids[word]] if word in fixed_ids else self._merge_long(word)
            for word in words.filter(is_unbatched).to_pylist()
        ]
        result_indices = (
            np.where(
                is_unbatched,
                len(short_words) + np.cumsum(is_unbatched),
                np.cumsum(~is_unbatched),
            )
            - 1
        )
        return pa.concat_arrays(
            [*encoded_chunks, pa.array(unbatched_ids, pa.large_list(pa.int32()))]
        ).take(result_indices)

    def stable_tokens(self, word_prefix: bytes, margin: int) -> tuple[list[int], int]:
        """Encode an incomplete word with a sliding window.

        Return the ids of the tokens followed by at least ``margin`` bytes, and the number of bytes they cover.
        """
        window_size = 8 * (margin + int(self._sizes.max()))
        ids, consumed, window_end = [], 0, 0
        while window_end < len(word_prefix):
            window_end = min(consumed + window_size, len(word_prefix))
            tokens = self._merge(word_prefix[consumed:window_end])
            offsets = consumed + lengths_to_offsets(self._sizes[tokens])
            num_stable = int(np.searchsorted(offsets[1:], window_end - margin, "right"))
            ids += tokens[:num_stable]
            consumed = int(offsets[num_stable])
        return ids, consumed

    def _merge_long(self, word: bytes) -> list[int]:
        ids, consumed = (
            self.stable_tokens(word, self.lookahead)
            if len(word) > 8 * self.lookahead
            else ([], 0)
        )
        return ids + self._merge(word[consumed:])

    def _merge(self, word: bytes) -> list[int]:
        """Apply merges to one word, lowest rank first and leftmost on ties, using a heap over a linked list."""
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        rules = self._rules_by_pair
        heap = sorted(
            (rule, pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if (rule := rules.get(pair))
        )
        while heap:
            rule, pos = heapq.heappop(heap)
            if rules.get((ids[pos], ids[next_pos[pos]])) is rule:
                ids[pos], ids[next_pos[pos]] = rule[1], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if new_rule := rules.get((ids[left], ids[right])):
                        heapq.heappush(heap, (new_rule, left))
        return [token for token in ids if token is not None]

    def _merge_together(self, words: pa.Array) -> pa.Array:
        """Apply vectorized merges to short words. Each iteration merges the lowest-rank pair of every active word."""
        lengths = pc.binary_length(words).to_numpy()
        data_start = np.frombuffer(words.buffers()[1], np.int64)[words.offset]
        ids = self._byte_ids[
            np.frombuffer(words.buffers()[2], np.uint8)[
                data_start : data_start + lengths.sum()
            ]
        ]
        offsets = lengths_to_offsets(lengths)
        sentinel_rank = len(self._pairs)
        positions = np.arange(len(ids))
        next_pos, prev_pos = positions + 1, positions - 1
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = -1

        # Each key packs a pair's rank, then its position. ``keys`` is compacted to the active words as others finish.
        keys = (
            np.where(next_pos < 0, sentinel_rank, self._ranks(ids, ids[next_pos])) << 32
            | positions
        )
        starts = offsets[:-1]
        shifts = np.zeros(len(words), np.int64)
        while True:
            min_keys = np.minimum.reduceat(keys, starts)
            is_active = min_keys >> 32 < sentinel_rank
            if not is_active.any():
                break
            pos = min_keys[is_active] & 0xFFFFFFFF
            shift = shifts[is_active]
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            ids[pos], ids[removed_pos], next_pos[pos] = (
                self._merged[min_keys[is_active] >> 32],
                -1,
                right,
            )
            prev_pos[right[right >= 0]] = pos[right >= 0]
            keys[removed_pos - shift] = sentinel_rank << 32
            keys[pos - shift] = (
                np.where(right < 0, sentinel_rank, self._ranks(ids[pos], ids[right]))
                << 32
                | pos
            )
            pos = pos[left >= 0]
            shift = shift[left >= 0]
            left = left[left >= 0]
            keys[left - shift] = self._ranks(ids[left], ids[pos]) << 32 | left
            if 2 * np.count_nonzero(is_active) < len(is_active):
                original_starts = (starts + shifts)[is_active]
                keys = keys[np.repeat(is_active, lengths)]
                lengths = lengths[is_active]
                starts = lengths_to_offsets(lengths)[:-1]
                shifts = original_starts - starts
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def _pair(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * len(self.tokens) + right_ids

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of rules as a sentinel if no rule applies."""
        ranks = self._rank_index.get_indexer(self._pair(left_ids, right_ids))
        return np.where(ranks < 0, len(self._pairs), ranks)

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rules_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(pair, len(self.tokens)) for pair in self._pairs.tolist())
        return dict(zip(pairs, enumerate(self._merged.tolist())))
