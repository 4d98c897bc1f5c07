r"""Find word start offsets for byte-level pre-tokenization.

The result matches the standard pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each start depends only on a few
surrounding characters, so it can be computed with vectorized operations and without reading to the end of the text.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Sentinel byte that never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _BREAK = range(6)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_PADDING = 4


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode tables may be newer than Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for prefix, kind in (("a", _LETTER), ("0", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenize(prefix + character)) == 1:
            return kind
    return _SPACE


class WordSplitter:
    """Split UTF-8 bytes into words.

    ``END_OF_TEXT`` and matches of ``special_pattern`` are standalone words that act as hard boundaries.
    """

    def __init__(self, special_pattern: re.Pattern[bytes] | None):
        self._special = special_pattern
        self._byte_kinds = bytes(
            [
                *(_classify_character(chr(byte)) for byte in range(128)),
                *[_OTHER] * 127,
                _BREAK,
            ]
        )
        self._character_kinds: np.ndarray | None = None

    def starts(self, data: bytes) -> np.ndarray:
        padded = data + END_OF_TEXT * _PADDING
        octets = np.frombuffer(padded, np.uint8)
        kinds = self._kinds(padded)
        special_spans = (
            [match.span() for match in self._special.finditer(data)]
            if self._special
            else []
        )
        for start, end in special_spans:
            kinds[start:end] = _BREAK
        is_start = np.append(True, kinds[1:] != kinds[:-1]) | (octets == END_OF_TEXT[0])
        is_start[[start for start, _ in special_spans]] = True

        # Split the last whitespace character before a word from its run. If it is an ASCII space, prefix it to the word.
        precedes_word = (kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE)
        is_start[1:] &= ~(precedes_word & (octets[:-1] == ord(" ")))
        is_start[:-1] |= precedes_word & (octets[:-1] < 0x80)
        multibyte_offsets = np.flatnonzero(precedes_word & (octets[:-1] >= 0x80)) - 1
        is_start[multibyte_offsets - (octets[multibyte_offsets] < 0xC0)] = True

        apostrophes = np.flatnonzero(
            (octets == ord("'")) & is_start & (kinds == _OTHER)
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (octets[matches + offset] == letter)
                    & (kinds[matches + offset] == _LETTER)
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return np.flatnonzero(is_start[: len(data)])

    def _kinds(self, padded: bytes) -> np.ndarray:
        """Return, for each byte, the kind of the character it belongs to."""
        octets = np.frombuffer(padded, np.uint8)
        kinds = np.frombuffer(bytearray(padded.translate(self._byte_kinds)), np.uint8)
        lead_indices = np.flatnonzero((octets >= 0xC0) & (octets < 0xF8))
        widths = 2 + (octets[lead_indices] >= 0xE0) + (octets[lead_indices] >= 0xF0)
        code_points = octets[lead_indices] & (0x7F >> widths)
        for offset in (1, 2, 3):
            code_points = np.where(
                widths > offset,
                code_points << 6 | octets[lead_indices + offset] & 0x3F,
                code_points,
            )
        multibyte_kinds = self._look_up(code_points)
        for offset in range(4):
            kinds[lead_indices[widths > offset] + offset] = multibyte_kinds[
                widths > offset
            ]
        return kinds

    def _look_up(self, code_points: np.ndarray) -> np.ndarray:
        if self._character_kinds is None:
            # A character truncated at the end of a chunk may decode to a surrogate or an out-of-range code point.
            self._character_kinds = np.zeros(1 << 21, np.uint8)
            self._character_kinds[0xD800:0xE000] = self._character_kinds[
                sys.maxunicode + 1 :
            ] = _OTHER
        for code_point in np.unique(
            code_points[self._character_kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._character_kinds[code_point] = _classify_character(chr(code_point))
        return self._character_kinds[code_points]
