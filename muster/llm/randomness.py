"""A battery of randomness tests for tokens, run under each token's inferred encoding."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, islice
from random import Random

import numpy as np

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Alphabets of common key encodings, smallest first. Symbols within each alphabet are ordered by value.
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}

# Human-written text has runs of the same character class, and ten letters make up three quarters of it.
_CHARACTER_CLASSES = (_DIGITS, _UPPER, _LOWER, "+/-_")
_COMMON_LETTERS = "etaoinsrlc"

# Each letter is repeated according to its approximate frequency per 100 letters of English text.
_ENGLISH_LETTERS = (
    "e" * 12
    + "t" * 9
    + "a" * 8
    + "oin" * 7
    + "sr" * 6
    + "hldc" * 4
    + "um" * 3
    + "fpgwyb" * 2
    + "vkxjqz"
)


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every symbol in the token."""
    symbols = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )


def _chi_squared(values: np.ndarray, expected_probs: np.ndarray) -> np.ndarray:
    num_tokens, length = values.shape
    bin_indices = values + len(expected_probs) * np.arange(num_tokens)[:, None]
    counts = np.bincount(
        bin_indices.ravel(), minlength=num_tokens * len(expected_probs)
    ).reshape(num_tokens, -1)
    return ((counts - length * expected_probs) ** 2 / (length * expected_probs)).sum(
        axis=1
    )


def _get_character_classes(keys: Sequence) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's class index and the fraction of the alphabet in each class."""
    _, classes, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return classes, sizes / len(classes)


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> np.ndarray:
    """Return four scores per token, each approximately standard normal for random tokens.

    All tokens must have the same length. The scores test symbol uniformity, character class uniformity (needed for
    short tokens), the number of same-class runs, and the serial correlation of adjacent values.
    """
    size, length = len(alphabet), len(tokens[0])
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(size)))
    values = np.frombuffer(
        "".join(tokens).encode().translate(translation_table), np.uint8
    ).reshape(-1, length)

    excess = _chi_squared(values, np.full(size, 1 / size)) - (size - 1)
    uniformity = excess / np.sqrt(2 * (size - 1) * (1 - 1 / length))

    class_ids = [
        next(i for i, members in enumerate(_CHARACTER_CLASSES) if symbol in members)
        for symbol in alphabet
    ]
    is_common = [symbol.lower() in _COMMON_LETTERS for symbol in alphabet]
    fine_classes, fine_probs = _get_character_classes(
        2 * np.array(class_ids) + is_common
    )
    dof = len(fine_probs) - 1
    # The Wilson-Hilferty cube root transform makes chi-squared approximately normal. Only the upper tail counts.
    cube_root = np.cbrt(_chi_squared(fine_classes[values], fine_probs) / dof)
    class_uniformity = np.maximum(cube_root - 1 + 2 / (9 * dof), 0) / np.sqrt(
        2 / (9 * dof)
    )

    coarse_classes, coarse_probs = _get_character_classes(class_ids)
    transitions = np.count_nonzero(np.diff(coarse_classes[values], axis=1), axis=1)
    p_pair = (coarse_probs**2).sum()
    p_triple = (coarse_probs**3).sum()
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    runs = (transitions - (length - 1) * (1 - p_pair)) / np.sqrt(variance)

    standardized = (values - (size - 1) / 2) / np.sqrt((size**2 - 1) / 12)
    serial_correlation = (standardized[:, 1:] * standardized[:, :-1]).sum(
        axis=1
    ) / np.sqrt(length - 1)
    return np.column_stack([uniformity, class_uniformity, runs, serial_correlation])


def compute_deviations(tokens: Sequence[str], encodings: Sequence[str]) -> np.ndarray:
    """Return each token's sum of squared test scores under its encoding. A random key scores about 3.5."""
    groups = defaultdict(list)
    for i, (token, encoding) in enumerate(zip(tokens, encodings, strict=True)):
        groups[encoding, len(token)].append(i)
    result = np.empty(len(tokens))
    for (encoding, _), indices in groups.items():
        result[indices] = (
            run_randomness_tests([tokens[i] for i in indices], ENCODINGS[encoding]) ** 2
        ).sum(axis=1)
    return result


def generate_decoys(encoding: str, length: int, count: int) -> list[str]:
    """Generate synthetic identifiers in an encoding: short capitalised words with occasional numbers or separators."""
    alphabet = ENCODINGS[encoding]
    rng = Random(length)
    letters = [letter for letter in _ENGLISH_LETTERS if letter in alphabet.lower()]
    non_letters = [symbol for symbol in alphabet if not symbol.isalpha()]
    apply_case = (
        str.lower
        if "A" not in alphabet
        else str.capitalize if "a" in alphabet else str.upper
    )

    def generate_segment() -> str:
        symbols, max_length = (non_letters, 3) if rng.random() < 0.2 else (letters, 7)
        return apply_case("".join(rng.choices(symbols, k=rng.randint(2, max_length))))

    return [
        "".join(islice(chain.from_iterable(iter(generate_segment, None)), length))
        for _ in range(count)
    ]
