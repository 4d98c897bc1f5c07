"""Fixed PII patterns, high-recall candidate generators, and feature extraction for the candidates.

Every pattern is written to run in linear time on any input.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from muster.llm.spans import Span

Candidate = tuple[str, int, int]

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_PII_KINDS, "ssn", "iban")

# RE2 prefilter. Every PII kind needs a digit, an at sign, IPv6 colons, or a spelled-out "dot" or "at".
PREFILTER_PATTERN = r"[0-9@]|:[A-Fa-f]*:|(?i:[ \[(]dot[ \])]|[\[(]at[\])])"

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_PATTERN)
_EMAIL_AT_RUN_START = re.compile(f"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?:@| at | ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
_LOOSE_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,8}}))", re.IGNORECASE
)
_LOOSE_IPV6_PATTERN = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_IBAN_START_PATTERN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_NUMBER_PATTERN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_MAX_DIGIT_GROUPS = 6
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}

_DATE_PATTERN = re.compile(
    r"\b(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b"
)
_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}")
_PHONE_FORMAT_PATTERN = re.compile(
    r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?:\+|\(?0)\d[\d ()./-]{7,}"
)
_TOP_LEVEL_DOMAIN_PATTERN = re.compile(
    r"\W(?:com|org|net|edu|gov|info|[a-z]{2})$", re.IGNORECASE
)

# Context keywords that typically precede each PII kind, and keywords that precede non-PII numbers.
_CONTEXT_PATTERNS_BY_KIND = {
    "email": re.compile(r"mail|contact|write|reach|correo|courriel"),
    "ip": re.compile(r"\bip|host|server|client|address|login"),
    "card": re.compile(r"card|visa|amex|pay|karte|carte|tarjeta"),
    "phone": re.compile(r"phone|\btel|\btél|call|mobil|fax|contact|reach|ruf"),
    "ssn": re.compile(r"ssn|social security|taxpayer"),
    "iban": re.compile(r"iban|account|bank|transfer|konto|compte|cuenta"),
}
_NON_PII_CONTEXT_PATTERN = re.compile(
    r"order|invoice|isbn|version|serial|tracking|total|price|part|ref|page|build|time|[$€£#]"
)
_UNIT_PATTERN = re.compile(r" ?(?:[%€$£]|(?:usd|eur|km|kg|ms|bytes|people|units)\b)")
_CONTEXT_CHARS = 32


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_PATTERN.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost email matches.

    A match can only start where the previous one ended or at the start of a run of local-part characters.
    """
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_HERE.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        yield match
        position = match.end()


def find_base_spans(text: str) -> list[Span]:
    """Return each fixed pattern's leftmost, non-overlapping matches that pass validation, ordered by kind and start."""

    def is_octet(part: str) -> bool:
        return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255

    matches = {
        "email": _find_emails(text),
        "ip": (
            m
            for m in _IPV4_PATTERN.finditer(text)
            if all(map(is_octet, m[0].split(".")))
        ),
        "card": (
            m
            for m in _CARD_PATTERN.finditer(text)
            if 13 <= len(digits := _extract_digits(m[0])) <= 19 and passes_luhn(digits)
        ),
        "phone": (
            m
            for m in _PHONE_PATTERN.finditer(text)
            if 9 <= len(_extract_digits(m[0])) <= 15
        ),
    }
    return [
        (kind, *match.span(), True, 1.0)
        for kind in BASE_PII_KINDS
        for match in matches[kind]
    ]


def _find_number_candidates(text: str) -> Iterator[Candidate]:
    """Yield every run of adjacent digit groups once for each PII kind that allows its digit count."""
    for number in _NUMBER_PATTERN.finditer(text):
        groups = [
            group.span() for group in _DIGITS_PATTERN.finditer(text, *number.span())
        ]
        for first_group, (start, _) in enumerate(groups):
            prev_char, num_digits = text[start - 1 : start], 0
            for num_groups, (group_start, end) in enumerate(
                groups[first_group : first_group + _MAX_DIGIT_GROUPS], 1
            ):
                num_digits += end - group_start
                has_phone_prefix = prev_char == "+" or (
                    prev_char == "(" and text.find(")", start, end) >= 0
                )
                for kind, allowed_counts in _DIGIT_COUNTS.items():
                    if num_digits in allowed_counts:
                        yield kind, start - (has_phone_prefix and kind == "phone"), end
                if (
                    num_groups == 4
                    and num_digits <= 12
                    and text.count(".", start, end) == 3
                ):
                    yield "ip", start, end


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate PII spans. They may overlap, and most are false positives."""
    yield from (
        ("email", *match.span(1)) for match in _LOOSE_EMAIL_PATTERN.finditer(text)
    )
    yield from (("ip", *match.span()) for match in _LOOSE_IPV6_PATTERN.finditer(text))
    yield from _find_number_candidates(text)
    for match in _IBAN_START_PATTERN.finditer(text):
        start, max_end = match.span(1)
        yield from (
            ("iban", start, end)
            for end in range(start + 15, max_end + 1)
            if not text[end : end + 1].isalnum()
        )


def _is_well_formed(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "email":
        # Reject prose such as "look at example.com", but accept the obfuscated "name at example dot com".
        return bool(_TOP_LEVEL_DOMAIN_PATTERN.search(value)) and (
            " at " not in value.lower() or "dot" in value.lower()
        )
    if kind == "ip":
        try:
            return not ipaddress.ip_address(value).is_unspecified
        except ValueError:
            return False
    return bool(
        (_SSN_PATTERN if kind == "ssn" else _PHONE_FORMAT_PATTERN).fullmatch(value)
    )


def _distance_to_nearest_cue(cue_pattern: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - cue.end() for cue in cue_pattern.finditer(left_context)),
        default=2 * _CONTEXT_CHARS,
    )


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Return a candidate's feature vector: its one-hot kind, format features and context features."""
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start].lower()
    right_context = text[end : end + _CONTEXT_CHARS].lower()
    group_lengths = [len(group) for group in _DIGITS_PATTERN.findall(value)] or [0]
    format_features = (
        _is_well_formed(kind, value),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        *map(value.count, " -./:"),
        value.count("(") != value.count(")"),
        value[0] in "+(0",
        bool(_DATE_PATTERN.search(value)),
    )
    context_features = (
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        left_context[-1:] in ("+", "-", ".", "/"),
        any(map(str.isdigit, left_context[-3:])),
        any(map(str.isdigit, right_context[:2])),
        _distance_to_nearest_cue(_CONTEXT_PATTERNS_BY_KIND[kind], left_context),
        _distance_to_nearest_cue(_NON_PII_CONTEXT_PATTERN, left_context),
        bool(_UNIT_PATTERN.match(right_context)),
    )
    return [
        float(feature)
        for feature in (
            *(kind == pii_kind for pii_kind in PII_KINDS),
            *format_features,
            *context_features,
        )
    ]
