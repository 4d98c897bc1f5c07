"""Locate turns in the output of a black-box chat template by rendering successively longer conversation prefixes."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence

# A (role, text) pair.
Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_CONTROL_TAG_PATTERN = re.compile(r"<(\\*+(?:/?turn|text)>)")
_ESCAPED_CONTROL_TAG_PATTERN = re.compile(r"<\\(\\*+(?:/?turn|text)>)")
_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

# The probes must differ in both their first and last character, and be unlikely to be modified by a template.
_PROBE_TEXTS = ("a", "b")


def escape(text: str) -> str:
    """Escape control tags with a backslash, including those that already look escaped."""
    return _CONTROL_TAG_PATTERN.sub(r"<\\\1", text) if "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL_TAG_PATTERN.sub(r"<\1", text)


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn>role<text>text</turn>`` plus a newline, escaping content to prevent tag injection."""
    return "".join(
        f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of ``tagged_template`` back into turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TAGGED_TURN_PATTERN.findall(formatted)
    ]


def _common_prefix_length(left: str, right: str) -> int:
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )


def _find_text_span(
    template: Template, history: Sequence[Turn], role: str, rendered: str
) -> tuple[int, int] | None:
    """Return the span of the last turn's text in ``rendered``, or None if it cannot be located.

    Renders the turn with two probe texts. Their common prefix and suffix come from the template and enclose the text.
    """
    probe_a, probe_b = (template([*history, (role, probe)]) for probe in _PROBE_TEXTS)
    prefix_len = _common_prefix_length(probe_a, probe_b)
    suffix_len = _common_prefix_length(
        probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
    )
    affixes_match = rendered.startswith(probe_a[:prefix_len]) and rendered.endswith(
        probe_a[len(probe_a) - suffix_len :]
    )
    return (
        (prefix_len, len(rendered) - suffix_len)
        if probe_a != probe_b
        and affixes_match
        and prefix_len + suffix_len <= len(rendered)
        else None
    )


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[dict], bool]:
    """Render a conversation and return the text, the span of each turn, and whether the template rewrote history.

    A turn spans ``start`` to ``end``, and its text spans ``text_start`` to ``text_end``. The first turn includes any
    preamble. A template may replace the suffix after the last turn's text, such as an end marker. Any earlier change
    counts as rewriting history, and turns whose text may have moved or changed get no offsets. Turns that the template
    omits also get no offsets.
    """
    rendered, spans, rewrites_history = "", [], False
    for n_turns, (role, _) in enumerate(turns, 1):
        previous = rendered
        rendered = template(turns[:n_turns])
        text_span = _find_text_span(template, turns[: n_turns - 1], role, rendered)
        start = min(
            _common_prefix_length(previous, rendered),
            text_span[0] if text_span else len(rendered),
        )
        for i, span in enumerate(spans if start < len(previous) else []):
            if span.get("text_end", span.get("start", 0)) > start:
                spans[i], rewrites_history = {"role": span["role"]}, True
            elif "end" in span:
                span["end"] = min(span["end"], start)
        turn_offsets = (
            {"start": start, "end": len(rendered)}
            if text_span or rendered != previous
            else {}
        )
        text_offsets = (
            {"text_start": text_span[0], "text_end": text_span[1]} if text_span else {}
        )
        spans.append({"role": role, **turn_offsets, **text_offsets})
    return rendered, spans, rewrites_history
