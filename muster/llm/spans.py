"""Detected text spans, as ``(kind, start, end, base, score)``. Offsets are in code points; the end is exclusive."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

# ``base`` is true for fixed-pattern matches, which always score 1, and false for spans added by a statistical method.
Span = tuple[str, int, int, bool, float]
SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_batch(texts: pa.Array, spans_per_text: Iterable[list[Span]]) -> list[str]:
    return [
        redact(text, spans) if spans else text
        for text, spans in zip(texts.to_pylist(), spans_per_text, strict=True)
    ]


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
