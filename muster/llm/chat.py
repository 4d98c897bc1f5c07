"""Format conversations for training with any chat template, producing per-turn spans and a loss mask.

Each conversation is one training example, because a template may render a turn differently depending on earlier turns.
Only the tagged template is known to render turns independently, so only its output can be split into parts and
rendered in parallel across the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.llm.batches import MAX_SLICE_BYTES, iter_slices
from muster.llm.chat_template import (
    Template,
    Turn,
    locate_turns,
    parse_tagged,
    tagged_template,
    unescape,
)
from muster.llm.columns import text_or_empty
from muster.operators.lookups import DimensionTable

TURNS_PER_PART = 64
TRAINED_ROLES = ("assistant",)

_FORMATTED_SCHEMA = (
    "part long, piece int, formatted string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_mask array<struct<start: int, end: int>>, rewrites_history boolean"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "rewrites_history boolean"
)


def _iter_rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_slices(batch[text_column]):
            yield from batch[row_slice].to_pylist()


def _rows_to_batches(
    sized_rows: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, text_length)`` pairs into record batches of bounded size."""
    buffer, buffer_size = [], 0
    for row, text_length in sized_rows:
        buffer.append(dict(zip(schema.names, row, strict=True)))
        buffer_size += text_length + 256
        if buffer_size >= MAX_SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    string_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return turns.select(
        "conv_id", col("turn").cast("long").alias("turn"), *string_columns
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to a ``part`` and flag conversations that may span several parts as ``is_long``.

    A long conversation's turn numbers are split into equal-width ranges, which avoids ranking its turns in one task.
    """
    normalized_df = _normalize_turns(turns)
    turn = col("turn")
    stride = try_divide(
        (F.max(turn).cast("double") - F.min(turn) + 1) * part_turns, count(turn)
    )
    aggregates = (
        count("*").alias("n_turns"),
        F.min(turn).alias("first"),
        stride.alias("stride"),
    )
    # Use the JSON-encoded id as a null-safe join key, so turns with a null conv_id also match.
    keyed_df = normalized_df.withColumn("key", to_json(struct("conv_id")))
    long_conversations_df = (
        keyed_df.groupBy("key").agg(*aggregates).where(col("n_turns") > part_turns)
    )
    part = coalesce(
        floor((turn.cast("double") - col("first")) / col("stride")), lit(2**63 - 1)
    )
    is_long = col("n_turns").isNotNull()
    joined_df = DimensionTable.of(long_conversations_df).attach(
        keyed_df, ["key"], row_id="turn"
    )
    return joined_df.select(
        *normalized_df.columns,
        when(is_long, part).otherwise(0).alias("part"),
        is_long.alias("is_long"),
    )


def _locate_turns_fast(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[dict], bool]:
    """Like ``locate_turns``, but avoid quadratic prefix rendering for long conversations with the tagged template."""
    if template is not tagged_template or len(turns) <= TURNS_PER_PART:
        return locate_turns(template, turns)
    texts, spans, offset = [], [], 0
    for turn in turns:
        text, (span,), _ = locate_turns(template, [turn])
        texts.append(text)
        spans.append(
            {
                name: value if name == "role" else offset + value
                for name, value in span.items()
            }
        )
        offset += len(text)
    return "".join(texts), spans, False


def _render_parts(
    parts_df: DataFrame,
    template: Template,
    trained_roles: Collection[str],
    part_turns: int | None,
) -> DataFrame:
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, int]]:
        for key, rows in groupby(
            _iter_rows(batches, "text"), itemgetter("conv_id", "part")
        ):
            turns = map(itemgetter("role", "text"), rows)
            for piece, piece_turns in enumerate(
                [tuple(turns)] if part_turns is None else batched(turns, part_turns)
            ):
                formatted, spans, rewrites_history = _locate_turns_fast(
                    template, piece_turns
                )
                trained_spans = (
                    span
                    for span in spans
                    if span["role"] in trained_roles and "text_start" in span
                )
                loss_mask = [
                    (span["text_start"], span["text_end"]) for span in trained_spans
                ]
                yield (*key, piece, formatted, spans, loss_mask, rewrites_history), len(
                    formatted
                )

    sort_keys = "conv_id", "part", asc_nulls_last("turn"), "role", "text"
    sorted_df = (
        parts_df.drop("is_long")
        .repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.mapInArrow(
        lambda batches: _rows_to_batches(render_partition(batches), arrow_schema),
        schema,
    )


def format_conversations(
    turns: DataFrame,
    template: Template = tagged_template,
    trained_roles: Collection[str] = TRAINED_ROLES,
    part_turns: int | None = None,
) -> DataFrame:
    """Render a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Each row contains the ``formatted`` text, the spans of its ``turns`` as code point offsets, a ``loss_mask`` covering
    the text of ``trained_roles``, and ``rewrites_history`` (see ``locate_turns``). For templates other than the tagged
    template, the cost is quadratic in conversation length.

    Set ``part_turns`` to split the tagged template's output: longer conversations are split by turn number into parts
    of roughly that many turns, and a ``part`` that still exceeds the limit overflows into another ``piece``. These
    chunks are not standalone examples; concatenate them in order to get the full text. Output of other templates is
    never split.

    Turns are sorted by turn number (nulls last), with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, text is never truncated, and rows with a null ``conv_id`` form a
    single conversation. Other columns are ignored, and empty input gives empty output.
    """
    if part_turns is None or template is not tagged_template:
        return _render_parts(
            _normalize_turns(turns).withColumn("part", lit(0)),
            template,
            trained_roles,
            None,
        )
    return _render_parts(
        _assign_parts(turns, part_turns), template, trained_roles, part_turns
    )


def _digest_conversations(sorted_parts_df: DataFrame) -> DataFrame:
    """Compute digests per conversation, streaming one part at a time. Parts must be contiguous and sorted."""
    schema = StructType(
        [sorted_parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, int]]:
        for conv_id, parts in groupby(
            _iter_rows(batches, "formatted"), itemgetter("conv_id")
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            total_chars = 0
            rewrites_history = False
            for part in parts:
                text, turns = part["formatted"], parse_tagged(part["formatted"])
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]])
                    for span in part["loss_mask"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                total_chars = total_chars + len(text)
                rewrites_history |= part["rewrites_history"]
            yield (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                total_chars,
                rewrites_history,
            ), 0

    return sorted_parts_df.mapInArrow(
        lambda batches: _rows_to_batches(digest_partition(batches), arrow_schema),
        schema,
    )


def audit_formatting(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Format with the tagged template and compute per-conversation counts and checksums from the output alone.

    ``n_turns`` and ``turns_sha256`` cover the role and text of each parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask, and ``formatted_chars`` is the
    output length. Hashing is order-dependent, so multi-part conversations take an extra shuffle and are then streamed.
    Nulls and duplicates are handled as in ``format_conversations``.
    """
    parts_df = _assign_parts(turns, part_turns)
    short_df = _render_parts(
        parts_df.where("NOT is_long"), tagged_template, TRAINED_ROLES, part_turns
    )
    long_df = _render_parts(
        parts_df.where("is_long"), tagged_template, TRAINED_ROLES, part_turns
    ).repartition("conv_id")
    return _digest_conversations(short_df).union(
        _digest_conversations(long_df.sortWithinPartitions("conv_id", "part", "piece"))
    )
