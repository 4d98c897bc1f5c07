"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

The line rules are Column expressions, so a caller can add or replace any of them. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    create_map,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from muster.llm.batches import factorize, map_texts, split_words
from muster.llm.columns import evaluate_once, text_or_empty, expand_struct

SYMBOLS = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]?(\s|$)|[。！？؟।]|[:;]\s*+$"""
_EXCESS_SYMBOL = r"[#*$%&|<>!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
_MENU_SEPARATOR = r"\s[|>»›•·]\s"

# A line that consists only of one of these link labels counts as navigation.
_MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "share this",
)

# Footer, banner and placeholder phrases. They only apply to lines of at most _BOILERPLATE_LINE_CHARS characters.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "we use cookies",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
_BOILERPLATE_LINE_CHARS = 120

# Hard-wrapped prose: the minimum and maximum length of a full line, and the maximum number of full lines per sentence.
_WRAP_WIDTHS = (40, 120)
_WRAPPED_LINES = 4
_WRAPPED_SENTENCE = rf"^(?=[\s\S]*\n *\p{{Ll}})(?:[^\n]{{{_WRAP_WIDTHS[0]},{_WRAP_WIDTHS[1]}}}\n)+[^\n]+$"


def _is_navigation_line(line: Column) -> Column:
    """Check whether the line is a menu of short, delimited entries or a single link label."""
    num_entries = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = evaluate_once(
        num_entries, lambda count: (count >= 3) & (length(line) <= 30 * count)
    )
    return is_menu | line.rlike(rf"(?i)^\W{{0,3}}({'|'.join(_MENU_ENTRIES)})\W{{0,4}}$")


def _is_boilerplate_line(line: Column) -> Column:
    return (length(line) <= _BOILERPLATE_LINE_CHARS) & lower(line).rlike(
        "|".join(_BOILERPLATE_PHRASES)
    )


def _has_excess_symbols(line: Column) -> Column:
    """Check for three or more symbols or repeated ``!``/``?`` marks, at a density of at least one per 12 characters."""
    return regexp_count(line, lit(_EXCESS_SYMBOL)) >= greatest(
        lit(3), length(line) / 12
    )


def _lacks_sentence_end(line: Column) -> Column:
    return ~line.rlike(_SENTENCE_END)


def _is_wrapped_line(lines: Column, line_index: Column) -> Column:
    """Check whether the line is a full line of a hard-wrapped sentence.

    The sentence must end within the next few lines, and at least one continuation line must start in lower case.
    """
    lookahead = array_join(F.slice(lines, line_index + 1, _WRAPPED_LINES + 1), "\n")
    is_wrapped = evaluate_once(
        split(lookahead, _SENTENCE_END, 2),
        lambda parts: (size(parts) > 1) & parts[0].rlike(_WRAPPED_SENTENCE),
    )
    return length(lines[line_index]).between(*_WRAP_WIDTHS) & is_wrapped


# Order matters: a removed line is attributed to the first rule that it fails.
LINE_RULES: Mapping[str, Callable[[Column], Column]] = {
    "navigation": _is_navigation_line,
    "boilerplate": _is_boilerplate_line,
    "excess_punctuation": _has_excess_symbols,
    "no_punctuation": _lacks_sentence_end,
}


@dataclass(frozen=True)
class QualityRules:
    """Line rules and document-level thresholds for quality filtering.

    ``max_lost_share`` is the maximum fraction of its lines' characters that a document may lose and still be kept.
    The rules named in ``spare_wrapped`` are skipped for lines in the middle of a hard-wrapped sentence.
    """

    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=lambda: LINE_RULES
    )
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50
    spare_wrapped: Collection[str] = ("no_punctuation",)


def _compute_word_stats(texts: pa.Array) -> list[np.ndarray]:
    """Return per-text counts of words, word characters, symbols, and words covered by a repeated trigram."""
    vocabulary, word_ids, row_indices = split_words(texts)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = row_indices[starts]
    for shift in range(3):
        ngram_ids = factorize(ngram_ids * len(vocabulary) + word_ids[starts + shift])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    counts_by_word = pc.utf8_length(vocabulary), pc.count_substring_regex(
        vocabulary, SYMBOLS
    )
    weights = [
        None,
        *(counts.to_numpy()[word_ids] for counts in counts_by_word),
        in_repeated_trigram,
    ]
    return [
        np.bincount(row_indices, weight, len(texts)).astype(np.int64)
        for weight in weights
    ]


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    """Label each line with the first rule it fails, or null. Blank lines always pass, to preserve paragraph breaks."""

    def label_line(line: Column, is_wrapped: Column) -> Column:
        failures = (
            when(
                (
                    predicate(line) & ~is_wrapped
                    if name in rules.spare_wrapped
                    else predicate(line)
                ),
                name,
            )
            for name, predicate in rules.line_rules.items()
        )
        failed_rule = when(
            line.rlike(_WORD_CHARACTER), coalesce(*failures, lit(None).cast("string"))
        )
        return struct(line.alias("line"), failed_rule.alias("rule"))

    def label_lines(lines: Column) -> Column:
        return transform(
            lines,
            lambda line, line_index: label_line(
                line, _is_wrapped_line(lines, line_index)
            ),
        )

    return evaluate_once(split(text, "\n"), label_lines)


def _summarize_lines(lines: Column, rules: QualityRules) -> Column:
    def count_chars(entries: Column) -> Column:
        return aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + length(entry.line)
        )

    def count_failures(name: str) -> Column:
        return size(F.filter(lines.rule, lambda rule: rule == name))

    non_blank_lines = F.filter(lines.line, lambda line: line.rlike(_WORD_CHARACTER))
    removed_lines = F.filter(lines, lambda entry: entry.rule.isNotNull())
    counts_by_rule = create_map(
        *(
            part
            for name in rules.line_rules
            for part in (lit(name), count_failures(name))
        )
    )
    return struct(
        evaluate_once(
            non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
        )
        .cast("long")
        .alias("n_dup_lines"),
        counts_by_rule.cast("map<string, int>").alias("removed_lines"),
        coalesce(
            try_divide(count_chars(removed_lines), count_chars(lines)), lit(0.0)
        ).alias("lost_share"),
        array_join(F.filter(lines, lambda entry: entry.rule.isNull()).line, "\n").alias(
            "clean_text"
        ),
    )


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Clean each text line by line and add quality metrics and pass/fail flags.

    - Original text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words`` and ``n_dup_lines``.
    - Cleaning results: ``clean_text``, ``removed_lines`` by rule, and ``lost_share``.
    - ``base_failed``: too few words or too many repeated words. ``kept``: passed those checks and ``max_lost_share``.

    Thresholds are inclusive. A null text is treated as empty and rejected. Long texts are not truncated. Rows are
    processed independently, so duplicates are preserved and empty input gives empty output. Existing columns with
    these names are replaced.
    """
    word_stats = map_texts(
        text_column,
        _compute_word_stats,
        "n_words long, word_chars long, n_symbols long, n_repeat_words long",
    )
    line_summary = evaluate_once(
        _apply_line_rules(text_or_empty(text_column), rules),
        lambda lines: _summarize_lines(lines, rules),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return expand_struct(
        expand_struct(documents, word_stats), line_summary
    ).withColumns({"base_failed": base_failed, "kept": is_kept})


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with cleaned text and all other columns unchanged."""
    assessed_df = assess_quality(
        documents.select(struct("*").alias("row"), col(text_column).alias("text")),
        rules,
    )
    return (
        assessed_df.filter("kept")
        .select(col("row").withField(text_column, col("clean_text")).alias("row"))
        .select("row.*")
    )
