import re
import textwrap
from collections import Counter

import pytest

from muster.llm import queries
from muster.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    random_text,
)
from tests.support import read_input

# Synthetic web page lines, each mapped to the rule it violates.
BAD_LINES = {
    "Home | News | Sport | Contact us.": "navigation",
    "Start » Garden » Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    "BUY!! NOW!! CHEAP.": "excess_punctuation",
    "win$$$ big### today.": "excess_punctuation",
    "Related articles": "no_punctuation",
}
GOOD_LINES = [
    '"Is it so?"',
    "It costs $5 & more.",
    "",
    "これは文です。",
    "As follows:",
    "It ends. See a@b.example",
    "What?!",
]


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 50 or 100 * num_repeated_words > 50 * len(words)


@pytest.fixture(scope="module")
def report(spark, corpus):
    return collect_sorted(queries.quality_report(spark, corpus[0]))


def test_metrics_match_reference_implementation(report, corpus):
    assert [row[1:7] for row in report] == [
        reference_quality_metrics(text or "") for text in corpus[1]
    ]
    assert not any(row.kept and row.base_failed for row in report)


def test_filter_decisions_match_quality_labels(report, sample_dir):
    labels = [
        label
        for label in read_input(sample_dir, "labels").to_pylist()
        if report[label["doc_id"]].n_words >= 50
    ]
    assert [report[label["doc_id"]].kept for label in labels] == [
        bool(label["quality"]) for label in labels
    ]


def test_each_rule_removes_only_matching_lines(spark):
    rows = collect_sorted(
        assess_quality(
            create_documents_df(
                spark, [*BAD_LINES, "\n".join([*GOOD_LINES, *BAD_LINES])]
            )
        )
    )
    assert [
        max(row.removed_lines, key=row.removed_lines.get) for row in rows[:-1]
    ] == list(BAD_LINES.values())
    assert rows[-1].clean_text == "\n".join(GOOD_LINES)
    assert rows[-1].removed_lines == Counter(BAD_LINES.values())


def test_document_thresholds_are_inclusive(spark):
    body = random_text(1, 100)[:599] + "."
    half_repeated = f"{random_text(2, 20)} {random_text(3, 40)} {random_text(2, 20)}"
    texts = [
        f"{body}\n{'x' * 400}",
        f"{body}\n{'x' * 401}",
        random_text(4, 50),
        random_text(4, 49),
        half_repeated,
    ]
    assert collect_sorted(filter_by_quality(create_documents_df(spark, texts))) == [
        (0, body),
        (2, texts[2]),
        (4, half_repeated),
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_preserves_hard_wrapped_prose(spark, line_break):
    sentences = [
        random_text(seed, 30).replace(".", "").capitalize() + "." for seed in range(6)
    ]
    wrapped_df = create_documents_df(
        spark, [line_break.join(textwrap.wrap(" ".join(sentences), 72))]
    )
    assert filter_by_quality(wrapped_df).collect() == wrapped_df.collect()
    assert filter_by_quality(wrapped_df, QualityRules(spare_wrapped=())).collect() == []


def test_headings_and_keyword_lists_are_not_treated_as_wrapped_prose(spark):
    keywords = [random_text(seed, 9) for seed in range(8)]
    texts = [
        f"{keywords[0]}\nA sentence.",
        f"{keywords[0]}\n\nand an end.",
        "short\nand an end.",
        "\n".join(keywords),
    ]
    cleaned = [
        row.clean_text
        for row in collect_sorted(assess_quality(create_documents_df(spark, texts)))
    ]
    assert cleaned == ["A sentence.", "\nand an end.", "and an end.", ""]


def test_custom_rules_override_defaults(spark):
    rules = QualityRules({"draft": lambda line: line.startswith("DRAFT")}, min_words=1)
    assert (
        filter_by_quality(create_documents_df(spark, ["DRAFT\nno full stop"]), rules)
        .first()
        .text
        == "no full stop"
    )


def test_handles_edge_case_and_empty_inputs(spark):
    df = create_edge_case_df(spark, random_text(5), "kept", "N_WORDS", "clean_text")
    assert [(row.kept, row.n_words) for row in assess_quality(df).collect()] == [
        (True, 120)
    ] * 3
    assert filter_by_quality(df).collect() == df.collect()
    assert filter_by_quality(create_documents_df(spark, [])).collect() == []
