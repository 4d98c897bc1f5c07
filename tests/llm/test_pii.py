"""All addresses and numbers in this module are synthetic test data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from muster.llm import queries
from muster.llm.pii import (
    FlattenedTrees,
    default_detector,
    find_pii,
    redact_pii,
    train_pii_detector,
)
from muster.llm.pii_candidates import BASE_PII_KINDS, find_base_spans, find_candidates
from muster.llm.pii_examples import ANNOTATED_SCHEMA, generate_example
from muster.llm.spans import redact
from muster.workspace import create_small_dataframe
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    format_spans,
    sha256,
    write_documents,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 Write to jo.doe@mail.example.com today.": "😀 Write to [EMAIL] today.",
    "Mail jane [at] example [dot] org if you can.": "Mail [EMAIL] if you can.",
    "Please call (415) 555-0132 after noon.": "Please call [PHONE] after noon.",
    "Their SSN is 219-44-7305, they said.": "Their SSN is [SSN], they said.",
    "Paid by card 4111 1111 1111 1111 09/27 yesterday.": "Paid by card [CARD] 09/27 yesterday.",
    "Send it to DE89 3704 0044 0532 0130 00 soon.": "Send it to [IBAN] soon.",
    "The host 2001:db8::8a2e:370:7334 and 192.0.2.7 replied.": "The host [IP] and [IP] replied.",
}
NON_PII_TEXTS = [
    "It happened on 2021-03-04 at 10:11:12 and again on 04.03.2021.",
    "Your order 415-555-0132 costs 1 250 000 USD.",
    "Look at example.com for version 10.0.19041.1 of std::vector.",
    "See ISBN 978-3-16-148410-1, printed 1999-2004.",
    "The commit f95017526fc608ad71587f8ea5418b66ff2e6d38 sets pi to 3.14159265.",
]


def reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            digit if position % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for position, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    kinds = [kind for kind in PATTERNS if kind != "email" or "@" in text]
    return [
        (kind, *m.span())
        for kind in kinds
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"a.@_+- (é1", "a@b.c", "1.2.", "0255", "256", "4111 1111", "+49 30 "]
        ),
        max_size=14,
    )
)
def test_linear_time_patterns_match_reference_regexes(pieces):
    text = "".join(pieces)
    assert [span[:3] for span in find_base_spans(text)] == reference_pii_spans(text)


def test_report_includes_all_base_spans_and_adds_none_to_clean_documents(
    spark, corpus, tmp_path
):
    texts = [*corpus[1], *REDACTION_CASES]
    report_df = queries.pii_report(spark, write_documents(tmp_path, texts))
    for row, text in zip(collect_sorted(report_df), texts, strict=True):
        spans = reference_pii_spans(text or "")
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in BASE_PII_KINDS),
            sha256(format_spans(spans)),
        )
        assert (
            format_spans(spans) in row.spans
            if text in REDACTION_CASES
            else row.spans == format_spans(spans)
        )


def test_redacts_pii_based_on_format_and_context(spark, detector):
    rows = collect_sorted(
        redact_pii(
            create_documents_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS, None, ""]),
            detector,
        )
    )
    assert [row.text for row in rows] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
        None,
        "",
    ]


def test_precision_and_recall_on_unseen_examples(detector):
    examples = [generate_example(seed) for seed in range(10**6, 10**6 + 1500)]
    true_spans = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    candidates = {
        (i, *span)
        for i, example in enumerate(examples)
        for span in find_candidates(example["text"])
    }
    spans_per_doc = detector.spans(pa.array([example["text"] for example in examples]))
    detected = {
        (i, *span[:3]): span[3]
        for i, doc_spans in enumerate(spans_per_doc)
        for span in doc_spans
    }
    model_spans = {span for span, is_base in detected.items() if not is_base}
    assert true_spans <= candidates and len(candidates) > 3 * len(true_spans)
    assert len(model_spans & true_spans) >= 0.97 * len(model_spans)
    assert len(true_spans & set(detected)) >= 0.95 * len(true_spans)


def test_flattened_tree_margins_match_spark_ml(spark):
    x = np.random.default_rng(0).integers(0, 9, (300, 3)).astype(float)
    y = 1.0 * (x[:, 0] * x[:, 1] > 3 * x[:, 2])
    df = create_small_dataframe(
        spark, zip(x.tolist(), y), "x array<double>, label double"
    )
    df = df.withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    expected = [row.rawPrediction[1] for row in model.transform(df).collect()]
    assert FlattenedTrees.of(model).margins(x) == pytest.approx(expected)


def test_redaction_merges_overlapping_spans():
    assert (
        redact("0123456789", [("a", 1, 5), ("b", 3, 7), ("c", 7, 8), ("d", 1, 2)])
        == "0[A][C]89"
    )


def test_scans_long_pathological_inputs(detector):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "0" * 9000 + ".1.2.3",
        "+1" + " " * 300_000,
        "a." * 100_000 + "@",
    ]
    assert [len(spans) for spans in detector.spans(pa.array(texts))] == [0, 0, 1, 0, 0]


def test_handles_edge_case_and_empty_inputs(spark, detector):
    rows = find_pii(
        create_edge_case_df(spark, "a@b.example", "spans"), detector
    ).collect()
    assert [row.spans for row in rows] == [[("email", 0, 11, True, 1.0)]] * 3
    assert find_pii(create_documents_df(spark, []), detector).collect() == []
    with pytest.raises(ValueError, match="too few"):
        train_pii_detector(
            create_small_dataframe(
                spark, [("555-0132", None), (None, None)], ANNOTATED_SCHEMA
            )
        )
