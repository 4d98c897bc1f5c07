"""All keys and passwords in this module are fake or randomly generated test data."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import queries, secret_scan
from muster.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    generate_decoys,
    compute_deviations,
    infer_encoding,
)
from muster.llm.secret_scan import (
    BASE_KINDS,
    adjust_p_values,
    base_spans,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    format_spans,
    sha256,
    write_documents,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIER_PARTS = "get set user name http request buffer index parse value config node list item count max text json".split()


def reference_secret_spans(text):
    rules = (
        ("assign", ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = []
    for kind, pattern, group, min_length in rules:
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def random_keys(encoding, length, count):
    rng = Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*" =:'\"gé", "ToKen", "toKen", "api_key=", "AKIA", "0123456", "abcdef"]
        ),
        max_size=14,
    )
)
def test_base_spans_match_reference_regexes(pieces):
    text = "".join(pieces)
    assert sorted(
        (span[:3] for span in base_spans(text)), key=lambda span: span[1]
    ) == reference_secret_spans(text)


def test_report_includes_all_base_spans_and_adds_none_to_clean_documents(
    spark, corpus, tmp_path
):
    texts = [
        *corpus[1],
        f"😀 AKIA{'0' * 16} and \"Password\": 'not-a-real-one' but token=short",
    ]
    for row, text in zip(
        collect_sorted(queries.secrets_report(spark, write_documents(tmp_path, texts))),
        texts,
        strict=True,
    ):
        spans = reference_secret_spans(text or "")
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        assert row[1:] == (*counts, sha256(format_spans(spans)), format_spans(spans))


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_key_scores_have_zero_mean_and_unit_variance(encoding):
    scores = run_randomness_tests(random_keys(encoding, 40, 3000), ENCODINGS[encoding])[
        :, [0, 2, 3]
    ]
    assert (
        np.abs(scores.mean(axis=0)).max() < 0.1
        and np.abs(scores.std(axis=0) - 1).max() < 0.1
    )
    assert infer_encoding(random_keys(encoding, 999, 1)[0]) == encoding


def test_randomness_tests_detect_skewed_alternating_and_ascending_patterns():
    skewed = "a7" * 16
    alternating = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d"
    ascending = "00112233445566778899aabbccddeeff"
    scores = run_randomness_tests([skewed, alternating, ascending], ENCODINGS["hex"])
    assert scores[0, 0] > 4 and scores[1, 2] > 4 and scores[2, 3] > 4


def test_false_discovery_rate_is_controlled_among_many_identifiers(spark):
    rng = Random(0)
    sampled_parts = (
        rng.sample(IDENTIFIER_PARTS, rng.randint(5, 9)) for _ in range(6000)
    )
    identifiers = {
        "".join(map(str.capitalize, parts)) + str(i % 9)
        for i, parts in enumerate(sampled_parts)
    }
    short_keys = random_keys("base62", 20, 60)
    long_keys = random_keys("base62", 48, 60)
    flagged = {
        row.text
        for row in find_secrets(
            create_documents_df(spark, [*identifiers, *short_keys, *long_keys])
        ).collect()
        if row.spans
    }
    assert len(flagged & identifiers) <= 0.05 * len(flagged)
    assert len(flagged & set(short_keys)) < len(flagged & set(long_keys)) >= 55


def test_detects_rare_keys_among_many_paths_of_equal_length(spark):
    rng, keys = Random(0), random_keys("base64", 96, 20)
    keys = [key for key in keys if infer_encoding(key) == "base64"]
    paths = {
        "/".join(map(str.capitalize, rng.choices(IDENTIFIER_PARTS, k=25)))[:96]
        for _ in range(300_000)
    }
    assert len(paths) == 300_000
    flagged_df = find_secrets(create_documents_df(spark, [*paths, *keys])).filter(
        "size(spans) > 0"
    )
    flagged = {
        row.text: [span[:3] for span in row.spans] for row in flagged_df.collect()
    }
    fully_matched_keys = [
        key for key in keys if flagged.get(key) == [("random", 0, 96)]
    ]
    assert set(flagged) <= set(keys) and len(fully_matched_keys) >= 0.9 * len(keys) > 0


@pytest.mark.parametrize(
    "encoding, band", [("hex", 20), ("base32", 48), ("base64", 48)]
)
def test_fitted_p_values_are_not_underestimated_on_larger_decoy_sample(encoding, band):
    deviations = compute_deviations(
        generate_decoys(encoding, band, 100_000), [encoding] * 100_000
    )
    cumulative_counts = np.cumsum(np.bincount(secret_scan._bin_deviations(deviations)))
    p_values = secret_scan._estimate_p_values(encoding, band)
    assert (
        (np.diff(p_values) >= 0).all() and 0 < p_values[0] < 1e-5 and p_values[-1] == 1
    )
    assert (cumulative_counts <= 2 * len(deviations) * p_values + 3).all()


def test_redacts_prefixed_and_duplicated_keys(spark):
    key = random_keys("base62", 40, 1)[0]
    upper_hex_key = random_keys("upper_hex", 64, 1)[0]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "src/main/resources/application_settings",
        "A1" * 20,
        None,
    ]
    texts = [
        f"use deploy_settings_for_the_live_site_{key} here",
        *[f"{upper_hex_key}."] * 50,
        *non_secrets,
    ]
    expected = [
        "use deploy_settings_for_the_live_site_[RANDOM] here",
        *["[RANDOM]."] * 50,
        *non_secrets,
    ]
    assert [
        row.text
        for row in collect_sorted(redact_secrets(create_documents_df(spark, texts)))
    ] == expected


def test_adjusted_p_values_match_benjamini_hochberg():
    p_values = np.array([0.001, 0.02, 0.03, 0.5])
    counts = np.array([1, 1, 6, 2])
    assert adjust_p_values(p_values, counts) == pytest.approx(
        [0.01, 0.0375, 0.0375, 0.5]
    )


def test_handles_edge_case_and_empty_inputs(spark):
    rows = find_secrets(
        create_edge_case_df(spark, "f" * 16, "spans", "token")
    ).collect()
    assert [row.spans for row in rows] == [[("hex", 0, 16, True, 1.0)]] * 3
    assert find_secrets(create_documents_df(spark, [])).collect() == []
