import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from muster.llm import queries
from muster.llm.kneser_ney import compute_cross_entropies
from muster.llm.language import (
    Calibration,
    identify_language,
    filter_identified_documents,
    train_language_identifier,
)
from muster.llm.tables import read_documents
from muster.workspace import create_small_dataframe
from tests.llm.corpus import (
    create_edge_case_df,
    collect_sorted,
    create_documents_df,
    write_documents,
)


def labelled(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def reference_kneser_ney_bits(training_texts, text, order):
    """Compute cross-entropy in bits with the recursive definition of interpolated Kneser-Ney on lowercase words."""

    def extract_ngrams(words):
        padded = f"{' ' * (order - 1)}{words} "
        return [padded[start : start + order] for start in range(len(words) + 1)]

    counts = {
        order: Counter(
            ngram for words in training_texts for ngram in extract_ngrams(words)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram):
        if not ngram:
            return 2.0**-17
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.9)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        discounted_count = max(order_counts[ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark, sample_dir):
    """Train a language identifier on every sample language except Spanish."""
    return train_language_identifier(
        read_documents(spark, sample_dir, "lang").filter("lang != 'es'"),
        hold_back_one_in=3,
    )


def test_cross_entropy_matches_reference_implementation(spark):
    training_texts = ["the cat sat on the mat", "that hat is thin", "a tin of these"]
    model = train_language_identifier(
        labelled(spark, [("en", text) for text in training_texts])
    )
    texts = pa.array(["... The THIN, 12 cats!", "", "zebra"])
    bits = compute_cross_entropies(
        texts, list(model.models.values()), model.order, model.symbols
    )[:, 0]
    expected = [
        reference_kneser_ney_bits(training_texts, "the thin cats", 4),
        math.nan,
        reference_kneser_ney_bits(training_texts, "zebra", 4),
    ]
    assert bits == pytest.approx(expected, rel=1e-5, nan_ok=True)


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus, sample_documents, tmp_path
):
    data_dir, texts = corpus
    rows = collect_sorted(queries.language_report(spark, data_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    is_correct = [
        row.lang_pred == document["lang"]
        for row, document in zip(rows, sample_documents)
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97
    assert np.mean([row.accepted for row in rows[: len(sample_documents)]]) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]

    true_labels = [row["lang"] for row in sample_documents] + [None] * len(texts)
    corrupted_labels = [
        "xx" if row.held_out else language for row, language in zip(rows, true_labels)
    ]
    assert (
        collect_sorted(
            queries.language_report(
                spark, write_documents(tmp_path, texts, corrupted_labels)
            )
        )
        == rows
    )


def test_rejects_unseen_languages(spark, identifier, sample_documents):
    spanish_texts = [
        row["text"]
        for row in sample_documents
        if row["lang"] == "es" and row["n_chars"] > 200
    ]
    unsupported_texts = [
        *spanish_texts,
        "Это предложение написано по-русски.",
        "qxzj vkwq zzjx pqvk",
        "123",
        None,
    ]
    assert (
        filter_identified_documents(
            create_documents_df(spark, unsupported_texts), identifier
        ).collect()
        == []
    )


def test_threshold_retains_in_language_texts_when_distributions_overlap():
    in_language_hist, other_language_hist = (
        np.bincount(np.arange(start, start + 100), minlength=641) for start in (50, 60)
    )
    assert (
        Calibration.fit(in_language_hist, other_language_hist, 0.02).max_bits
        == 147 / 32
    )


def test_pruned_models_respect_max_grams_and_stay_accurate(spark, sample_dir):
    df = read_documents(spark, sample_dir, "lang")
    pruned_identifier = train_language_identifier(df, max_grams=2000)
    assert (
        sum(
            np.count_nonzero(model.shares)
            for model in pruned_identifier.models.values()
        )
        <= 2000
    )
    assert (
        identify_language(df, pruned_identifier).filter("lang = lang_pred").count()
        >= 0.97 * df.count()
    )


def test_pruning_keeps_lower_order_ngrams_over_frequent_higher_order_ngrams(spark):
    text = "".join(
        Random(0).choices("abcde", weights=[5, 4, 3, 2, 1], k=20_000)
    ).replace("eee", "a")
    df = labelled(spark, [("xx", text)] * 10)
    full_model, pruned_model = (
        train_language_identifier(df, max_grams=size).models["xx"]
        for size in (10_000, 300)
    )
    assert (
        np.count_nonzero(pruned_model.shares)
        <= 300
        < np.count_nonzero(full_model.shares)
    )
    unseen_ngrams = np.array(
        [list(map(ord, ngram)) for ngram in ("zabc", "zzed", "eeea")], "<u4"
    )
    assert (
        pruned_model.bits(unseen_ngrams)
        == pytest.approx(full_model.bits(unseen_ngrams))
        and pruned_model.bits(unseen_ngrams).max() < 4
    )


def test_breaks_ties_by_language_order(spark):
    rows = [
        ("b", "same text"),
        ("a", "same text"),
        ("c", "42"),
        (None, "x"),
        ("d", None),
    ]
    tied_identifier = train_language_identifier(labelled(spark, rows))
    assert list(tied_identifier.models) == ["a", "b"]
    assert (
        identify_language(create_documents_df(spark, ["same"]), tied_identifier)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_edge_case_and_empty_inputs(spark, identifier, sample_documents):
    df = create_edge_case_df(
        spark, sample_documents[0]["text"], "score", "accepted", "lang_pred"
    )
    predicted = [row.lang_pred for row in identify_language(df, identifier).collect()]
    assert predicted == [sample_documents[0]["lang"]] * 3
    assert filter_identified_documents(df, identifier).collect() == df.collect()
    assert identify_language(create_documents_df(spark, []), identifier).collect() == []
    untrained_predictions_df = identify_language(
        create_documents_df(spark, ["word", "42"]),
        train_language_identifier(labelled(spark, [])),
    )
    assert [
        (row.lang_pred, row.accepted)
        for row in collect_sorted(untrained_predictions_df)
    ] == [("und", True), ("und", False)]
