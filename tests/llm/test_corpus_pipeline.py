import pytest

import corpus_pipeline
from muster.workspace import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents


@pytest.fixture(scope="module")
def finished(spark, sample_documents, tmp_path_factory):
    """Run the pipeline on sample and synthetic documents; return the input and output paths and the synthetic IDs."""
    clean_docs = [
        row
        for row in sample_documents
        if row["lang"] == "en" and not set(row["text"]) & set("|!$@=0123456789")
    ]
    words = list(dict.fromkeys(" ".join(row["text"] for row in clean_docs).split()))
    first_text, second_text = (
        " ".join(words[start : start + 400 : 2]) + "." for start in (0, 1)
    )
    # The email address and navigation menu are synthetic test data.
    synthetic_docs = {
        "original": first_text,
        "copy": first_text,
        "near_copy": f"{first_text} The end.",
        "personal": f"Home | News | About\n{second_text} Ask jo@mail.example.com now.",
        "foreign": "Это предложение написано по-русски. " * 20,
        "junk": " ".join(f"{word}###" for word in words[:90]),
    }
    texts = [
        *(row["text"] for row in sample_documents),
        *synthetic_docs.values(),
        *EDGE_CASE_TEXTS,
    ]
    languages = [row["lang"] for row in sample_documents] + [None] * (
        len(synthetic_docs) + len(EDGE_CASE_TEXTS)
    )
    data_dir = write_documents(tmp_path_factory.mktemp("raw"), texts, languages)
    output_dir = tmp_path_factory.mktemp("out")
    corpus_pipeline.run(spark, data_dir, output_dir)
    return (
        data_dir,
        output_dir,
        {
            name: doc_id
            for doc_id, name in enumerate(synthetic_docs, len(sample_documents))
        },
    )


def test_each_stage_filters_or_redacts_expected_documents(
    spark, finished, sample_documents
):
    _, output_dir, synthetic_ids = finished
    cases_per_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        rows_by_id = {
            row.doc_id: row
            for row in spark.read.parquet(f"{output_dir}/{stage_name}").collect()
        }
        assert all(
            list(row.asDict()) == list(sample_documents[0])
            for row in rows_by_id.values()
        )
        assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
        assert len(rows_by_id) >= 0.7 * len(sample_documents)
        cases_per_stage.append(
            [case for case, doc_id in synthetic_ids.items() if doc_id in rows_by_id]
        )
    assert cases_per_stage[0] == ["original", "copy", "near_copy", "personal", "junk"]
    assert cases_per_stage[1] == ["original", "copy", "near_copy", "personal"]
    assert cases_per_stage[2] == cases_per_stage[3] == ["original", "personal"]
    assert (
        rows_by_id[synthetic_ids["personal"]].text.endswith("Ask [EMAIL] now.")
        and "|" not in rows_by_id[synthetic_ids["personal"]].text
    )


def test_packed_tokens_decode_to_redacted_texts(spark, finished, tokenizer):
    _, output_dir, _ = finished
    tokens_by_doc = {}
    for segment in (
        spark.read.parquet(f"{output_dir}/packing").orderBy("start").collect()
    ):
        tokens_by_doc.setdefault(segment.doc_id, []).extend(segment.token_ids)
    redacted_texts = dict(
        spark.read.parquet(f"{output_dir}/pii").select("doc_id", "text").collect()
    )
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == redacted_texts


def test_rerun_reuses_completed_stages(spark, finished):
    data_dir, output_dir, _ = finished
    files_before = set(output_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() > 0
    assert set(output_dir.rglob("*.parquet")) == files_before


def test_stages_handle_all_null_rows_and_preserve_extra_columns(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept int, spans int, score int"
    df = create_small_dataframe(spark, [(None,) * 8] * 2, schema)
    results = [stage(spark, df, "") for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0, 0, 2, 2, 2]
    assert all(result.dtypes == df.dtypes for result in results[:-1])


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
