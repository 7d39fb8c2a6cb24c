"""Test the five pipeline stages end to end on a synthetic corpus with one case per stage."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from mastline.errors import InputError
from mastline.llm.queries import BYTE_TOKENIZER, read_corpus_table
from mastline.llm.tables import stored
from tests.llm.brute_force import token_ids
from tests.llm.corpus import SYLLABLES, random_text, write_tables


def packed_document_lengths(sequences_df):
    """Return the token count of each document in the boundary records, keyed by document ID."""
    return {
        boundary.doc_id: boundary.doc_tokens
        for row in sequences_df.collect()
        for boundary in row.boundaries
    }


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_docs = [
        (doc_id, random_text(doc_id, 90, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 8)
    ]
    question = random_text("question", 15)
    message = random_text("letter", 70)
    cases = [
        (100, "1234 5678"),
        (101, f"{clean_docs[3][1]} again"),
        (102, f"{random_text('leak', 60)} {question}"),
        (103, f"{message} jo@example.org", None, None, 0),
    ]
    input_dir = write_tables(
        spark, tmp_path, documents=clean_docs + cases, benchmark=[(1, question)]
    )

    docs_df = read_corpus_table(spark, input_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), remaining_ids in zip(
        filter_stages, [{101, 102, 103}, {102, 103}, {103}, {103}], strict=True
    ):
        result_df = stored(stage(spark, docs_df, input_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, rows = result_df, {row.doc_id: row for row in result_df.collect()}
        assert set(rows) == {*range(len(clean_docs)), *remaining_ids}
    assert (rows[103].text, rows[103].n_chars) == (
        f"{message} [EMAIL]",
        len(message) + 8,
    )
    assert all(rows[doc_id].text == text for doc_id, text, _ in clean_docs)
    expected_lengths = {
        doc_id: len(token_ids(row.text, BYTE_TOKENIZER, 0))
        for doc_id, row in rows.items()
    }
    assert packed_document_lengths(pack(spark, docs_df, input_dir)) == expected_lengths


def test_handles_edge_case_rows_and_packs_clean_documents(spark, odd_dir):
    packed_lengths = packed_document_lengths(
        corpus_pipeline.run_pipeline(spark, odd_dir)
    )
    assert {0, 1, *range(3, 24), None} <= set(packed_lengths)
    assert not {2, 100, 101} & set(packed_lengths)
    assert max(packed_lengths.values()) > 1_000_000


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, empty_dir, monkeypatch
):
    input_dir = write_tables(
        spark, tmp_path / "tables", documents=[(doc_id, "text") for doc_id in range(9)]
    )
    work_dir = tmp_path / "work"

    def run_with_filters(source_dir, **conditions):
        stages = [
            (name, lambda _, df, __, condition=condition: df.where(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_resumable_pipeline(
                spark, source_dir, str(work_dir)
            ).collect()
        )

    with pytest.raises(SparkRuntimeException):
        run_with_filters(
            input_dir, first="doc_id > 2", second="assert_true(doc_id < 8) IS NULL"
        )
    assert run_with_filters(input_dir, first="false", second="doc_id < 6") == [3, 4, 5]
    assert [
        json.loads((work_dir / f"{name}.json").read_text())["rows"]
        for name in ("first", "second")
    ] == [6, 3]
    with pytest.raises(InputError, match="holds the stages of"):
        run_with_filters(empty_dir, first="true")


def test_empty_input_produces_no_sequences(spark, empty_dir):
    assert corpus_pipeline.run_pipeline(spark, empty_dir).collect() == []
