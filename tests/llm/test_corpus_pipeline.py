"""End-to-end and per-stage tests for the corpus pipeline, including edge-case and empty input."""

import pytest

import corpus_pipeline
from lanegauge.cluster import materialize_table
from lanegauge.llm.mixing import ADDED_COLUMNS
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_documents_df,
    generate_text,
)

QUESTION = generate_text(0, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    injected_texts = {
        20: "junk " * 50,
        21: generate_text(21, 100),
        22: replace_words(generate_text(21, 100), [50]),
        23: f"{generate_text(23, 100)} {QUESTION}",
        # Fake credential for testing.
        24: f"{generate_text(24, 100)} password=0a1b2c3d",
    }
    docs_df = make_edge_case_documents_df(spark).unionByName(
        documents(spark, injected_texts), allowMissingColumns=True
    )
    input_columns = docs_df.columns
    retained_ids = [None, -(2**63), 6, 8, 9, 21, 24]
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), extra_ids in zip(
        filter_stages, [[8, 9, 22, 23], [23], [], []], strict=True
    ):
        docs_df = materialize_table(stage(spark, docs_df, folder))
        assert docs_df.columns == input_columns
        actual_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
        assert sorted(actual_ids, key=str) == sorted(retained_ids + extra_ids, key=str)
    redacted = docs_df.filter("doc_id = 24").first()
    assert redacted.text.endswith(" password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert {row.doc_id for row in mix_stage(spark, docs_df, folder).collect()} <= set(
        retained_ids
    )


def test_empty_corpus_returns_empty_mixture(spark, folder):
    empty_df = documents(spark, {})
    empty_df.write.parquet(f"{folder}/documents.parquet")
    mixture_df = corpus_pipeline.run(spark, folder)
    assert (
        mixture_df.columns == [*empty_df.columns, *ADDED_COLUMNS]
        and mixture_df.isEmpty()
    )
