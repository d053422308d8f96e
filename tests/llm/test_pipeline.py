"""Tests for the corpus pipeline, using a corpus seeded with one case per stage."""

from random import Random

import pytest

import corpus_pipeline
from stakescope.scratch import materialize_to_parquet
from tests.llm.corpus import (
    assert_rows_equal,
    documents,
    make_edge_case_rows,
    generate_random_text,
)
from tests.llm.test_bpe import expected_for
from tests.rows import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_random_text(Random(-1), 20)
NOTICE = "All rights reserved."


def store(spark, data_dir, texts) -> str:
    rows = [
        (n, text, "en", f"site{n}", text and len(text)) for n, text in enumerate(texts)
    ]
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = frame(spark, [(0, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content_and_remaining_docs_are_encoded(
    spark, tmp_path
):
    clean_texts = [generate_random_text(Random(seed), 80) for seed in range(10, 15)]
    texts = [f"{text}\n{NOTICE}" for text in clean_texts]
    texts += [
        "too short",
        None,
        f"{clean_texts[0]} again",
        f"{generate_random_text(Random(20), 80)} {QUESTION}",
    ]
    texts += [generate_random_text(Random(21), 60)] * 5
    data_dir = store(spark, tmp_path, texts)

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert all(row.n_chars == len(row.text) for row in output_df.collect())
        removed_ids[name] = sorted(
            row.doc_id for row in docs_df.join(output_df, "doc_id", "anti").collect()
        )
        docs_df = output_df
    assert removed_ids == {
        "quality_rules": [5, 6],
        "line_dedup": [],
        "near_duplicates": [7, 10, 11, 12, 13],
        "decontaminate": [8],
    }
    encoded = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids").collect()
    )
    expected_docs = [*enumerate(clean_texts), (9, texts[9])]
    assert_rows_equal(
        encoded, [(doc_id, expected_for(text)[0]) for doc_id, text in expected_docs]
    )


@pytest.mark.parametrize(
    "stage, rows_kept", [*zip(corpus_pipeline.STAGES, [5, 13, 12, 13, 13])]
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, stage, rows_kept
):
    docs_df = documents(
        spark, [(*row, None) for row in make_edge_case_rows()], "source"
    )
    output_df = stage[1](spark, docs_df, store(spark, tmp_path, []))
    assert len(output_df.collect()) == rows_kept
    assert output_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.STAGES[-1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [])).collect() == []
