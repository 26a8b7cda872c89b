"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import (
    assert_plans_scalable,
    get_formatted_plan,
    plans_written,
    read_rows,
)
from waybill.llm.__main__ import main
from waybill.llm.chat import rendered_conversations
from waybill.llm.exact_dedup import exact_copies
from waybill.llm.mixing import source_mix
from waybill.llm.spelling import spelling_variants
from waybill.session import materialize

pytestmark = pytest.mark.concurrent

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_output_propagates_downstream(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_random_text(rng, 100) for doc_id in range(60)}
    texts |= {
        100: "4 + 4 = 8",
        101: None,
        102: texts[1].upper(),
        103: texts[2] + " and a coda",
        104: texts[2] + " too",
    }
    rows = [
        (doc_id, text, "aa", "small" if doc_id >= 54 else "large")
        for doc_id, text in texts.items()
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    id_counts_by_stage, stage_docs = {}, documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = materialize(stage(spark, stage_docs, str(tmp_path)))
        assert stage_docs.dtypes == documents.dtypes
        id_counts_by_stage[name] = Counter(row.doc_id for row in stage_docs.collect())
    assert set(id_counts_by_stage["language_id"]) == set(texts) - {100, 101}
    assert set(id_counts_by_stage["exact_dedup"]) == set(
        id_counts_by_stage["language_id"]
    ) - {1}
    assert set(id_counts_by_stage["jaccard_join"]) == set(
        id_counts_by_stage["exact_dedup"]
    ) - {103, 104}
    assert {
        doc_id
        for doc_id, count in id_counts_by_stage["source_mix"].items()
        if count == 3
    } == {*range(54, 60), 102}
    assert (
        sum(
            len(split_on_whitespace(texts[doc_id]))
            for doc_id in id_counts_by_stage["source_mix"].elements()
        )
        == 6_000
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == id_counts_by_stage["source_mix"]
    )


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("language_id", 11),
        ("exact_dedup", 12),
        ("jaccard_join", 12),
        ("source_mix", 16),
        ("packing", 16),
    ],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, name, rows_out):
    rows = [
        (doc_id, text, "aa" if doc_id else None, None)
        for doc_id, text in generate_edge_case_texts()
    ]
    documents = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result = STAGES[name](spark, documents, "unused")
    if name == "packing":
        assert result.filter(result.start == 0).count() == rows_out
    else:
        result_rows = result.collect()
        assert result.dtypes == documents.dtypes
        assert len(result_rows) == rows_out and set(result_rows) <= set(
            documents.collect()
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "job", [exact_copies, source_mix, rendered_conversations, spelling_variants]
)
def test_dataframe_only_jobs_use_no_python_udfs(spark, sample_dir, job):
    with plans_written(spark) as plans:
        result = job(spark, sample_dir)
    assert_plans_scalable([*plans, get_formatted_plan(result)])


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["exact_copies", sample_dir, str(tmp_path / "copies.parquet")])
    assert len(read_rows(tmp_path, "copies")) == len(read_rows(sample_dir, "documents"))
