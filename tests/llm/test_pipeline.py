"""Tests for the corpus pipeline stages in sequence. All documents and PII are synthetic."""

import pytest

import corpus_pipeline
from signalyard.sources.local import create_local_dataframe
from signalyard.workspace import pin
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, write_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(4, 500)
CLEAN_DOCS = [(n, generate_text(5 + n, n)) for n in range(40)]
SPAM_DOCS = [(100 + n, "BUY!! " * (30 + 9 * n)) for n in range(40)]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[30][1]),
    (201, CLEAN_DOCS[31][1] + " more."),
    (202, f"{generate_text(20, 501)} {BENCHMARK_ITEM}"),
    (203, f"{generate_text(20, 502)} ask Maria Lopez at maria@example.com."),
]


def make_document_rows(texts: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, "en", f"source{len(text) % 3}", len(text))
        for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n, _ in CLEAN_DOCS[::2]] + [(n, 0) for n, _ in SPAM_DOCS[::2]]
    write_table(corpus_dir, "labels", labels, "doc_id bigint, quality int")
    write_table(
        corpus_dir, "benchmark", [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    return write_table(
        corpus_dir,
        "documents",
        make_document_rows(CLEAN_DOCS + SPAM_DOCS + INJECTED_DOCS),
        DOCUMENTS_SCHEMA,
    )


def test_pipeline_applies_every_stage(spark, folder, reports):
    result = corpus_pipeline.run(spark, folder).toPandas()
    assert [stage["documents"] for stage in reports("corpus stage")] == [
        44,
        42,
        41,
        41,
        len(result),
    ]
    assert (
        set(result.doc_id) <= {*range(40), 203}
        and (result.n_chars == result.text.str.len()).all()
    )


def test_stages_preserve_schema_and_handle_edge_cases(spark, folder):
    edge_case_rows = [
        (None, generate_text(9, 600), None, None, None),
        (300, generate_text(20_000, 601), None, None, None),
    ]
    blank_rows = [(301, None, None, None, None), (302, "", "", "", 0)]
    rows = (
        make_document_rows(CLEAN_DOCS[30:32] * 2 + SPAM_DOCS[:2] + INJECTED_DOCS)
        + edge_case_rows
    )
    output_columns = (
        "score",
        "accepted",
        "kept",
        "leaks",
        "contaminated",
        "replaced_kinds",
    )
    docs_df, blank_df = (
        with_conflicting_columns(
            create_local_dataframe(spark, r, DOCUMENTS_SCHEMA), *output_columns
        )
        for r in (rows, blank_rows)
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = pin(stage(spark, docs_df.union(blank_df), folder)).where(
            "length(text) > 0"
        )
        assert docs_df.dtypes == blank_df.dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [None, 30, 30, 31, 31, 200, 201, 202, 203, 300],
        [None, 30, 31, 202, 203, 300],
        [None, 30, 31, 203, 300],
        [None, 30, 31, 203, 300],
    ]
    masked_row = docs_df.where("doc_id = 203").first()
    assert "maria" not in masked_row.text.lower() and masked_row.n_chars == len(
        masked_row.text
    )
    assert_conflicting_columns_preserved(
        corpus_pipeline.mix_to_target_weights(spark, docs_df.union(blank_df), folder)
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(
            spark, create_local_dataframe(spark, [], DOCUMENTS_SCHEMA), folder
        ).collect()
        == []
    )
