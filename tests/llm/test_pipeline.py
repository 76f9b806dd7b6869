from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    replace_words,
    generate_text,
)
from voltmart.llm.corpus import SCHEMAS
from voltmart.sources.inputs import create_literal_df

BENCHMARK_ITEM = generate_text(7, 20)
CLEAN_ROWS = [
    (i, generate_text(1000 + i, 100), "web" if i % 5 else "books") for i in range(100)
]
# Synthetic text with deliberate noise.
LOW_QUALITY_ROWS = [
    (100 + i, generate_text(2000 + i, 100).replace(" ", "### "), "web")
    for i in range(30)
]
INJECTED_ROWS = [
    (200, CLEAN_ROWS[0][1].replace(" ", "  ", 1), "books"),
    (201, replace_words(CLEAN_ROWS[5][1], 50), "books"),
    (
        202,
        f"{generate_text(3000, 50)} {BENCHMARK_ITEM} {generate_text(3001, 30)}",
        "books",
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "xx", source, len(text))
            for doc_id, text, source in CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
        ],
        "labels": [
            (doc_id, int(doc_id < 100), 0)
            for doc_id, _, _ in CLEAN_ROWS[::2] + LOW_QUALITY_ROWS[::2]
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_pipeline_keeps_only_clean_documents_and_upsamples_small_source(
    spark, data_dir
):
    sample_counts = Counter(
        doc_id
        for (doc_id,) in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    )
    assert max(sample_counts) < 100
    assert {sample_counts[doc_id] for doc_id in range(0, 100, 5)} == {1, 2}
    assert {sample_counts[doc_id] for doc_id in range(100) if doc_id % 5} == {0, 1}
    assert sample_counts.total() == pytest.approx(80, abs=1)


@pytest.mark.parametrize(
    ("number", "dropped"),
    [
        (0, LOW_QUALITY_ROWS),
        (1, INJECTED_ROWS[:1]),
        (2, INJECTED_ROWS[:2]),
        (3, INJECTED_ROWS[2:]),
    ],
    ids=range(4),
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, data_dir, number, dropped
):
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    filtered_df = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    edge_case_counts = Counter((*row, None) for row in EDGE_CASE_ROWS)
    assert collect_row_counts(
        filtered_df, "doc_id", "text", "source"
    ) - edge_case_counts == Counter(rows) - Counter(dropped)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_literal_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
