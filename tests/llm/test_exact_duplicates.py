import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, collect_row_counts, documents
from voltmart.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from voltmart.llm.queries import exact_duplicates
from voltmart.plain_sql import load

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a\r\n \x0b\x0cb",
    "a\u00a0b",
    " a b",
    "\na b",
    "A b",
    "b a",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(WHITESPACE_VARIANTS),
    *((doc_id, "a third of all rows") for doc_id in range(100, 400)),
    (20, LONG_TEXT.replace(" ", "\n")),
    (21, LONG_TEXT[:-1] + "x"),
]


def expected_groups(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


parametrize_digest = pytest.mark.parametrize(
    "options",
    [{}, {"digest": lambda text: F.length(text) % 2, "salts": 2}],
    ids=["default", "nearly all digests collide"],
)


@parametrize_digest
def test_groups_by_normalised_text(spark, options):
    groups = find_exact_duplicate_groups(
        documents(spark, ROWS, partitions=7), **options
    )
    assert collect_row_counts(
        groups, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_groups(ROWS)


def test_duplicate_rows_across_salts_form_one_group(spark):
    rows = [
        *[(None, "again")] * 90,
        *[(7, "and again")] * 90,
        (3, "and  again"),
        *[(5, "thrice")] * 3,
    ]
    groups = find_exact_duplicate_groups(documents(spark, rows, partitions=7), salts=4)
    assert collect_row_counts(
        groups, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_groups(rows)


@parametrize_digest
def test_keeps_one_unchanged_row_per_group(spark, options):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, **options)
    assert deduped_df.dtypes == docs.dtypes
    row_counts = collect_row_counts(deduped_df, "doc_id", "text")
    assert row_counts.keys() <= set(ROWS)
    assert Counter(doc_id for doc_id, _ in row_counts.elements()) == Counter(
        r[0] for r in expected_groups(ROWS) if r[3]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_remaining_columns_break_ties_on_id_and_text(spark, partitions):
    docs = documents(spark, [(1, "same", source) for source in "dbace"], partitions)
    assert collect_row_counts(drop_exact_duplicates(docs), "source") == {("a",): 1}


def test_deduplication_preserves_bytes_and_types(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "id AS doc_id",
        "cast(X'61FF62' AS string) AS text",
        "timestamp'2026-11-01 09:30:00Z' AS fetched_at",
        "timestamp_ntz'2026-03-08 02:30:00' AS written_at",
        "1.50 AS price",
        "array(named_struct('a b', X'00')) AS parts",
        "null AS nothing",
    )
    deduped_df = drop_exact_duplicates(docs)
    comparison_exprs = ["hex(text)", "to_json(struct(*))"]
    assert deduped_df.dtypes == docs.dtypes
    assert (
        deduped_df.selectExpr(comparison_exprs).collect()
        == docs.where("doc_id = 0").selectExpr(comparison_exprs).collect()
    )


def test_deduplication_merges_and_shuffles_documents_once(spark):
    assert (
        get_executed_plan(drop_exact_duplicates(documents(spark, ROWS))).count(
            "MapInArrow"
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        connection.sql(load("llm/exact_duplicates")).to_arrow_table(),
    )
