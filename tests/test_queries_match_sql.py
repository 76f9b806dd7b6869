"""Verify that each built-in query returns the same rows as its reference SQL, where available."""

import re
from pathlib import Path

import pytest

import voltmart
from tests.comparison import assert_same_rows, run_reference_sql
from voltmart import plain_sql
from voltmart.cli import discover_queries

QUERIES = discover_queries()
SQL_STATEMENTS = {
    path.stem: f"{path.parent.parent.name}/{path.stem}"
    for path in sorted(Path(voltmart.__file__).parent.glob("*/sql/*.sql"))
    if path.stem in QUERIES
}
# Sorted by timestamp descending, but the order of ties is nondeterministic.
PARTIALLY_ORDERED_QUERIES = {"freshness_history"}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    statement = plain_sql.load(SQL_STATEMENTS[name])
    check_order = name not in PARTIALLY_ORDERED_QUERIES and bool(
        re.search(r"\nORDER BY [^)]*\Z", statement)
    )
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_reference_sql(data_dir, statement),
        check_order,
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) <= 1


def test_freshness_history_is_sorted_by_time_descending(spark, sample_dir):
    timestamps = [
        row.measurement_time
        for row in QUERIES["freshness_history"](spark, sample_dir).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)
