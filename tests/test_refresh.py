"""Incremental refresh must always produce the same result as a full rebuild."""

import random

import pytest
from tests.samples import day, document, make_export, make_dataframe, record, values
from voltmart.cli import discover_queries
from voltmart.plans.refresh import refresh_tables
from voltmart.silver.quarantine import dropped_records


def test_quarantine_preserves_full_content_of_dropped_records(spark):
    export_json = make_export(
        ["bookkeeping", *record("1")[1:], "trailer"],
        record("1"),
        "page break",
        {"page": 2},
        record(None),
    )
    dropped_df = dropped_records(
        make_dataframe(spark, "ev_raw", [document(export_json, "a.json", day(0))])
    ).orderBy("record_index")
    duplicate_row, *non_array_rows = dropped_df.collect()
    assert (
        duplicate_row.fields[0],
        duplicate_row.fields[-1],
        duplicate_row.stray_text,
    ) == ("bookkeeping", "trailer", None)
    assert [row.stray_text for row in non_array_rows] == ["page break", '{"page":2}']
