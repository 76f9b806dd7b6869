"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tests.comparison import get_executed_plan
from voltmart.cli import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    setting("spark.sql.debug.maxToStringFields", "200")
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_counties", {"county", "dol_vehicle_id"}),
        ("yoy_growth_pct", {"model_year", "dol_vehicle_id"}),
        ("tesla_share_by_county", {"county", "make"}),
        ("utility_adoption", {"electric_utility", "county", "ev_type"}),
        ("top_makes", {"model_year", "make", "ev_type"}),
        ("county_detail", {"county", "ev_type"}),
    ],
)
def test_silver_is_scanned_once_with_column_pruning_and_predicate_pushdown(
    plan_of, name, columns
):
    (scan,) = re.findall(r"FileScan parquet.*", plan_of(name))
    assert "EqualTo(state,WA)" in scan
    assert set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])) == {
        "state",
        *columns,
    }


@pytest.mark.parametrize(
    "name",
    [
        "flatten_records",
        "validate_documents",
        "rejected_field_values",
        "load_change_summary",
        "reconcile_refresh_lag",
    ],
)
def test_valid_document_is_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("StructField(data,ArrayType(ArrayType(StringType") == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)
