"""Test dashboard panels against hand-computed results, covering ties, nulls and empty strings."""

import pytest

from tests.samples import (
    BEV,
    PHEV,
    UNRESEARCHED,
    make_audit_row,
    day,
    make_dataframe,
    make_registration,
    values,
)
from voltmart.dashboards import monitoring
from voltmart.dashboards.insights import InsightsDashboard, top_makes_by_county
from voltmart.sources.inputs import create_literal_df

SILVER = [
    make_registration("1", county="Ash", model_year=2021, electric_range=100),
    make_registration(
        "2",
        county="Ash",
        model_year=2021,
        electric_range=0,
        cafv_eligibility=UNRESEARCHED,
    ),
    make_registration(
        "3", county="Ash", model_year=2021, make="ARC", ev_type=PHEV, electric_range=40
    ),
    *[
        make_registration(
            "4",
            county=None,
            make="ARC",
            electric_range=0,
            cafv_eligibility=UNRESEARCHED,
        )
    ]
    * 2,
    make_registration("5", county=None, model_year=None, electric_range=300),
    make_registration("6", county="", make="", ev_type="", electric_range=10),
    make_registration(None, county="", make=None, ev_type=None, electric_range=20),
    make_registration("7", county="Away", state="OR"),
]

# Panel name -> (columns to compare, expected rows in display order).
EXPECTED_ORDERED_PANELS = {
    "year_make_table": (
        "model_year make registration_count",
        [
            (2021, "TESLA", 2),
            (2021, "ARC", 1),
            (2022, "ARC", 2),
            (2022, None, 1),
            (2022, "", 1),
            (None, "TESLA", 1),
        ],
    ),
    "county_table": ("county county_rank", [("Ash", 1), (None, 1), ("", 3)]),
    "county_type_table": (
        "county ev_type",
        [("", ""), ("", None), ("Ash", BEV), ("Ash", PHEV), (None, BEV)],
    ),
    "headline": ("*", [(8, 3, 3, "Ash")]),
    "top_makes": ("*", [("ARC", 3), ("TESLA", 3), ("", 1)]),
    "make_summary": ("*", [("ARC", 3, 40), ("TESLA", 3, 200), ("", 1, 10)]),
    "ev_type_by_year": (
        "*",
        [
            (2021, "", 0),
            (2021, BEV, 2),
            (2021, PHEV, 1),
            (2022, "", 1),
            (2022, BEV, 2),
            (2022, PHEV, 0),
        ],
    ),
    "bev_share": ("*", [(4, 1, 80)]),
    "range_coverage": ("*", [(6, 2, 25)]),
    "weighted_range_by_year": ("*", [(2021, 3, 80), (2022, 2, 15)]),
}


def make_metric_result(day_offset, metric_name, value, **overrides):
    metric = {
        "metric_database": "DB",
        "metric_schema": "S",
        "metric_name": metric_name,
        "column_names": ["a", None],
    }
    table = {
        "table_database": "REGISTRY",
        "table_schema": "SILVER",
        "table_name": "EV_REGISTRATIONS",
    }
    return (
        {"measurement_time": day(day_offset), "measured_value": value}
        | metric
        | table
        | overrides
    )


METRIC_RESULTS = [
    make_metric_result(0, "ROW_COUNT", 0),
    make_metric_result(1, "ROW_COUNT", 5),
    make_metric_result(1, "NULL_COUNT", None, metric_schema=None, column_names=[]),
    make_metric_result(1, "NULL_COUNT", 0, column_names=None),
    make_metric_result(2, "FRESHNESS", 3600),
    make_metric_result(3, "FRESHNESS", 3601, table_database="registry"),
]


@pytest.fixture(scope="module")
def dashboard(spark):
    return InsightsDashboard.of_silver(
        make_dataframe(spark, "ev_registrations", SILVER)
    )


@pytest.fixture(scope="module")
def results(spark):
    return make_dataframe(spark, "metric_results", METRIC_RESULTS)


@pytest.mark.parametrize("panel", EXPECTED_ORDERED_PANELS)
def test_panel_returns_expected_rows_in_order(dashboard, panel):
    columns, expected = EXPECTED_ORDERED_PANELS[panel]
    assert getattr(dashboard, panel)().select(*columns.split()).collect() == expected


@pytest.mark.parametrize("view", ["year_make", "county", "county_type"])
def test_registered_view_returns_expected_rows_in_order(spark, dashboard, view):
    dashboard.register_tables()
    columns, expected = EXPECTED_ORDERED_PANELS[f"{view}_table"]
    assert (
        spark.table(f"insights_{view}").select(*columns.split()).collect() == expected
    )


def test_exact_range_averages_only_researched_vehicles(dashboard):
    range_df = dashboard.exact_range_by_year()
    assert values(range_df, *range_df.columns) == [
        (2021, 2, 70),
        (2022, 2, 15),
        (None, 1, 300),
    ]


def test_county_panels_exclude_null_counties_but_keep_empty_strings(spark, dashboard):
    detail_df = dashboard.county_detail()
    makes_df = top_makes_by_county(make_dataframe(spark, "ev_registrations", SILVER))
    empty_county_rows = {("", "", 1, 2, 1), ("", None, 1, 2, 1)}
    ash_rows = {("Ash", BEV, 2, 3, 2), ("Ash", PHEV, 2, 3, 1)}
    assert set(detail_df.collect()) == empty_county_rows | ash_rows
    assert set(makes_df.collect()) == {
        ("", "", 1, 1, 100),
        ("Ash", "TESLA", 1, 2, 200 / 3),
        ("Ash", "ARC", 2, 1, 100 / 3),
    }


def test_recent_results_break_ties_by_name_with_nulls_last(results):
    assert monitoring.recent_results(results).select(
        "dmf_name", "columns_checked", "metric_value"
    ).collect() == [
        ("DB.S.FRESHNESS", "a, ", 3600),
        (None, "", None),
        ("DB.S.NULL_COUNT", None, 0),
        ("DB.S.ROW_COUNT", "a, ", 5),
        ("DB.S.ROW_COUNT", "a, ", 0),
    ]


def test_totals_count_failed_measurements_as_zero(results):
    all_time_df = monitoring.metric_totals(results)
    recent_df = monitoring.recent_totals(results)
    assert sorted(all_time_df.collect()) == [
        ("FRESHNESS", 1, 3600),
        ("NULL_COUNT", 2, 0),
        ("ROW_COUNT", 2, 5),
    ]
    assert sorted(recent_df.collect()) == [
        ("FRESHNESS", 1, 3600),
        ("NULL_COUNT", 0, 0),
        ("ROW_COUNT", 1, 5),
    ]


def test_failure_thresholds_are_metric_specific(results):
    assert values(
        monitoring.flagged_results(results),
        "metric_name",
        "metric_value",
        "is_nonzero",
        "is_failing",
    ) == [
        ("FRESHNESS", 3600, True, False),
        ("ROW_COUNT", 0, False, True),
        ("ROW_COUNT", 5, True, False),
    ]
    freshness = (
        monitoring.freshness_history(results)
        .select("table_database", "status")
        .collect()
    )
    assert freshness == [("registry", "STALE (>60 min)"), ("REGISTRY", "FRESH")]


def test_latest_reconciliation_breaks_timestamp_ties_by_audit_id(spark):
    audit_rows = [
        make_audit_row(9, day(0), "PASS"),
        make_audit_row(2, day(1), None),
        make_audit_row(1, day(1), ""),
    ]
    audit_df = make_dataframe(spark, "run_audit", audit_rows)
    assert [
        row.audit_id for row in monitoring.reconciliation_history(audit_df).collect()
    ] == [2, 1, 9]
    counts_df = create_literal_df(
        spark,
        [(3, 2, 1)],
        "bronze_row_count long, silver_row_count long, gold_fact_count long",
    )
    layers = [("BRONZE", 3), ("GOLD_FACT", 1), ("SILVER", 2)]
    for log_df, status in ((audit_df, None), (audit_df.limit(0), "NO RUNS")):
        assert sorted(monitoring.headline(counts_df, log_df).collect()) == [
            (*layer, status, "ISSUE") for layer in layers
        ]


def test_failed_refresh_updates_state_but_not_data_timestamp(spark):
    entry = {
        "schema_name": "GOLD",
        "table_name": "T",
        "logged_at": day(1),
        "target_lag": "",
    }
    log_rows = [
        entry
        | {"refresh_id": 1, "data_timestamp": day(0), "scheduling_state": "ACTIVE"},
        entry | {"refresh_id": 2},
    ]
    status_df = monitoring.refresh_status(
        make_dataframe(spark, "refresh_log", log_rows)
    )
    assert status_df.collect() == [("GOLD", "T", "", None, None, day(0))]
