"""Verify that data quality checks detect the issues they target."""

from datetime import timedelta

import pytest

from tests.samples import make_audit_row, day, make_dataframe, make_registration, values
from voltmart.gold.dimensions import VEHICLE
from voltmart.gold.fact import fact_rows, write_star
from voltmart.quality import metrics, notices, reconciliation
from voltmart.quality.metrics import DIMENSION_TABLES, FACT, SILVER, MetricCheck
from voltmart.silver.registrations import add_registration_flags
from voltmart.sources.inputs import create_literal_df


def counts(spark, *rows):
    return create_literal_df(
        spark, rows, ", ".join(f"{name} long" for name in reconciliation.COUNTS)
    )


def test_reconciliation_status_for_each_mismatch_combination(spark):
    status_df = reconciliation.with_reconciliation_status(
        counts(spark, (9, 7, 7, 7), (9, 7, 5, 5), (9, 7, 7, 8), (9, 7, 5, 4))
    )
    assert [(row.overall_status, row.notes) for row in status_df.collect()] == [
        ("PASS", "All reconciliations passed."),
        ("WARN", "Bronze→Silver mismatch. Gap: 2 rows. Possible refresh lag."),
        ("WARN", "Silver→Fact mismatch. Gap: -1 rows. Fact DT may be refreshing."),
        (
            "FAIL",
            "Both reconciliations failed. Bronze→Silver gap: 2. Silver→Fact gap: 1",
        ),
    ]


def test_append_audit_requires_batch_id(spark, lake):
    with pytest.raises(ValueError, match="batch id"):
        reconciliation.append_audit(
            lake.audit, counts(spark, (0, 0, 0, 0)), None, day(0)
        )
    assert not lake.audit.exists()


def test_configured_checks_count_injected_violations(spark):
    valid_rows = [
        make_registration("1", model_year=1990),
        make_registration("2", model_year=2028, electric_range=None),
    ]
    invalid_rows = [
        make_registration(None, make=None, electric_range=0),
        *[make_registration("3", model_year=2029, county="")] * 3,
    ]
    silver_df = make_dataframe(spark, "ev_registrations", valid_rows + invalid_rows)
    stale_dim_df = VEHICLE.build(make_dataframe(spark, "ev_registrations", valid_rows))
    tables = {
        SILVER: add_registration_flags(silver_df),
        FACT: fact_rows(silver_df),
        DIMENSION_TABLES[VEHICLE]: stale_dim_df,
    }
    checks = [*metrics.CHECKS, MetricCheck("NULL_COUNT", FACT, ("registration_key",))]
    results_df = metrics.measure(tables, day(0) + timedelta(seconds=61.9), checks)
    assert {
        (row.metric_name, row.column_names[-1]): row.measured_value
        for row in results_df.collect()
    } == {
        ("NULL_COUNT", "dol_vehicle_id"): 1,
        ("NULL_COUNT", "make"): 1,
        ("NULL_COUNT", "county"): 0,
        ("NULL_COUNT", "registration_key"): 1,
        ("DUPLICATE_COUNT", "dol_vehicle_id"): 1,
        ("ROW_COUNT", "dol_vehicle_id"): 6,
        ("FRESHNESS", "ingested_at"): 61,
        ("INVALID_RANGE_COUNT", "electric_range"): 1,
        ("INVALID_MODEL_YEAR_COUNT", "model_year"): 3,
        ("ORPHAN_FACT_COUNT", "vehicle_key"): 4,
    }


def test_star_schema_checks_detect_stale_dimension_tables(spark, lake):
    existing_rows = [make_registration("1")]
    new_rows = [
        make_registration("2", city="New"),
        make_registration("2", city="New", electric_utility="NEW LIGHT"),
    ]
    write_star(lake, make_dataframe(spark, "ev_registrations", existing_rows))
    write_star(
        lake,
        make_dataframe(spark, "ev_registrations", existing_rows + new_rows),
        [VEHICLE],
    )
    results_df = metrics.summarise_results(
        metrics.measure_lake(lake, day(0), metrics.STAR_CHECKS)
    )
    assert results_df.count() == len(metrics.STAR_CHECKS)
    assert values(
        results_df.where("metric_value > 0"),
        "metric_name",
        "columns_checked",
        "metric_value",
    ) == [
        ("DUPLICATE_COUNT", "dol_vehicle_id", 1),
        ("ORPHAN_FACT_COUNT", "location_key", 2),
        ("ORPHAN_FACT_COUNT", "utility_key", 1),
    ]


def test_measure_rejects_unknown_metric():
    with pytest.raises(ValueError, match="BLANK_COUNT"):
        metrics.measure({}, day(0), [MetricCheck("BLANK_COUNT", SILVER, ("make",))])


def test_alert_is_written_to_outbox_only_for_recent_issues(spark, lake):
    audit_df = make_dataframe(
        spark, "run_audit", [make_audit_row(1, day(0), "FAIL", "gap")]
    )
    notices.append_to_outbox(
        lake.alerts, notices.alert(audit_df, day(0) + timedelta(hours=1))
    )
    assert not lake.alerts.exists()
    notices.append_to_outbox(
        lake.alerts, notices.alert(audit_df, day(0) + timedelta(minutes=59))
    )
    assert values(lake.alerts.read(), "issue_count", "details") == [(1, "FAIL — gap")]
    (message,) = lake.alerts.read().collect()
    assert message.subject.endswith("past hour: 1")
    assert message.body.split("\n\n") == [
        notices.ALERT_INTRO,
        "FAIL — gap",
        notices.ALERT_ACTION,
    ]
