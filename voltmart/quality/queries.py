"""Predefined data quality jobs and reports. Jobs that write output use a fresh lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltmart.defaults import ALERT_TIME, RUN_TIME
from voltmart.functions.timestamps import make_batch_id
from voltmart.gold.dimensions import VEHICLE
from voltmart.gold.fact import fact_rows, write_star
from voltmart.lake import Lake
from voltmart.quality import metrics, notices, profiling, reconciliation
from voltmart.silver.registrations import add_registration_flags
from voltmart.sources.inputs import read_table


def run_quality_metrics(
    spark: SparkSession, data_dir: str, measured_at: datetime = RUN_TIME
) -> DataFrame:
    """Run the declared checks on the silver and fact tables and append the metrics to the results table."""
    silver = read_table(spark, data_dir, "ev_registrations")
    tables = {
        metrics.SILVER: add_registration_flags(silver),
        metrics.FACT: fact_rows(silver),
    }
    tables[metrics.DIMENSION_TABLES[VEHICLE]] = VEHICLE.build(silver)
    return metrics.summarise_results(
        Lake.fresh(spark, "metrics").metric_results.append(
            metrics.measure(tables, measured_at)
        )
    )


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and count the duplicate keys and orphaned fact rows that make joins fan out or drop rows."""
    lake = Lake.fresh(spark, "star-integrity")
    write_star(lake, read_table(spark, data_dir, "ev_registrations"))
    return metrics.summarise_results(
        metrics.measure_lake(lake, RUN_TIME, metrics.STAR_CHECKS)
    ).drop("measurement_time")


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and empty strings in every silver column to identify columns too sparse to use."""
    return profiling.null_counts(read_table(spark, data_dir, "ev_registrations"))


def duplicate_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that violate silver's grain of one row per vehicle."""
    return profiling.find_duplicate_ids(read_table(spark, data_dir, "ev_registrations"))


def rule_violations(
    spark: SparkSession, data_dir: str, current_year: int = RUN_TIME.year
) -> DataFrame:
    """Report researched vehicles without a positive range and vehicles with an implausible model year."""
    return profiling.find_rule_violations(
        read_table(spark, data_dir, "ev_registrations"), current_year
    )


def reconcile_layers(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile bronze with silver and fact counts derived from the refresh log, appending to a copy of the audit log."""
    audit_table = Lake.fresh(spark, "reconciliation").audit
    audit_table.replace(read_table(spark, data_dir, "run_audit"))
    counts = reconciliation.counts_from_refresh_log(
        read_table(spark, data_dir, "ev_raw"),
        read_table(spark, data_dir, "refresh_log"),
    )
    return reconciliation.append_audit(
        audit_table, counts, make_batch_id(run_at), run_at
    ).select(
        "audit_id",
        "batch_id",
        "bronze_row_count",
        "bronze_minus_dupes",
        "quarantine_count",
        "silver_row_count",
        "gold_fact_count",
        "reconcile_bronze_silver",
        "reconcile_silver_fact",
        "overall_status",
        "notes",
    )


def reconcile_refresh_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reconciliation ten minutes after every load, to show when a layer missed its target lag."""
    counts = reconciliation.counts_after_each_load(
        read_table(spark, data_dir, "ev_raw"),
        read_table(spark, data_dir, "refresh_log"),
    )
    return reconciliation.with_reconciliation_status(counts).select(
        "ingested_at", *reconciliation.COUNTS, "overall_status"
    )


def reconciliation_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive FAIL or WARN reconciliations into incidents, with their start and resolution times."""
    return reconciliation.find_incidents(read_table(spark, data_dir, "run_audit"))


def quality_alert(
    spark: SparkSession, data_dir: str, checked_at: datetime = ALERT_TIME
) -> DataFrame:
    """Append one alert to the outbox if any reconciliation in the last hour had status FAIL or WARN."""
    alert = notices.alert(read_table(spark, data_dir, "run_audit"), checked_at)
    return notices.append_to_outbox(Lake.fresh(spark, "alert").alerts, alert).drop(
        "subject", "body"
    )


def completion_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a completion notice for the latest reconciliation to the outbox."""
    notice = notices.notice(read_table(spark, data_dir, "run_audit"))
    return notices.append_to_outbox(Lake.fresh(spark, "notice").notices, notice).drop(
        "subject"
    )
