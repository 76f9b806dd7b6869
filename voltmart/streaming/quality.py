"""Streams that compute quality metrics per load, track the status of checks and raise alerts."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmart.bronze.records import flatten, is_record
from voltmart.functions.ratios import total
from voltmart.functions.rules import has_invalid_range, is_implausible_year
from voltmart.functions.timestamps import timestamp
from voltmart.lake import Lake
from voltmart.quality.metrics import columns_checked, is_failing, is_register_result
from voltmart.quality.notices import ALERT_LOOKBACK, issue_details, with_alert_message
from voltmart.quality.reconciliation import is_issue
from voltmart.silver.registrations import to_silver_records
from voltmart.sources.keyed_tables import KeyedTable
from voltmart.sources.tables import Table
from voltmart.streaming.batches import append_once, start

ALERT_INTERVAL = timedelta(minutes=30)
CHECK_KEY_COLUMNS = ("table_schema", "table_name", "metric_name", "columns_checked")

_LOAD_QUALITY_SCHEMA = """
    ingested_at timestamp_ntz, row_count bigint, null_id_count bigint, null_make_count bigint,
    null_county_count bigint, duplicate_count bigint, invalid_range_count bigint,
    invalid_model_year_count bigint"""
_METRIC_STATUS_SCHEMA = """
    table_schema string, table_name string, metric_name string, columns_checked string,
    measurement_time timestamp_ntz, metric_value bigint, is_failing boolean"""
_ALERTS_SCHEMA = "checked_at timestamp_ntz, fail_count bigint, warn_count bigint, details string, subject string, body string"


def load_quality_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table(
        "governance/load_quality", ["ingested_at"], _LOAD_QUALITY_SCHEMA
    )


def metric_status_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table(
        "governance/metric_status", CHECK_KEY_COLUMNS, _METRIC_STATUS_SCHEMA
    )


def alert_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("outbox/alerts_by_check", ["checked_at"], _ALERTS_SCHEMA)


def _recompute_affected_summaries(
    details: Table,
    results: KeyedTable,
    time_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-aggregate ``details`` for each ``time_col`` value that has new rows since ``results`` was last written."""
    version = details.edition()
    times_df = (
        details.appended_since(results.mark("details_edition", 0), version)
        .select(time_col)
        .distinct()
    )
    min_time, max_time = times_df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is not None:
        # Predicate pushdown on these bounds skips Parquet files outside the time range.
        in_range_df = details.read(version).where(
            F.col(time_col).between(timestamp(min_time), timestamp(max_time))
        )
        summary_df = aggregate(in_range_df.join(times_df, time_col, "left_semi"))
        results.upsert(
            summary_df.select(results.read().columns), details_edition=version.number
        )


def _count_violations_per_id(documents_df: DataFrame, current_year: int) -> DataFrame:
    conditions = {
        "row_count": F.lit(True),
        "null_id_count": F.col("dol_vehicle_id").isNull(),
        "null_make_count": F.col("make").isNull(),
        "null_county_count": F.col("county").isNull(),
        "invalid_range_count": has_invalid_range(),
        "invalid_model_year_count": is_implausible_year(
            F.col("model_year"), current_year
        ),
    }
    grouped = to_silver_records(flatten(documents_df, keep_empty=True)).groupBy(
        "ingested_at", "dol_vehicle_id"
    )
    return grouped.agg(
        *(
            F.count_if(is_record() & condition).alias(name)
            for name, condition in conditions.items()
        )
    )


def _count_violations_per_load(per_id: DataFrame) -> DataFrame:
    sums = [
        total(name).alias(name) for name in per_id.columns if name.endswith("_count")
    ]
    id_totals_df = per_id.groupBy("ingested_at", "dol_vehicle_id").agg(*sums)
    is_duplicate = F.col("dol_vehicle_id").isNotNull() & (F.col("row_count") > 1)
    return id_totals_df.groupBy("ingested_at").agg(
        *sums, F.count_if(is_duplicate).alias("duplicate_count")
    )


def start_load_quality_stream(
    documents_df: DataFrame, lake: Lake, current_year: int, every: str | None = None
) -> StreamingQuery:
    """Compute quality metrics over each load's records, including duplicates, as its documents arrive.

    Duplicate IDs can span batches, so counts are stored per load and ID,
    and only the loads affected by a batch are re-aggregated.
    """
    per_id = lake.table("governance/load_quality_by_id")
    results = load_quality_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            per_id,
            _count_violations_per_id(batch_df, current_year),
            "load_quality",
            batch_id,
        )
        _recompute_affected_summaries(
            per_id, results, "ingested_at", _count_violations_per_load
        )

    return start(documents_df, lake, "load_quality", write_batch, every)


def follow_metric_status(
    results: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest value and pass/fail status of each check. The streaming state is one row per check."""
    metrics_df = results.where(
        is_register_result() & F.col("measured_value").isNotNull()
    ).select("*", columns_checked())
    measurement = F.struct(
        "measurement_time", F.col("measured_value").alias("metric_value")
    )
    latest_df = (
        metrics_df.groupBy(*CHECK_KEY_COLUMNS)
        .agg(F.max(measurement).alias("latest"))
        .select(*CHECK_KEY_COLUMNS, "latest.*")
    )
    status_df = latest_df.withColumn("is_failing", is_failing(F.col("metric_value")))
    table = metric_status_table(lake)
    return start(
        status_df,
        lake,
        "metric_status",
        lambda batch_df, _: table.upsert(batch_df),
        every,
        mode="update",
    )


def follow_alerts(
    audit: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per half-hourly check with issues in the preceding hour. A late row updates both its alerts.

    The stream itself is stateless. Issues are stored per check, and only the checks affected by a batch
    are re-aggregated.
    """
    # A check includes rows at its own timestamp, but window ends are exclusive, so shift back by a microsecond.
    shifted_time = F.col("run_timestamp") - F.lit(timedelta(microseconds=1))
    window_duration, slide_duration = (
        f"{span.total_seconds():.0f} seconds"
        for span in (ALERT_LOOKBACK, ALERT_INTERVAL)
    )
    issues = lake.table("governance/issues_by_check")
    alerts = alert_table(lake)

    def build_alerts(issues_df: DataFrame) -> DataFrame:
        fail_count, warn_count = (
            F.count_if(F.col("overall_status") == status) for status in ("FAIL", "WARN")
        )
        counts = fail_count.alias("fail_count"), warn_count.alias("warn_count")
        checks_df = issues_df.groupBy("checked_at").agg(*counts, issue_details())
        return with_alert_message(checks_df, F.col("fail_count") + F.col("warn_count"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = ["run_timestamp", "audit_id", "overall_status", "notes"]
        windowed_df = batch_df.where(is_issue()).select(
            *columns, F.window(shifted_time, window_duration, slide_duration)
        )
        append_once(
            issues,
            windowed_df.select(*columns, F.col("window.end").alias("checked_at")),
            "alerts",
            batch_id,
        )
        _recompute_affected_summaries(issues, alerts, "checked_at", build_alerts)

    return start(audit, lake, "alerts", write_batch, every)
