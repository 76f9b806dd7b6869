"""Alerts and end-of-run notifications, written to an outbox table for a separate mailer to deliver."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.timestamps import timestamp
from voltmart.quality.reconciliation import is_issue, latest_runs
from voltmart.sources.tables import ProgressMarker, Table

ALERT_LOOKBACK = timedelta(hours=1)

ALERT_INTRO = "The layers of the vehicle register did not agree in the past hour:"
ALERT_ACTION = "Open the reconciliation history and the refresh status to see which layer is behind."

# Label and audit column for each line of a notification, in display order.
NOTICE_LINES = {
    "Status": "overall_status",
    "Bronze": "bronze_row_count",
    "Silver": "silver_row_count",
    "Quarantine": "quarantine_count",
    "Gold Fact": "gold_fact_count",
    "Notes": "notes",
}


def issue_details() -> Column:
    """Aggregate the audit rows that have notes into a string with one line per row, oldest first."""
    line = F.concat("overall_status", F.lit(" — "), "notes").alias("line")
    issues = F.collect_list(
        F.when(F.col("notes").isNotNull(), F.struct("run_timestamp", "audit_id", line))
    )
    return F.array_join(F.sort_array(issues)["line"], "\n").alias("details")


def with_alert_message(alerts: DataFrame, issue_count: Column) -> DataFrame:
    """Add email ``subject`` and ``body`` columns to ``alerts``, which must have a ``details`` column."""
    subject = F.format_string(
        "Vehicle register: reconciliation issues in the past hour: %d", issue_count
    )
    body = F.concat_ws(
        "\n\n", F.lit(ALERT_INTRO), F.nullif("details", F.lit("")), F.lit(ALERT_ACTION)
    )
    return alerts.withColumns({"subject": subject, "body": body})


def alert(audit: DataFrame, checked_at: datetime) -> DataFrame:
    """Build one alert row for reconciliation failures and warnings since an hour before ``checked_at``, if any."""
    recent_issues = audit.where(
        is_issue() & (F.col("run_timestamp") > timestamp(checked_at - ALERT_LOOKBACK))
    )
    summary = recent_issues.agg(
        timestamp(checked_at).alias("checked_at"),
        F.count("*").alias("issue_count"),
        issue_details(),
    )
    return with_alert_message(
        summary.where(F.col("issue_count") > 0), F.col("issue_count")
    )


def notice(audit: DataFrame) -> DataFrame:
    """Build the notification for the latest reconciliation. ``body`` is null if the status or any count is null."""
    lines = [
        F.concat(F.lit(f"\n  {label}: "), F.col(name).cast("string"))
        for label, name in NOTICE_LINES.items()
    ]
    body = F.concat(F.lit("Latest reconciliation:"), *lines).alias("body")
    subject = F.concat_ws(
        " ",
        F.lit("Vehicle register:"),
        "batch_id",
        F.lit("finished,"),
        "overall_status",
    )
    latest_run = latest_runs(audit, 1).fillna({"notes": "N/A"})
    return latest_run.select(
        "audit_id", "batch_id", "run_timestamp", subject.alias("subject"), body
    )


def append_to_outbox(
    outbox: Table, message: DataFrame, **marks: ProgressMarker
) -> DataFrame:
    """Append ``message`` to the outbox and return the written rows. Skip the write if it is empty."""
    return message if message.isEmpty() else outbox.append(message, **marks)
