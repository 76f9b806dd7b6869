"""Cross-layer reconciliation: the distinct id count in bronze must match the silver and fact row counts.

The counting functions return ``bronze_row_count``, ``bronze_minus_dupes``, ``silver_row_count``
and ``gold_fact_count``; :func:`with_reconciliation_status` derives a status from them.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.bronze.history import compute_growth_per_load
from voltmart.bronze.records import id_counts
from voltmart.functions.ratios import total
from voltmart.functions.timestamps import timestamp
from voltmart.lake import VEHICLE_ID_COLUMNS, Lake
from voltmart.operators.joins import union_all
from voltmart.operators.sequences import fill_nulls_in_order
from voltmart.quality.metrics import FACT, SILVER
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.scratch import materialize_with_metric, scratch_scope
from voltmart.sources.tables import ProgressMarker, Table

COUNTS = (
    "bronze_row_count",
    "bronze_minus_dupes",
    "silver_row_count",
    "gold_fact_count",
)
TARGET_LAG = timedelta(minutes=10)

# Audit log notes. Consumers expect this exact wording; %d is a signed row count difference.
ALL_PASSED_MESSAGE = "All reconciliations passed."
BOTH_FAILED_MESSAGE = (
    "Both reconciliations failed. Bronze→Silver gap: %d. Silver→Fact gap: %d"
)
SILVER_MISMATCH_MESSAGE = "Bronze→Silver mismatch. Gap: %d rows. Possible refresh lag."
FACT_MISMATCH_MESSAGE = "Silver→Fact mismatch. Gap: %d rows. Fact DT may be refreshing."


def is_issue() -> Column:
    """Return whether an audit row has status FAIL or WARN."""
    return F.coalesce(F.col("overall_status").isin("FAIL", "WARN"), F.lit(False))


def note_bronze_ids(
    lake: Lake, records: DataFrame, count: int, **marks: ProgressMarker
) -> None:
    """Insert the unseen ids from ``count`` new bronze ``records`` without shuffling the existing ids."""
    table = lake.bronze_ids
    table.insert_new(
        records.select(*VEHICLE_ID_COLUMNS).distinct(),
        records=table.mark("records", 0) + count,
        **marks,
    )


@scratch_scope()
def refresh_bronze_ids(lake: Lake) -> None:
    """Store the ids from new bronze documents so that reconciliation never has to parse them again.

    The ids are derived without reading silver, so they serve as an independent check on it.
    """
    if pending := lake.new_documents(lake.bronze_ids):
        documents, marks = pending
        note_bronze_ids(
            lake,
            *materialize_with_metric(id_counts(documents), F.sum("record_count")),
            **marks,
        )


def stored_counts(lake: Lake) -> DataFrame:
    """Return the lake's current counts as one row. Only documents not yet tracked in ``bronze_ids`` are parsed."""
    ids = lake.bronze_ids.read()
    record_counts = create_literal_df(
        lake.spark, [[lake.bronze_ids.mark("records", 0)]], "record_count bigint"
    )
    if pending := lake.new_documents(lake.bronze_ids):
        pending_counts = id_counts(pending[0])
        ids = union_all([ids, lake.bronze_ids.absent(pending_counts)])
        record_counts = union_all([record_counts, pending_counts])
    layer_counts = [
        record_counts.select(F.col("record_count").alias("bronze_row_count")),
        ids.select(F.lit(1).alias("bronze_minus_dupes")),
        lake.silver.read().select(F.lit(1).alias("silver_row_count")),
        lake.fact.read().select(F.lit(1).alias("gold_fact_count")),
    ]
    return union_all(layer_counts).agg(*(total(name).alias(name) for name in COUNTS))


def _refresh_watermark(table: str) -> Column:
    """Return the bronze watermark of a refresh log entry for ``table``, or null for other tables' entries."""
    schema_name, table_name = table.split(".")
    return F.when(
        (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name),
        F.col("data_timestamp"),
    )


def counts_from_refresh_log(
    documents: DataFrame, refresh_log: DataFrame | None = None
) -> DataFrame:
    """Return one row of layer counts derived from the refresh log. Without a log, assume all layers are up to date."""

    def count_rows(table: str) -> Column:
        if refresh_log is None:
            return F.count("*")
        return F.count_if(
            F.col("first_ingested_at")
            <= refresh_log.agg(F.max(_refresh_watermark(table))).scalar()
        )

    return id_counts(documents).agg(
        total("record_count").alias("bronze_row_count"),
        F.count("*").alias("bronze_minus_dupes"),
        count_rows(SILVER).alias("silver_row_count"),
        count_rows(FACT).alias("gold_fact_count"),
    )


def counts_after_each_load(
    documents: DataFrame, refresh_log: DataFrame, delay: timedelta = TARGET_LAG
) -> DataFrame:
    """Return the layer counts as of ``delay`` after each load, using the refresh log entries written by then.

    Bronze is first aggregated to one row per load. Both as-of lookups then use running aggregates over
    a timeline of those rows, which avoids joining every load to all earlier loads.
    """
    running_window = Window.orderBy("time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    checks = compute_growth_per_load(documents).withColumn(
        "time", F.col("ingested_at") + F.lit(delay)
    )
    refreshes = refresh_log.select(
        F.col("logged_at").alias("time"),
        _refresh_watermark(SILVER).alias("silver"),
        _refresh_watermark(FACT).alias("fact"),
    )
    checks = (
        union_all([checks, refreshes])
        .withColumns(
            {layer: F.max(layer).over(running_window) for layer in ("silver", "fact")}
        )
        .where(F.col("ingested_at").isNotNull())
    )

    def running_total(count_column: str) -> Column:
        return F.sum(F.when(F.col("event") == "load", F.col(count_column))).over(
            running_window
        )

    def count_at_event(event: str, count_column: str) -> Column:
        return total(F.when(F.col("event") == event, F.col(count_column)))

    return (
        checks.withColumns({"load": F.col("ingested_at"), "check": F.col("time")})
        .unpivot(
            ["ingested_at", "records", "new_ids"],
            ["load", "check", "silver", "fact"],
            "event",
            "time",
        )
        .withColumns(
            {"records": running_total("records"), "ids": running_total("new_ids")}
        )
        .groupBy("ingested_at")
        .agg(
            count_at_event("check", "records").alias("bronze_row_count"),
            count_at_event("check", "ids").alias("bronze_minus_dupes"),
            count_at_event("silver", "ids").alias("silver_row_count"),
            count_at_event("fact", "ids").alias("gold_fact_count"),
        )
    )


def with_reconciliation_status(counts: DataFrame) -> DataFrame:
    """Add the two reconciliation checks and an overall status: PASS if both pass, WARN if one does, otherwise FAIL."""
    silver_gap = F.col("bronze_minus_dupes") - F.col("silver_row_count")
    fact_gap = F.col("silver_row_count") - F.col("gold_fact_count")
    silver_ok = silver_gap == 0
    fact_ok = fact_gap == 0
    notes = (
        F.when(silver_ok & fact_ok, ALL_PASSED_MESSAGE)
        .when(fact_ok, F.format_string(SILVER_MISMATCH_MESSAGE, silver_gap))
        .when(silver_ok, F.format_string(FACT_MISMATCH_MESSAGE, fact_gap))
        .otherwise(F.format_string(BOTH_FAILED_MESSAGE, silver_gap, fact_gap))
    )
    return counts.withColumns(
        {
            "quarantine_count": F.col("bronze_row_count") - F.col("bronze_minus_dupes"),
            "reconcile_bronze_silver": silver_ok,
            "reconcile_silver_fact": fact_ok,
            "overall_status": F.when(silver_ok & fact_ok, "PASS")
            .when(silver_ok | fact_ok, "WARN")
            .otherwise("FAIL"),
            "notes": notes,
        }
    )


def append_audit(
    audit_table: Table,
    counts: DataFrame,
    batch_id: str,
    run_at: datetime,
    **marks: ProgressMarker,
) -> DataFrame:
    """Add a status to the single-row ``counts``, append it to the audit log with the next id, and return the written row."""
    if batch_id is None:
        raise ValueError("an audit row needs a batch id")
    next_id = (
        audit_table.read().agg(F.coalesce(F.max("audit_id"), F.lit(0)) + 1).scalar()
    )
    run_metadata = {
        "audit_id": next_id,
        "batch_id": F.lit(batch_id),
        "run_timestamp": timestamp(run_at),
    }
    return audit_table.append(
        with_reconciliation_status(counts).withColumns(run_metadata), **marks
    )


def reconcile_lake(
    lake: Lake, batch_id: str, run_at: datetime, **marks: ProgressMarker
) -> DataFrame:
    """Reconcile the lake's stored layers, append the result to its audit log, and return that row."""
    refresh_bronze_ids(lake)
    return append_audit(lake.audit, stored_counts(lake), batch_id, run_at, **marks)


def latest_runs(audit_log: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` audit rows, newest first."""
    return audit_log.orderBy(F.desc("run_timestamp"), F.desc("audit_id")).limit(count)


def find_incidents(audit_log: DataFrame) -> DataFrame:
    """Group consecutive FAIL or WARN reconciliations into incidents, with the time each was resolved.

    This is a gaps-and-islands grouping: rows belong to one incident if they share the same next successful run.
    """
    order_columns = ["run_timestamp", "audit_id"]
    runs = audit_log.select(
        *order_columns,
        "overall_status",
        F.when(~is_issue(), F.struct(*order_columns)).alias("resolved_by"),
    )
    return (
        fill_nulls_in_order(runs, [], order_columns, ["resolved_by"], backwards=True)
        .where(is_issue())
        .groupBy("resolved_by")
        .agg(
            F.min_by("audit_id", F.struct(*order_columns)).alias("first_audit_id"),
            F.min("run_timestamp").alias("started_at"),
            F.max("run_timestamp").alias("last_seen_at"),
            F.count("*").alias("run_count"),
            F.count_if(F.col("overall_status") == "FAIL").alias("fail_count"),
        )
        .withColumn("resolved_at", F.col("resolved_by.run_timestamp"))
        .drop("resolved_by")
    )
