"""Data quality dashboard, built from the audit log, metric results and refresh log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.ratios import total
from voltmart.quality.metrics import (
    SILVER,
    STALE_AFTER_SECONDS,
    columns_checked,
    is_failing,
    is_register_result,
)
from voltmart.quality.reconciliation import latest_runs

MAX_HISTORY_ROWS = 50
MAX_RESULT_ROWS = 100

LAYER_COUNT_COLUMNS = {
    "BRONZE": "bronze_row_count",
    "SILVER": "silver_row_count",
    "GOLD_FACT": "gold_fact_count",
}


def headline(counts: DataFrame, audit: DataFrame) -> DataFrame:
    """Unpivot the reconciliation ``counts`` to one row per layer and add the latest audit status."""
    status = F.when(F.count("*") == 0, "NO RUNS").otherwise(F.max("overall_status"))
    layer_counts = counts.select(
        *(F.col(column).alias(layer) for layer, column in LAYER_COUNT_COLUMNS.items())
    )
    return (
        layer_counts.unpivot([], list(LAYER_COUNT_COLUMNS), "layer", "row_count")
        .withColumn("latest_status", latest_runs(audit, 1).agg(status).scalar())
        .withColumn(
            "health",
            F.when(F.col("latest_status") == "PASS", "PASS").otherwise("ISSUE"),
        )
    )


def reconciliation_history(audit: DataFrame) -> DataFrame:
    return latest_runs(audit, MAX_HISTORY_ROWS).drop("bronze_minus_dupes")


def recent_results(results: DataFrame) -> DataFrame:
    """Return the latest metric results for this registry, with qualified metric and table names."""
    dot = F.lit(".")
    formatted = results.where(is_register_result()).select(
        "measurement_time",
        F.concat("metric_database", dot, "metric_schema", dot, "metric_name").alias(
            "dmf_name"
        ),
        "metric_name",
        F.concat("table_schema", dot, "table_name").alias("target_table"),
        columns_checked(),
        F.col("measured_value").alias("metric_value"),
    )
    tiebreakers = [
        "metric_name",
        "target_table",
        "columns_checked",
        "dmf_name",
        "metric_value",
    ]
    return formatted.orderBy(
        F.desc("measurement_time"), *map(F.asc_nulls_last, tiebreakers)
    ).limit(MAX_RESULT_ROWS)


def recent_totals(results: DataFrame) -> DataFrame:
    """Aggregate :func:`recent_results` for its chart: the non-zero count and sum of values per metric."""
    value = F.col("metric_value")
    by_metric = recent_results(results).groupBy("metric_name")
    return by_metric.agg(
        F.count_if(value > 0).alias("nonzero_count"), total(value).alias("total_value")
    )


def flagged_results(results: DataFrame) -> DataFrame:
    """Return results that are non-zero or fail their metric's rule. A healthy row count is non-zero but not failing."""
    value = F.col("measured_value")
    flagged = results.where(is_register_result()).select(
        "measurement_time",
        "table_name",
        "metric_name",
        columns_checked(),
        value.alias("metric_value"),
        (value > 0).alias("is_nonzero"),
        is_failing(value).alias("is_failing"),
    )
    return flagged.where(F.col("is_nonzero") | F.col("is_failing"))


def metric_totals(results: DataFrame) -> DataFrame:
    by_metric = results.where(is_register_result()).groupBy("metric_name")
    return by_metric.agg(
        F.count("*").alias("result_count"), total("measured_value").alias("total_value")
    )


def freshness_history(results: DataFrame) -> DataFrame:
    """Return the silver table's freshness results across all databases, newest first."""
    staleness = F.col("measured_value")
    status = F.when(
        staleness > STALE_AFTER_SECONDS, f"STALE (>{STALE_AFTER_SECONDS // 60} min)"
    ).otherwise("FRESH")
    return (
        results.where(
            (F.col("metric_name") == "FRESHNESS")
            & (F.col("table_name") == SILVER.split(".")[1])
        )
        .select(
            "measurement_time",
            "table_database",
            staleness.alias("staleness_seconds"),
            status.alias("status"),
        )
        .orderBy(F.desc("measurement_time"))
    )


def refresh_status(refresh_log: DataFrame) -> DataFrame:
    """Return each derived table's latest settings and data timestamp. A failed refresh does not clear the timestamp."""
    settings = F.struct("target_lag", "refresh_mode", "scheduling_state")
    table_status = refresh_log.groupBy("schema_name", "table_name").agg(
        F.max_by(settings, F.struct("logged_at", "refresh_id")).alias("latest"),
        F.max("data_timestamp").alias("data_timestamp"),
    )
    return table_status.select(
        "schema_name", "table_name", "latest.*", "data_timestamp"
    )
