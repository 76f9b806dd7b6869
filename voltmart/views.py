"""Expose the lake's tables as temporary views for Spark SQL queries."""

from voltmart.gold.aggregates import AGGREGATES
from voltmart.gold.dimensions import DIMENSIONS
from voltmart.lake import Lake


def create_views(lake: Lake) -> list[str]:
    """Register the current version of each existing table as a temporary view and return the view names."""
    layer_tables = [
        lake.bronze,
        lake.silver,
        lake.fact,
        *(definition.table(lake) for definition in (*DIMENSIONS, *AGGREGATES)),
    ]
    report_tables = [
        lake.rejected_files,
        lake.quarantine,
        lake.audit,
        lake.metric_results,
        lake.refresh_log,
    ]
    other_tables = [lake.vehicle_history, lake.alerts, lake.notices]
    existing_tables = [
        table
        for table in (*layer_tables, *report_tables, *other_tables)
        if table.exists()
    ]
    for table in existing_tables:
        table.read().createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]
