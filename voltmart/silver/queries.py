"""Entry points for silver jobs. Each writes to a new lake and returns the written rows."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.lake import Lake
from voltmart.silver.history import build_vehicle_history
from voltmart.silver.quarantine import dropped_records
from voltmart.silver.registrations import (
    FLAG_COLUMNS,
    REGISTRATION_COLUMNS,
    build_latest_registrations,
    flatten_coordinates,
)
from voltmart.sources.inputs import read_table


def build_silver_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze: one typed, cleaned row per vehicle id, from its latest record."""
    table = Lake.sized_for(spark, "silver", data_dir, "ev_raw").silver
    silver = table.replace(
        build_latest_registrations(read_table(table.spark, data_dir, "ev_raw"), table)
    )
    return flatten_coordinates(
        silver.select(*REGISTRATION_COLUMNS, *FLAG_COLUMNS, "ingested_at")
    )


def quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the duplicates that silver drops to the quarantine table, and return them with the drop reason."""
    duplicates = dropped_records(read_table(spark, data_dir, "ev_raw"))
    return (
        Lake.fresh(spark, "quarantine")
        .quarantine.replace(duplicates)
        .drop("batch_id", "fields", "stray_text")
    )


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each vehicle from bronze, with its validity interval."""
    history_table = Lake.fresh(spark, "vehicle-history").vehicle_history
    return flatten_coordinates(
        history_table.replace(
            build_vehicle_history(read_table(spark, data_dir, "ev_raw"))
        )
    )
