"""SCD Type 2 vehicle history, built from bronze because silver overwrites earlier versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.lake import VEHICLE_ID_COLUMNS
from voltmart.silver.registrations import (
    REGISTRATION_COLUMNS,
    get_latest_silver_records,
    extract_raw_records,
)

VALUE_COLUMNS = tuple(
    name for name in REGISTRATION_COLUMNS if name not in VEHICLE_ID_COLUMNS
)


def build_vehicle_history(documents: DataFrame) -> DataFrame:
    """Return one row per vehicle version, starting a new version whenever the cleaned values change.

    ``valid_from`` and ``last_seen_at`` are the version's first and last load times. ``valid_to`` is the start of
    the next version, or null for the current one. A vehicle's absence from a load does not close its version.

    Records are first deduplicated to the latest per id and load, so the windows process one row per
    vehicle and load, however often a placeholder id is repeated.
    """
    snapshots = get_latest_silver_records(
        extract_raw_records(documents), per=[*VEHICLE_ID_COLUMNS, "ingested_at"]
    )
    vehicle_window = Window.partitionBy(*VEHICLE_ID_COLUMNS).orderBy("ingested_at")
    values = F.struct(*VALUE_COLUMNS)
    version_starts = snapshots.withColumns(
        {
            "is_new": ~values.eqNullSafe(F.lag(values).over(vehicle_window)),
            "seen_before": F.lag("ingested_at").over(vehicle_window),
            "seen_last": F.max("ingested_at").over(
                Window.partitionBy(*VEHICLE_ID_COLUMNS)
            ),
        }
    ).where("is_new")
    return version_starts.select(
        *VEHICLE_ID_COLUMNS,
        F.row_number().over(vehicle_window).cast("long").alias("version_no"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(vehicle_window).alias("valid_to"),
        F.coalesce(F.lead("seen_before").over(vehicle_window), "seen_last").alias(
            "last_seen_at"
        ),
        *VALUE_COLUMNS,
    )
