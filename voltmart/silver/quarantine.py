"""Records dropped by silver deduplication, retained so that the quarantine count can be audited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.bronze.records import VERSION_ORDER, flatten
from voltmart.functions.fields import field
from voltmart.lake import VEHICLE_ID_COLUMNS
from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize


def dropped_records(documents: DataFrame) -> DataFrame:
    """Return every duplicate that silver drops, with its full payload and the drop reason.

    A window would send all records of a placeholder id to one task. To avoid that skew, the latest
    records are found by aggregation and joined back, with hot keys salted.
    """
    # Duplicate documents yield identical records. A materialized row id breaks ties so that exactly one is kept.
    records = materialize(
        flatten(documents, keep_strays=True).withColumns(
            {
                "dol_vehicle_id": field("dol_vehicle_id"),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    latest_records = (
        records.groupBy(*VEHICLE_ID_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.max(F.struct(*VERSION_ORDER, "serial")).alias("winner"),
        )
        .where(F.col("records") > 1)
        .select(
            *VEHICLE_ID_COLUMNS,
            F.col("winner.serial").alias("kept_serial"),
            F.col("winner.ingested_at").alias("kept_ingested_at"),
        )
    )
    reason = F.when(
        F.col("kept_ingested_at") > F.col("ingested_at"), "superseded"
    ).otherwise("same_load")
    return (
        lookup_join(records, latest_records, VEHICLE_ID_COLUMNS, "inner")
        .where(F.col("serial") != F.col("kept_serial"))
        .select(
            *VEHICLE_ID_COLUMNS,
            "file_name",
            "file_row_number",
            "ingested_at",
            "record_index",
            "kept_ingested_at",
            reason.alias("reason"),
            "batch_id",
            "fields",
            "stray_text",
        )
    )
