"""Per-load change and growth statistics for registrations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.bronze.records import VERSION_ORDER, flatten, is_record
from voltmart.functions.fields import FIELD_POSITIONS, field
from voltmart.functions.ratios import total


def count_changes_per_load(documents: DataFrame) -> DataFrame:
    """Count new, changed and unchanged vehicles per load by comparing each with its previous version.

    Versions are compared by a SHA-256 digest of their raw fields to reduce shuffle size.
    Rows are deduplicated to one per vehicle and load before the window is applied.
    """
    content_hash = F.unhex(
        F.sha2(F.to_json(F.array(*map(field, FIELD_POSITIONS))), 256)
    )
    versions = (
        flatten(documents, keep_empty=True)
        .select(
            *VERSION_ORDER,
            is_record().alias("is_vehicle"),
            field("dol_vehicle_id").alias("dol_vehicle_id"),
            content_hash.alias("content"),
        )
        .groupBy("ingested_at", "is_vehicle", "dol_vehicle_id")
        .agg(
            F.count("record_index").alias("records"),
            F.max_by("content", F.struct(*VERSION_ORDER)).alias("content"),
        )
    )
    vehicle_window = Window.partitionBy("is_vehicle", "dol_vehicle_id").orderBy(
        "ingested_at"
    )
    is_vehicle = F.col("is_vehicle")
    content_hash = F.col("content")
    previous_hash = F.col("previous")
    return (
        versions.withColumn("previous", F.lag("content").over(vehicle_window))
        .groupBy("ingested_at")
        .agg(
            total("records").alias("record_count"),
            F.count_if(is_vehicle).alias("vehicle_count"),
            F.count_if(is_vehicle & previous_hash.isNull()).alias("new_count"),
            F.count_if(is_vehicle & (previous_hash != content_hash)).alias(
                "changed_count"
            ),
            F.count_if(is_vehicle & (previous_hash == content_hash)).alias(
                "unchanged_count"
            ),
        )
    )


def compute_growth_per_load(documents: DataFrame) -> DataFrame:
    """Count ``records`` and first-seen vehicle IDs (``new_ids``) per load, including empty loads.

    Grouping sets aggregate by load and by ID in a single pass, so documents are parsed only once.
    """
    records = flatten(documents, keep_empty=True).select(
        F.col("ingested_at").alias("load"),
        field("dol_vehicle_id").alias("dol_vehicle_id"),
        F.when(is_record(), F.col("ingested_at")).alias("seen_at"),
    )
    load_and_id_stats = records.groupingSets(
        [["load"], ["dol_vehicle_id"]], "load", "dol_vehicle_id"
    ).agg(
        (F.grouping("load") == 0).alias("is_load"),
        F.count("seen_at").alias("records"),
        F.min("seen_at").alias("first_seen_at"),
    )
    is_load = F.col("is_load")
    return (
        load_and_id_stats.where(is_load | (F.col("records") > 0))
        .groupBy(F.coalesce("load", "first_seen_at").alias("ingested_at"))
        .agg(
            total(F.when(is_load, F.col("records"))).alias("records"),
            F.count_if(~is_load).alias("new_ids"),
        )
    )
