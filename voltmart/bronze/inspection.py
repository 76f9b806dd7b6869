"""Bronze data quality reports. Silver processing tolerates invalid data, so these reports surface it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.bronze.records import flatten
from voltmart.functions.documents import document_records, is_valid_json, size_or_zero
from voltmart.functions.fields import (
    NUMERIC_FIELDS,
    RECORD_LENGTH,
    parse_coordinates,
    field,
    is_valid_coordinate,
    whole_number,
)

ERROR_COUNT_COLUMNS = ("non_array_count", "short_count", "bad_id_count")


def document_verdicts(documents: DataFrame) -> DataFrame:
    """Return one row per document with its validation status and invalid record counts.

    A non-numeric ID usually indicates that the export's field positions have shifted.
    """
    records = F.col("records")

    def count_where(predicate: Callable[[Column], Column]) -> Column:
        return size_or_zero(F.filter(records, predicate))

    def has_invalid_id(record: Column) -> Column:
        is_numeric = field("dol_vehicle_id", record).rlike(r"\A[0-9]+\z")
        return (F.array_size(record) >= RECORD_LENGTH) & ~is_numeric.eqNullSafe(True)

    key_columns = ["file_name", "file_row_number", "ingested_at"]
    document_stats = documents.withColumn(
        "records", document_records("raw_record")
    ).select(
        *key_columns,
        F.when(records.isNull(), is_valid_json("raw_record")).alias(
            "valid_without_data"
        ),
        size_or_zero(records).alias("record_count"),
        count_where(lambda record: record.isNull()).alias("non_array_count"),
        count_where(lambda record: F.array_size(record) < RECORD_LENGTH).alias(
            "short_count"
        ),
        count_where(has_invalid_id).alias("bad_id_count"),
    )
    status = (
        F.when(~F.col("valid_without_data"), "not_json")
        .when(F.col("valid_without_data"), "no_data")
        .when(F.col("record_count") == 0, "empty")
        .when(F.greatest(*ERROR_COUNT_COLUMNS) > 0, "bad_records")
        .otherwise("ok")
    )
    # Deduplicate documents here, where rows are small, to avoid shuffling the raw JSON.
    return document_stats.distinct().select(
        *key_columns, status.alias("verdict"), "record_count", *ERROR_COUNT_COLUMNS
    )


def find_invalid_numeric_values(documents: DataFrame) -> DataFrame:
    """Return numeric field values that silver casts to null, with counts and first and last ingestion times."""

    def value_if_invalid(name: str) -> Column:
        return F.when(whole_number(field(name)).isNull(), field(name)).alias(name)

    return (
        flatten(documents)
        .select("ingested_at", *map(value_if_invalid, NUMERIC_FIELDS))
        .unpivot("ingested_at", list(NUMERIC_FIELDS), "field_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("record_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def validate_points(documents: DataFrame) -> DataFrame:
    """Parse each distinct location string once and return its validation status and, if valid, its coordinates."""
    by_location = flatten(documents).groupBy(
        field("vehicle_location").alias("point_text")
    )
    parsed_lon, parsed_lat = parse_coordinates(F.col("point_text"))
    points = by_location.agg(F.count("*").alias("record_count")).withColumns(
        {"lon": parsed_lon, "lat": parsed_lat}
    )

    lon, lat = F.col("lon"), F.col("lat")
    is_valid = is_valid_coordinate(lon, lat)
    status = (
        F.when(F.coalesce("point_text", F.lit("")) == "", "missing")
        .when(lon.isNull(), "malformed")
        .when(is_valid, "ok")
        .otherwise("out_of_range")
    )
    return points.select(
        "point_text",
        "record_count",
        status.alias("status"),
        F.when(is_valid, lon).alias("lon"),
        F.when(is_valid, lat).alias("lat"),
    )
