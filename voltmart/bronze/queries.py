"""Predefined queries on landing files and the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.bronze import history, ingest, inspection
from voltmart.bronze.records import DOCUMENT_COLUMNS, flatten
from voltmart.functions.fields import field
from voltmart.sources.inputs import read_table


def preview_stage_documents(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the first valid staged exports by file name, without ingesting them."""
    return ingest.preview_documents(read_table(spark, data_dir, "stage_files"), count)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record with its main raw fields and its lineage (file, document and record index)."""
    return flatten(read_table(spark, data_dir, "ev_raw")).select(
        *DOCUMENT_COLUMNS,
        "record_index",
        F.array_size("fields").cast("long").alias("field_count"),
        field("dol_vehicle_id").alias("dol_vehicle_id"),
        field("county").alias("county"),
        field("model_year").alias("model_year_text"),
        field("make").alias("make_text"),
    )


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every document to detect malformed exports and shifted fields."""
    return inspection.document_verdicts(read_table(spark, data_dir, "ev_raw"))


def rejected_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that cannot be cast to numbers, for reporting to the data provider."""
    return inspection.find_invalid_numeric_values(read_table(spark, data_dir, "ev_raw"))


def parse_vehicle_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct location string into coordinates, or flag it as missing, malformed or out of range."""
    return inspection.validate_points(read_table(spark, data_dir, "ev_raw"))


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and unchanged vehicles per load."""
    return history.count_changes_per_load(read_table(spark, data_dir, "ev_raw"))
