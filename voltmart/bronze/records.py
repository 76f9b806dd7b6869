"""Flatten export documents into positional records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.documents import document_records, element_texts
from voltmart.functions.fields import field

DOCUMENT_COLUMNS = ("file_name", "file_row_number", "ingested_at", "batch_id")

# Sort key for records of the same vehicle; the record with the greater key is newer.
VERSION_ORDER = ("ingested_at", "file_name", "file_row_number", "record_index")


def flatten(
    documents: DataFrame, keep_empty: bool = False, keep_strays: bool = False
) -> DataFrame:
    """Explode documents into one row per record, with lineage columns, ``record_index`` and string ``fields``.

    With ``keep_empty``, a document with no records produces one row with a null ``record_index``.
    With ``keep_strays``, non-array elements, which have no fields, are returned in ``stray_text``.
    """
    parsed = documents.withColumn("records", document_records("raw_record"))
    output_columns = [
        *DOCUMENT_COLUMNS,
        F.col("pos").cast("long").alias("record_index"),
        "fields",
    ]
    if keep_strays:
        parsed = parsed.withColumn(
            "texts", F.when(F.exists("records", F.isnull), element_texts("raw_record"))
        )
        output_columns.append(
            F.when(F.isnull("fields"), F.get("texts", "pos")).alias("stray_text")
        )
    # With plain posexplode, Spark first filters out empty arrays, which parses each document again.
    records = parsed.select(
        "*", F.posexplode_outer("records").alias("pos", "fields")
    ).select(*output_columns)
    return records if keep_empty else records.where(is_record())


def is_record() -> Column:
    """Return true for real records and false for the placeholder rows produced by ``keep_empty``."""
    return F.col("record_index").isNotNull()


def id_counts(documents: DataFrame) -> DataFrame:
    """Return ``record_count`` and ``first_ingested_at`` for each vehicle ID, including null."""
    return (
        flatten(documents)
        .groupBy(field("dol_vehicle_id").alias("dol_vehicle_id"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
    )
