"""Ingest the landing folder into bronze. Source files are left in place, and each file name is loaded once."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.documents import is_valid_json, record_count
from voltmart.functions.ratios import total
from voltmart.functions.timestamps import make_batch_id, timestamp
from voltmart.lake import Lake
from voltmart.sources.landing import LISTING_COLUMNS, list_files, read_files
from voltmart.sources.scratch import (
    materialize_with_metric,
    write_with_metric,
    scratch_scope,
)

log = logging.getLogger(__name__)

EXPORT_SUFFIX = ".json"

# Files to parse per requested preview document. Falls back to all files if too few are valid.
PREVIEW_FILES_PER_DOCUMENT = 10


def is_export() -> Column:
    return F.col("file_name").endswith(EXPORT_SUFFIX)


def has_landed_by(cutoff: datetime) -> Column:
    return F.col("modified_at") <= timestamp(cutoff)


def file_text() -> Column:
    """Decode the file content as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col("content").cast("string"))


def _get_loaded_file_names(lake: Lake) -> DataFrame:
    """Incrementally update and return the index of loaded file names, which avoids a full bronze scan per load."""
    if pending := lake.new_documents(lake.loaded_files, spread=False):
        documents, commit_metadata = pending
        lake.loaded_files.append(
            documents.select("file_name").distinct(), **commit_metadata
        )
    return lake.loaded_files.read()


def _filter_unprocessed_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Exclude file names already in bronze, and files that have not changed since they were rejected."""
    unloaded = files.join(_get_loaded_file_names(lake), "file_name", "left_anti")
    # Spark's file stream source reports modification times with only millisecond precision.
    file_version = F.struct(
        "file_name",
        "size_bytes",
        F.date_trunc("millisecond", "modified_at").alias("modified_at"),
    )
    rejected = lake.rejected_files.read().select(file_version.alias("rejected_version"))
    return unloaded.join(
        rejected, file_version == F.col("rejected_version"), "left_anti"
    )


@scratch_scope()
def ingest_folder(
    lake: Lake, folder: str, run_at: datetime, only: Column | None = None
) -> int:
    """Ingest new exports under ``folder`` and return the number of files read.

    ``only`` is an optional predicate on the listing columns. Files that do not match are left for a later run.
    """
    listing = list_files(lake.spark, folder)
    return ingest_listed(
        lake, folder, listing if only is None else listing.where(only), run_at
    )


@scratch_scope()
def ingest_listed(lake: Lake, folder: str, listing: DataFrame, run_at: datetime) -> int:
    """Ingest ``listing`` as in :func:`ingest_folder`. Joins use only file metadata, so content is never shuffled."""
    unprocessed = _filter_unprocessed_files(listing.where(is_export()), lake)
    pending, (file_count, total_bytes) = materialize_with_metric(
        unprocessed, F.struct(F.count("*"), total("size_bytes"))
    )
    if file_count:
        _load_files(lake, read_files(pending, folder, total_bytes), pending, run_at)
    return file_count


def _load_files(
    lake: Lake, files: DataFrame, listing: DataFrame, run_at: datetime
) -> None:
    """Append valid JSON ``files`` to bronze and record the rest of ``listing`` as rejected.

    A failure between the two writes loses no data: the next run detects the rejected files again.
    """
    batch_id = F.lit(make_batch_id(run_at)).alias("batch_id")
    documents = files.select(
        file_text().alias("raw_record"),
        "file_name",
        F.lit(1).alias("file_row_number"),
        timestamp(run_at).alias("ingested_at"),
        batch_id,
    )
    loaded = lake.bronze.append(documents.where(is_valid_json("raw_record")))

    reason = (
        F.when(F.col("size_bytes") == 0, "empty file")
        .otherwise("not valid JSON")
        .alias("reason")
    )
    rejected = listing.join(loaded, "file_name", "left_anti").select(
        *LISTING_COLUMNS, batch_id, reason
    )
    _, rejected_count = write_with_metric(
        rejected, F.count("*"), lake.rejected_files.append
    )
    if rejected_count:
        log.warning(
            "some files are not valid JSON and were not loaded; see %s",
            lake.rejected_files.path,
        )


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return the metadata and record count of each bronze document, without the raw JSON."""
    count = record_count("raw_record").alias("record_count")
    return documents.select(
        "file_name", "file_row_number", "ingested_at", "batch_id", count
    )


def list_landing_files(documents: DataFrame, folder: str) -> DataFrame:
    """List every file under ``folder`` with its checksum and its load state in bronze ``documents``."""
    listing = list_files(documents.sparkSession, folder)
    files = read_files(listing, folder, listing.agg(total("size_bytes")).first()[0])
    loaded = documents.select("file_name", F.lit(True).alias("is_loaded")).distinct()
    load_state = (
        F.when(~is_export(), "ignored")
        .when(F.col("is_loaded"), "loaded")
        .otherwise("pending")
    )
    return (
        files.select(
            "file_name", "size_bytes", F.md5("content").alias("checksum"), "modified_at"
        )
        .join(loaded, "file_name", "left")
        .select(
            "file_name",
            "size_bytes",
            "checksum",
            "modified_at",
            load_state.alias("load_state"),
        )
    )


def preview_documents(
    files: DataFrame, count: int = 5, folder: str | None = None
) -> DataFrame:
    """Return the first ``count`` valid exports by file name, without ingesting them.

    ``files`` must either have a ``file_text`` column or be a listing of ``folder``.
    """

    def take_valid_documents(candidates: DataFrame) -> DataFrame:
        if folder:
            candidates = read_files(candidates, folder).withColumn(
                "file_text", file_text()
            )
        valid_files = candidates.where(is_valid_json("file_text"))
        return (
            valid_files.select("file_name", F.col("file_text").alias("document"))
            .orderBy("file_name")
            .limit(count)
        )

    exports = files.where(is_export())
    candidate_rows = (
        exports.select("file_name")
        .orderBy("file_name")
        .take(count * PREVIEW_FILES_PER_DOCUMENT)
    )
    documents = take_valid_documents(
        exports.where(
            F.col("file_name").isin([row["file_name"] for row in candidate_rows])
        )
    )
    if documents.count() < count:
        documents = take_valid_documents(exports)
    return documents.withColumn("record_count", record_count("document"))
