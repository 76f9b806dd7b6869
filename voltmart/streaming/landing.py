"""Streaming ingestion of exports from the landing folder into bronze."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmart.bronze.ingest import EXPORT_SUFFIX, ingest_folder, ingest_listed
from voltmart.functions.documents import document_records, size_or_zero
from voltmart.functions.fields import field
from voltmart.functions.timestamps import utc_now
from voltmart.lake import Lake
from voltmart.sources.landing import is_skipped_by_spark, stream_files
from voltmart.streaming.batches import start


def start_landing_stream(
    lake: Lake,
    folder: str,
    every: str | None = None,
    files_per_batch: int = 100_000,
    sweep_every: timedelta = timedelta(hours=6),
    clock: Callable[[], datetime] = utc_now,
    after_load: Callable[[datetime], None] = lambda loaded_at: None,
) -> StreamingQuery:
    """Load each export under ``folder`` once. A replayed batch adds nothing, as its file names are already in bronze.

    A backlog is processed ``files_per_batch`` files at a time. Spark's file stream skips empty and hidden files,
    and rejected files that have since been repaired. A separate rescan picks those up. It runs at startup,
    and then with the first batch at least ``sweep_every`` after the previous rescan.
    ``after_load`` is called with each load's timestamp, for example to refresh silver and gold.
    """

    def ingest_skipped_files(loaded_at: datetime) -> int:
        was_rejected = F.col("file_name").isin(
            lake.rejected_files.read().select("file_name")
        )
        return ingest_folder(
            lake, folder, loaded_at, only=is_skipped_by_spark() | was_rejected
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal last_rescan_at
        loaded_at = clock()
        ingest_listed(lake, folder, batch_df, loaded_at)
        if loaded_at - last_rescan_at >= sweep_every:
            ingest_skipped_files(loaded_at)
            last_rescan_at = loaded_at
        after_load(loaded_at)

    last_rescan_at = clock()
    if ingest_skipped_files(last_rescan_at):
        after_load(last_rescan_at)
    files_df = stream_files(lake.spark, folder, f"*{EXPORT_SUFFIX}", files_per_batch)
    return start(files_df, lake, "landing", write_batch, every)


def get_file_statuses(lake: Lake) -> DataFrame:
    """Return each processed file's status (``loaded`` or ``rejected``) with its record and distinct vehicle counts."""
    bronze_df = lake.bronze.read()
    vehicle_ids = F.transform(
        document_records("raw_record"), lambda record: field("dol_vehicle_id", record)
    )
    loaded_df = bronze_df.select(
        "file_name", F.lit("loaded").alias("status"), vehicle_ids.alias("ids")
    )
    rejected_df = (
        lake.rejected_files.read()
        .select("file_name")
        .distinct()
        .join(bronze_df, "file_name", "left_anti")
    )
    files_df = loaded_df.unionByName(
        rejected_df.withColumn("status", F.lit("rejected")), allowMissingColumns=True
    )
    vehicle_count = size_or_zero(F.array_compact(F.array_distinct("ids"))).alias(
        "vehicle_count"
    )
    return files_df.select(
        "file_name", "status", size_or_zero("ids").alias("record_count"), vehicle_count
    )
