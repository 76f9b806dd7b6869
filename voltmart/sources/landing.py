"""Distributed listing and reading of the landing folder.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and cannot be
restricted to the file names that a join selects. Ingestion has to account for every file, and
must not reopen previously loaded files, which stay in the folder. Executor tasks therefore
list and read through Arrow's file systems (mounted folders, HDFS, S3, GCS).
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmart.operators.joins import union_all
from voltmart.session import session_with_settings
from voltmart.sources.filesystem import SharedPath, escape_glob
from voltmart.sources.scratch import materialize_with_metric

LISTING_COLUMNS = ("file_name", "size_bytes", "modified_at")

# After listing this many entries under a folder, a task returns the remaining subfolders for the next pass.
ENTRIES_PER_VISIT = 20_000
BYTES_PER_TASK = 256 * 2**20
BYTES_PER_BATCH = 32 * 2**20
MAX_CONCURRENT_OPENS = 16
OPEN_COST_BYTES = 64 * 2**10

_ENTRY_SCHEMA = (
    "file_name string, size_bytes long, modified_at timestamp_ntz, is_folder boolean"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

Batches = Iterator[pa.RecordBatch]


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    uri = SharedPath(spark, folder).uri()
    return "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri


def _make_folder_lister(uri: str) -> Callable[[Batches], Batches]:
    """Return a ``mapInArrow`` function that expands each folder into its files and the subfolders still to list."""
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_partition(batches: Batches) -> Batches:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        root = root.rstrip("/") + "/"

        def to_record_batch(entries: list[pyarrow.fs.FileInfo]) -> pa.RecordBatch:
            columns = [
                [entry.path[len(root) :] for entry in entries],
                [entry.size for entry in entries],
                [(entry.mtime_ns or 0) // 1000 for entry in entries],
                [not entry.is_file for entry in entries],
            ]
            return pa.record_batch(columns, schema=schema)

        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            pending_folders = deque([pyarrow.fs.FileInfo(root + name)])
            entry_count = 0
            while pending_folders and entry_count < ENTRIES_PER_VISIT:
                entries = filesystem.get_file_info(
                    pyarrow.fs.FileSelector(pending_folders.popleft().path)
                )
                entry_count += len(entries)
                pending_folders.extend(
                    entry
                    for entry in entries
                    if entry.type == pyarrow.fs.FileType.Directory
                )
                yield to_record_batch([entry for entry in entries if entry.is_file])
            yield to_record_batch(list(pending_folders))

    return list_partition


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files currently in ``folder``, with relative path, size and modification time in UTC.

    Pending subfolders are repartitioned after each pass, so large subtrees are also listed in parallel.
    """
    lister = _make_folder_lister(_arrow_uri(spark, folder))
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("file_name"))
    file_dfs = []
    while True:
        entries_df, pending_count = materialize_with_metric(
            folders_df.mapInArrow(lister, _ENTRY_SCHEMA), F.count_if("is_folder")
        )
        file_dfs.append(entries_df.where(~F.col("is_folder")))
        if not pending_count:
            return union_all(file_dfs).select(*LISTING_COLUMNS)
        folders_df = entries_df.where("is_folder").repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )


def read_files(listing_df: DataFrame, folder: str, total_bytes: int = 0) -> DataFrame:
    """Add each listed file's bytes as ``content``. ``total_bytes``, if known, sets the number of tasks."""
    spark = listing_df.sparkSession
    uri = _arrow_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes:
            with filesystem.open_input_stream(
                f"{root.rstrip('/')}/{name}", compression=None
            ) as stream:
                return stream.read()

        # On an object store a small file takes far longer to open than to read, so open files concurrently.
        with ThreadPoolExecutor(MAX_CONCURRENT_OPENS) as pool:
            for batch in batches:
                start, chunk_bytes = 0, 0
                for end, size in enumerate(batch["size_bytes"].to_pylist(), 1):
                    chunk_bytes += size
                    if chunk_bytes >= BYTES_PER_BATCH or end == batch.num_rows:
                        chunk = batch.slice(start, end - start)
                        contents = pool.map(read_file, chunk["file_name"].to_pylist())
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        start, chunk_bytes = end, 0

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BYTES_PER_TASK)
    )
    schema = listing_df.withColumn("content", F.lit(None).cast("binary")).schema
    return listing_df.repartition(num_partitions, "file_name").mapInArrow(
        read_partition, schema
    )


def _relative_path(folder: SharedPath, full_path: Column) -> Column:
    """Return the path relative to ``folder``. Scheme and host are stripped separately, as their format varies."""
    prefix = unquote(urlparse(folder.uri()).path).rstrip("/") + "/"
    return F.substr(
        F.regexp_replace(full_path, "^[^/]*(//[^/]*)?", ""), F.lit(len(prefix) + 1)
    )


def stream_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that match ``pattern`` as they arrive, with the same columns as :func:`list_files`.

    This uses Spark's file stream source, so it omits files that match :func:`is_skipped_by_spark`.
    """
    # Exports are small. By default Spark starts one listing task per file, then reads only 32 files per task.
    small_file_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    reader = session_with_settings(spark, small_file_settings).readStream.format(
        "binaryFile"
    )
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=pattern, maxFileAge="36500d"
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    root = SharedPath(spark, folder)
    files_df = reader.schema(_BINARY_FILE_SCHEMA).load(escape_glob(root.qualified()))
    since_epoch = F.col("modificationTime") - F.timestamp_micros(F.lit(0))
    return files_df.select(
        _relative_path(root, F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("modified_at"),
    )


def is_skipped_by_spark() -> Column:
    """Return whether Spark's file sources skip a listed file because it is empty or has a hidden path component."""
    return (F.col("size_bytes") == 0) | F.col("file_name").rlike(r"(^|/)[._]")
