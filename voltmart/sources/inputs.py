"""Input tables: Parquet files or folders named ``<table>.parquet`` in one data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmart.session import session_with_settings
from voltmart.sources.filesystem import SharedPath, escape_glob
from voltmart.sources.schemas import SCHEMAS

# This table's rows are always far more expensive to process than to read.
DOCUMENT_TABLE = "ev_raw"
REPARTITION_BYTES_PER_TASK = 48 * 2**10
MIN_SPLIT_BYTES = 4 * 2**20
STREAM_BYTES_PER_CORE = 256 * 2**20
# During a sort, rows can take up twenty times their Parquet size in memory.
SORTED_SPLIT_BYTES = 16 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` when per-row processing is expensive; see :func:`repartition_if_small`.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(escape_glob(path))
    return repartition_if_small(df, [path]) if spread or name == DOCUMENT_TABLE else df


def read_table_for_sorting(
    spark: SparkSession, data_dir: str, name: str, partitions: int
) -> DataFrame:
    """Read a table in splits small enough to sort in memory, in a session with ``partitions`` shuffle partitions."""
    num_splits = (
        SharedPath(spark, table_path(data_dir, name)).size_bytes() // SORTED_SPLIT_BYTES
    )
    settings = {
        "spark.sql.files.minPartitionNum": max(
            num_splits, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": partitions,
    }
    return read_table(_new_session_in_same_database(spark, settings), data_dir, name)


def get_session_for_sorting(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> SparkSession:
    """Return ``spark``, or a derived session with more partitions if needed to sort these tables in memory."""
    total_bytes = sum(
        SharedPath(spark, table_path(data_dir, name)).size_bytes() for name in names
    )
    num_partitions = total_bytes // SORTED_SPLIT_BYTES
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return spark
    settings = {
        "spark.sql.files.maxPartitionBytes": SORTED_SPLIT_BYTES,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    return _new_session_in_same_database(spark, settings)


def _new_session_in_same_database(
    spark: SparkSession, settings: Mapping[str, int]
) -> SparkSession:
    session = session_with_settings(spark, settings)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, regardless of its age.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise to ``STREAM_BYTES_PER_CORE`` per core.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    path = table_path(data_dir, name)
    # The file stream source accepts a folder or a glob pattern, but not the literal path of a single file.
    if not SharedPath(spark, path).is_file():
        return reader.parquet(escape_glob(path))
    df = reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))
    return repartition_if_small(df, [path]) if name == DOCUMENT_TABLE else df


def repartition_if_small(rows: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` if the source files at ``paths`` are too small for Spark to split across the cores.

    Even a few megabytes of compressed text take seconds to parse. Large inputs are returned unchanged.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(SharedPath(spark, path).size_bytes() for path in paths)
    num_partitions = min(num_cores, total_bytes // REPARTITION_BYTES_PER_TASK)
    if num_partitions < 2 or total_bytes >= num_cores * MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(
        num_partitions, "_metadata.file_path", "_metadata.row_index"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, avoiding a round trip through Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
