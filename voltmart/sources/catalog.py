"""External catalog tables over Parquet folders. Dropping or relocating a table does not affect its files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_sql_identifier(*parts: str) -> str:
    """Quote and join ``parts`` into a qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
) -> None:
    """Create or update the external table ``name`` to point at ``location``. Views reflect the change immediately.

    Raises ``FileExistsError`` if the existing table is not external, as replacing it could delete managed files.
    """
    if spark.catalog.tableExists(name):
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if details["Type"] != "EXTERNAL":
            raise FileExistsError(f"{name} exists and is not an external table")
        if (
            details["Provider"].lower() == file_format
            and spark.table(name).schema == schema.toNullable()
        ):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {file_format} LOCATION {quote_sql_literal(location)}"
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in the catalog, so a folder is registered for one write or query plan.
    """
    name = f"voltmart_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(
    rows: DataFrame, location: str, key: str, count: int, **options: str
) -> None:
    """Write ``rows`` to a new folder, bucketed by ``key`` with one sorted file per bucket."""
    with _temporary_table_name(rows.sparkSession) as name:
        writer = rows.repartition(count, key).write.bucketBy(count, key).sortBy(key)
        writer.saveAsTable(name, "parquet", path=location, **options)


def read_bucketed(
    spark: SparkSession, location: str, schema: StructType, key: str, count: int
) -> DataFrame:
    """Read :func:`write_buckets` output as a bucketed table, so a join on ``key`` shuffles only the other side."""
    storage_clause = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {count} BUCKETS LOCATION {quote_sql_literal(location)}"
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {storage_clause}"
        )
        return spark.table(name)
