"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder. It becomes visible only once a small JSON manifest under
``_editions`` lists the folders that make up the table. A job that fails partway therefore
leaves the previous version in place, and no file is ever overwritten or removed.

A version also stores progress markers (``marks``), such as the last input it includes. Rows and markers
are committed together, so a restarted job knows exactly where to resume. A table has one writer at a time.
"""

from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltmart.sources.catalog import register_external_table
from voltmart.sources.filesystem import Journal, SharedPath, escape_glob
from voltmart.sources.inputs import repartition_if_small

ProgressMarker = int | str


def new_part_name() -> str:
    """Return a unique folder name for one write, relative to the table path."""
    return f"data/{uuid4().hex}"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after one commit. Version 0 is the table before its first commit.

    ``rows_edition`` is the number of the last version that changed rows, rather than only markers or file layout.
    """

    number: int = 0
    rows_edition: int = 0
    action: str = ""
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int = 0
    marks: dict[str, ProgressMarker] = field(default_factory=dict)


class Table:
    """A table at ``path``. With a declared ``schema`` it reads as empty until it is first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        write_options: dict | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rstrip("/").rpartition("/")[2]
        self._write_options = write_options or {}
        self._declared_schema = schema
        self._editions = Journal(spark, f"{path}/_editions")

    def edition(self, number: int | None = None) -> TableVersion:
        """Return the given table version, or the current one by default."""
        number = len(self._editions) if number is None else number
        return TableVersion(**self._editions.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        return len(self._editions) > 0

    def mark(
        self, name: str, default: ProgressMarker | None = None
    ) -> ProgressMarker | None:
        return self.edition().marks.get(name, default)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.edition()
        return self._scan(version.parts, self._schema(version))

    def appended_since(
        self,
        number: int,
        version: TableVersion | None = None,
        repartition: bool = False,
    ) -> DataFrame:
        """Return the rows of ``version`` in folders added after version ``number``.

        Set ``repartition`` if rows are costly to process; see :func:`~voltmart.sources.inputs.repartition_if_small`.
        """
        version = version or self.edition()
        previous_parts = set(self.edition(number).parts)
        new_parts = [part for part in version.parts if part not in previous_parts]
        rows = self._scan(new_parts, self._schema(version))
        return (
            repartition_if_small(rows, [self.location(part) for part in new_parts])
            if repartition
            else rows
        )

    def replace(self, rows: DataFrame, **marks: ProgressMarker) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        current = self.edition()
        part = self._write(rows)
        self._commit(
            current,
            "replace",
            marks,
            schema=rows.schema.jsonValue(),
            parts=[part],
            changes=[],
            buckets=0,
        )
        catalog_table = current.marks.get("catalog_table")
        if catalog_table and self.spark.catalog.tableExists(catalog_table):
            register_external_table(
                self.spark, catalog_table, self.location(part), rows.schema
            )
        return self._scan([part], rows.schema)

    def append(self, rows: DataFrame, **marks: ProgressMarker) -> DataFrame:
        """Append ``rows`` and return the written rows."""
        current = self.edition()
        schema = (
            self._schema(current)
            if current.schema or self._declared_schema
            else rows.schema
        )
        part = self._write(rows.select(schema.names).to(schema.toNullable()))
        self._commit(
            current,
            "append",
            marks,
            schema=schema.jsonValue(),
            parts=[*current.parts, part],
            buckets=0,
        )
        return self._scan([part], schema)

    def attach(self, location: str) -> None:
        """Add existing Parquet data to the table without copying it. The data must have the table's schema."""
        current = self.edition()
        part = SharedPath(self.spark, location).qualified()
        if part not in current.parts:
            schema = self._schema(current).jsonValue()
            self._commit(
                current,
                "append",
                {},
                schema=schema,
                parts=[*current.parts, part],
                buckets=0,
            )

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Every later :meth:`replace` updates the entry."""
        current = self.edition()
        if len(current.parts) != 1 or current.changes:
            raise ValueError(
                f"{self.path} is not a single Parquet folder; only replaced tables can be registered"
            )
        register_external_table(
            self.spark, name, self.location(*current.parts), self._schema(current)
        )
        if current.marks.get("catalog_table") != name:
            self._commit(current, "register", {"catalog_table": name}, keeps_rows=True)

    def location(self, part: str) -> str:
        """Return the full path of a folder listed in a table version."""
        return f"{self.path}/{part}" if part.startswith("data/") else part

    def _schema(self, version: TableVersion) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema)
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        raise FileNotFoundError(f"no table has been written at {self.path}")

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.range(0).select().to(schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(self.location(part)) for part in parts)
        )

    def _write(self, rows: DataFrame) -> str:
        part = new_part_name()
        rows.write.options(**self._write_options).parquet(self.location(part))
        return part

    def _commit(
        self,
        current: TableVersion,
        action: str,
        marks: dict[str, ProgressMarker],
        keeps_rows: bool = False,
        **content,
    ) -> TableVersion:
        number = current.number + 1
        version_numbers = {
            "number": number,
            "rows_edition": current.rows_edition if keeps_rows else number,
        }
        version = replace(
            current,
            action=action,
            marks=current.marks | marks,
            **version_numbers,
            **content,
        )
        self._editions.write(number, asdict(version))
        return version
