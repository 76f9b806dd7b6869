"""Tables with one row per key, updated incrementally by writing only the changed rows.

Rows are bucketed and sorted by key from the first write, so a merge shuffles only the incoming rows.
Each merge writes one *change set*: the new rows, with a ``change_type`` and the previous values in
``before``. Downstream tables refresh from the change sets instead of scanning this table.

Input rows may already include ``MERGE_KEY``. If they are also partitioned by it, with as many
partitions as the table has buckets, Spark writes and merges them without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.joins import union_all
from voltmart.operators.ranking import latest_per_key
from voltmart.session import changed_setting
from voltmart.sources.catalog import read_bucketed, write_buckets
from voltmart.sources.scratch import (
    materialize_bucketed,
    write_with_metric,
    scratch_scope,
)
from voltmart.sources.tables import TableVersion, ProgressMarker, Table, new_part_name

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
# The key serialized as one non-null string, because bucketed joins do not support null-safe equality.
MERGE_KEY = "merge_key"
# IDs and hashed keys are random digits, which Snappy compresses poorly.
_KEY_WRITE_OPTIONS = {"compression": "zstd"}


class Versioning(NamedTuple):
    """Upsert condition: replace a row if ``is_newer(incoming, stored)`` holds for structs containing ``columns``."""

    columns: Sequence[str]
    is_newer: Callable[[Column, Column], Column]


class KeyedTable(Table):
    """A table that is unique on ``key``, with null treated as a regular key value.

    ``buckets`` is the bucket count. Change sets are compacted into the base data after ``fold_every`` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        buckets: int,
        schema: str | None = None,
        fold_every: int = 30,
    ):
        super().__init__(spark, path, schema, _KEY_WRITE_OPTIONS)
        self.key = list(key)
        self.buckets = buckets
        self.fold_every = fold_every

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.edition()
        return (
            union_all(self.sides(version)).drop(MERGE_KEY)
            if version.changes
            else super().read(version)
        )

    def sides(self, version: TableVersion | None = None) -> list[DataFrame]:
        """Return the unchanged rows and, if there are any, the changed rows, as DataFrames with disjoint keys.

        Both include ``MERGE_KEY``. Joining or grouping each side on it avoids shuffling the unchanged rows.
        """
        version = version or self.edition()
        if not version.buckets:
            return [self.with_merge_key(super().read(version))]
        schema = self._schema(version).add(MERGE_KEY, "string")
        base_df = read_bucketed(
            self.spark,
            self.location(*version.parts),
            schema,
            MERGE_KEY,
            version.buckets,
        )
        if not version.changes:
            return [base_df]
        changes = self._scan_changes(version.changes, version)
        latest_df = (
            latest_per_key(changes, [MERGE_KEY], ["edition"])
            if len(version.changes) > 1
            else changes
        )
        sides = base_df.join(changes, MERGE_KEY, "anti"), latest_df.where(
            F.col("change_type") != DELETED
        )
        return [side.select(schema.names) for side in sides]

    @contextmanager
    def read_by_bucket(self, version: TableVersion) -> Iterator[DataFrame]:
        """Yield the rows with ``MERGE_KEY``. In this context, writing them to a table with the same key needs no shuffle.

        Spark ignores bucketing for scans that feed no join or aggregation, so that rule is temporarily disabled.
        """
        with changed_setting(
            self.spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        ):
            yield union_all(
                side.repartition(self.buckets, MERGE_KEY)
                for side in self.sides(version)
            )

    def repeated_keys(self) -> DataFrame:
        """Return the duplicate keys with their ``count``, aggregated within each bucket."""
        key_counts = union_all(
            side.groupBy(MERGE_KEY, *self.key).count() for side in self.sides()
        )
        return key_counts.where("count > 1").drop(MERGE_KEY)

    def with_merge_key(self, rows: DataFrame) -> DataFrame:
        if MERGE_KEY in rows.columns:
            return rows
        return rows.withColumn(
            MERGE_KEY,
            F.to_json(F.array(*(F.col(name).cast("string") for name in self.key))),
        )

    def newest(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest row per key, with ``MERGE_KEY``. One shuffle serves both deduplication and bucketing."""
        return latest_per_key(self.with_merge_key(rows), [MERGE_KEY], order_by)

    def merges_since(
        self, number: int, version: TableVersion | None = None
    ) -> list[TableVersion] | None:
        """Return the merges that changed rows after version ``number``, or None if the table was rebuilt since."""
        later_versions = [
            self.edition(n)
            for n in range(number + 1, (version or self.edition()).number + 1)
        ]
        data_commits = [
            commit for commit in later_versions if commit.rows_edition == commit.number
        ]
        return (
            data_commits
            if all(commit.action == "merge" for commit in data_commits)
            else None
        )

    def change_sets(self, merges: Sequence[TableVersion]) -> DataFrame:
        """Read the change sets of ``merges``. A key has one row for each merge that changed it."""
        return self._scan_changes(
            [merge.changes[-1] for merge in merges], self.edition()
        ).drop("edition", MERGE_KEY)

    def replace(self, rows: DataFrame, **marks: ProgressMarker) -> DataFrame:
        """Overwrite the table with ``rows``, which must be unique on the key, and return the written rows."""
        return self.read(
            self._commit(self.edition(), "replace", marks, **self._write_buckets(rows))
        )

    def append(self, rows: DataFrame, **marks: ProgressMarker) -> DataFrame:
        raise TypeError(f"{self.path} has one row per key; use upsert")

    @scratch_scope()
    def upsert(
        self,
        rows: DataFrame,
        versioning: Versioning | None = None,
        **marks: ProgressMarker,
    ) -> None:
        """Insert or update ``rows``, which must be unique on the key.

        With ``versioning``, only the stored keys and version columns are read at first. The other columns
        are fetched only for the rows being replaced, and not at all if there are none. The accepted rows
        are materialized in buckets between the two steps to avoid a second shuffle.
        """
        if not self.exists():
            self.replace(rows, **marks)
            return
        current = self._ready_to_merge()
        sides = self.sides(current)
        row_struct = F.struct(*self._schema(current).names)
        source_df = self.with_merge_key(rows).select(
            MERGE_KEY, row_struct.alias("after")
        )
        if versioning:
            joined_df = _lookup_stored_value(
                source_df, sides, F.struct(*versioning.columns), "version"
            )
            upserts_df = joined_df.where(
                F.isnull("version")
                | versioning.is_newer(F.col("after"), F.col("version"))
            )
            source_df = materialize_bucketed(
                upserts_df, MERGE_KEY, current.buckets, **self._write_options
            )
            if source_df.where(F.isnotnull("version")).isEmpty():
                sides = [sides[0].limit(0)]
        self._merge(
            current,
            _build_change_set(
                _lookup_stored_value(source_df, sides, row_struct, "before")
            ),
            marks,
        )

    def insert_new(self, rows: DataFrame, **marks: ProgressMarker) -> None:
        """Insert the ``rows`` whose key is not in the table. They must be unique on the key."""
        if not self.exists():
            self.replace(rows, **marks)
            return
        current = self._ready_to_merge()
        change_columns = {
            "change_type": F.lit(INSERTED),
            "before": F.lit(None).cast(self._schema(current)),
        }
        self._merge(current, self.absent(rows).withColumns(change_columns), marks)

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table."""
        rows = self.with_merge_key(rows)
        for side in self.sides():
            rows = rows.join(side, MERGE_KEY, "anti")
        return rows.drop(MERGE_KEY)

    def sync(self, rows: DataFrame, **marks: ProgressMarker) -> None:
        """Make the table match ``rows`` by merging the differences as inserts, updates and deletes."""
        if not self.exists():
            self.replace(rows, **marks)
            return
        current = self._ready_to_merge()
        row_struct = F.struct(*self._schema(current).names)
        source_df = self.with_merge_key(rows).select(
            MERGE_KEY, row_struct.alias("after")
        )
        target_df = union_all(self.sides(current)).select(
            MERGE_KEY, row_struct.alias("before")
        )
        self._merge(
            current,
            _build_change_set(source_df.join(target_df, MERGE_KEY, "full")),
            marks,
        )

    def mirror(
        self, change_set: DataFrame, row_struct: Column, **marks: ProgressMarker
    ) -> None:
        """Apply one upstream change set without a join. ``row_struct`` maps each upstream row to one row here."""
        projected_df = change_set.select(
            row_struct.alias("row"), "change_type", "before.*"
        )
        before = F.when(F.col("change_type") != INSERTED, row_struct).alias("before")
        self._merge(
            self._ready_to_merge(),
            projected_df.select("row.*", "change_type", before),
            marks,
        )

    def _ready_to_merge(self) -> TableVersion:
        current = self.edition()
        if not current.buckets:
            raise ValueError(f"{self.path} was not written as a keyed table")
        if len(current.changes) < self.fold_every:
            return current
        return self._commit(
            current,
            "fold",
            {},
            keeps_rows=True,
            **self._write_buckets(self.read(current)),
        )

    def _write_buckets(self, rows: DataFrame) -> dict:
        part = new_part_name()
        write_buckets(
            self.with_merge_key(rows),
            self.location(part),
            MERGE_KEY,
            self.buckets,
            **self._write_options,
        )
        schema = rows.drop(MERGE_KEY).schema.toNullable()
        return {
            "schema": schema.jsonValue(),
            "parts": [part],
            "changes": [],
            "buckets": self.buckets,
        }

    def _merge(
        self,
        current: TableVersion,
        changes: DataFrame,
        marks: dict[str, ProgressMarker],
    ) -> None:
        versioned_df = self.with_merge_key(changes).withColumn(
            "edition", F.lit(current.number + 1).cast("long")
        )
        part, row_count = write_with_metric(versioned_df, F.count("*"), self._write)
        if row_count:
            self._commit(current, "merge", marks, changes=[*current.changes, part])
        elif marks:
            self._commit(current, "mark", marks, keeps_rows=True)

    def _scan_changes(self, parts: list[str], version: TableVersion) -> DataFrame:
        schema = (
            self._schema(version)
            .add("change_type", "string")
            .add("before", self._schema(version))
        )
        return self._scan(parts, schema.add(MERGE_KEY, "string").add("edition", "long"))


def select_with_merge_key(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, which must not modify the key, and keep ``MERGE_KEY`` if it is present."""
    return (
        rows.select(*columns, MERGE_KEY)
        if MERGE_KEY in rows.columns
        else rows.select(*columns)
    )


def _lookup_stored_value(
    source_df: DataFrame, sides: list[DataFrame], value: Column, name: str
) -> DataFrame:
    """Add the column ``name`` with ``value`` from the stored row that has the same key, or null if there is none."""
    lookup_columns = [f"{name}_{i}" for i in range(len(sides))]
    for side, lookup_column in zip(sides, lookup_columns, strict=True):
        source_df = source_df.join(
            side.select(MERGE_KEY, value.alias(lookup_column)), MERGE_KEY, "left"
        )
    return source_df.withColumn(name, F.coalesce(*lookup_columns)).drop(*lookup_columns)


def _build_change_set(joined_df: DataFrame) -> DataFrame:
    """Build a change set from the ``after`` and ``before`` structs, either of which may be null."""
    after, before = F.col("after"), F.col("before")
    change_type = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .otherwise(UPDATED)
    )
    changed_df = joined_df.where(~after.eqNullSafe(before)).withColumn(
        "row", F.coalesce(after, before)
    )
    return changed_df.select("row.*", change_type.alias("change_type"), "before")


def to_weighted_rows(
    changes: DataFrame, columns: Sequence[str], weight: str
) -> DataFrame:
    """Convert change sets to additions (``weight`` 1) and retractions (-1) for incremental aggregation."""
    additions_df = changes.where(F.col("change_type") != DELETED).select(
        *columns, F.lit(1).alias(weight)
    )
    retractions_df = changes.where(F.col("change_type") != INSERTED).select("before.*")
    return additions_df.unionByName(
        retractions_df.select(*columns, F.lit(-1).alias(weight))
    )
