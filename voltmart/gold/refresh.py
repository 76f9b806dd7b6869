"""Incrementally refresh gold tables from silver change sets, without rescanning silver.

A maximum or distinct count cannot be updated incrementally when a vehicle is removed from a group.
Each dimension and aggregate therefore has a *tally*: silver row counts grouped by the columns it
depends on. Changes increment or decrement these counts, and the gold table is recomputed from the
tally, which has one row per group rather than per vehicle.

Every table records the silver version it reflects, so refreshes are idempotent.
"""

from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.gold.aggregates import AGGREGATES, ROW_COUNT, Aggregate
from voltmart.gold.dimensions import DIMENSIONS, Dimension, report_duplicate_keys
from voltmart.gold.fact import build_fact_struct, fact_rows
from voltmart.lake import Lake
from voltmart.sources.keyed_tables import KeyedTable, to_weighted_rows
from voltmart.sources.tables import TableVersion, Table

SILVER_VERSION = "silver_edition"

Summary = Dimension | Aggregate


def get_pending_merges(
    table: Table, silver: KeyedTable, version: TableVersion | None = None
) -> list[TableVersion] | None:
    """Return the silver merges not yet applied to ``table``, or None if it needs a full rebuild."""
    last_version = table.mark(SILVER_VERSION)
    return None if last_version is None else silver.merges_since(last_version, version)


@dataclass(frozen=True)
class Tallies:
    """Grouped row counts for several ``summaries``, in one table so a single pass over the changes updates them all."""

    name: str
    summaries: tuple[Summary, ...]
    _refreshing: Lock = field(default_factory=Lock, compare=False)

    @classmethod
    def of(cls, summary: Summary) -> "Tallies":
        return cls(summary.name, (summary,))

    def build(self, summary: Summary, lake: Lake, silver: KeyedTable) -> DataFrame:
        """Build the summary from up-to-date counts. With concurrent builds, the first caller refreshes the counts."""
        with self._refreshing:
            counts_df = self._current(lake, silver).where(
                F.col("summary") == summary.name
            )
        return summary.build(counts_df.select(*summary.silver_columns, ROW_COUNT))

    def _current(self, lake: Lake, silver: KeyedTable) -> DataFrame:
        table = lake.table(f"gold/tallies/{self.name}")
        version = silver.edition()
        if table.mark(SILVER_VERSION) == version.rows_edition:
            return table.read()
        columns = list(
            dict.fromkeys(
                name for summary in self.summaries for name in summary.silver_columns
            )
        )

        def build_group_key(summary: Summary) -> Column:
            exprs = (
                F.when(F.lit(name in summary.silver_columns), F.col(name)).alias(name)
                for name in columns
            )
            return F.struct(F.lit(summary.name).alias("summary"), *exprs)

        def explode_by_summary(df: DataFrame) -> DataFrame:
            return df.select(
                F.inline(F.array(*map(build_group_key, self.summaries))), ROW_COUNT
            )

        merges = get_pending_merges(table, silver, version)
        if merges is None:
            df = explode_by_summary(
                silver.read(version).withColumn(ROW_COUNT, F.lit(1))
            )
        else:
            df = table.read().unionByName(
                explode_by_summary(
                    to_weighted_rows(silver.change_sets(merges), columns, ROW_COUNT)
                )
            )
        counts_df = (
            df.groupBy("summary", *columns)
            .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
            .where(F.col(ROW_COUNT) > 0)
        )
        return table.replace(counts_df, **{SILVER_VERSION: version.rows_edition})


ALL_TALLIES = Tallies("all", (*DIMENSIONS, *AGGREGATES))


def refresh_dimension(
    lake: Lake, dimension: Dimension, tallies: Tallies | None = None
) -> None:
    """Upsert new and changed dimension rows, and delete those with no remaining vehicles."""
    table = dimension.table(lake)
    target_version = lake.silver.edition().rows_edition
    if table.mark(SILVER_VERSION) != target_version:
        dimension_df = (tallies or Tallies.of(dimension)).build(
            dimension, lake, lake.silver
        )
        table.sync(dimension_df, **{SILVER_VERSION: target_version})
    report_duplicate_keys(lake, dimension)


def refresh_aggregate(
    lake: Lake,
    aggregate: Aggregate,
    tallies: Tallies | None = None,
    silver: KeyedTable | None = None,
) -> None:
    """Refresh the aggregate with a full overwrite, since one change can affect many shares and ranks."""
    silver = silver or lake.silver
    table = aggregate.table(lake)
    target_version = silver.edition().rows_edition
    if table.mark(SILVER_VERSION) != target_version:
        aggregate_df = (tallies or Tallies.of(aggregate)).build(aggregate, lake, silver)
        table.replace(aggregate_df, **{SILVER_VERSION: target_version})


def refresh_fact(lake: Lake) -> None:
    """Merge silver's change sets into the fact table without reading either table's existing rows."""
    version = lake.silver.edition()
    merges = get_pending_merges(lake.fact, lake.silver, version)
    if merges is None:
        with lake.silver.read_by_bucket(version) as silver_df:
            lake.fact.replace(
                fact_rows(silver_df), **{SILVER_VERSION: version.rows_edition}
            )
    for merge in merges or []:
        lake.fact.mirror(
            lake.silver.change_sets([merge]),
            build_fact_struct(),
            **{SILVER_VERSION: merge.number},
        )
