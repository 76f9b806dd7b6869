"""Refresh the derived tables in dependency order and log each refresh."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import attrgetter

from pyspark.sql import functions as F

from voltmart.gold.aggregates import AGGREGATES
from voltmart.gold.dimensions import DIMENSIONS
from voltmart.gold.refresh import (
    ALL_TALLIES,
    refresh_aggregate,
    refresh_dimension,
    refresh_fact,
    get_pending_merges,
)
from voltmart.lake import BRONZE_VERSION, Lake
from voltmart.operators.concurrency import for_each_together
from voltmart.quality.reconciliation import note_bronze_ids
from voltmart.silver.merge import merge_newest, refresh_silver
from voltmart.silver.registrations import get_latest_silver_records, extract_raw_records
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.schemas import SCHEMAS
from voltmart.sources.scratch import materialize_with_metric, scratch_scope
from voltmart.sources.tables import Table


@dataclass(frozen=True)
class RefreshTask:
    table: Callable[[Lake], Table]
    run: Callable[[Lake], None]


@scratch_scope()
def refresh_silver_and_ids(lake: Lake) -> None:
    """Flatten new documents once to update both silver and the bronze ids used for reconciliation.

    If the two are at different bronze versions, e.g. after an interrupted run, only silver is refreshed
    and reconciliation reads the documents itself.
    """
    if lake.silver.mark(BRONZE_VERSION) != lake.bronze_ids.mark(BRONZE_VERSION):
        refresh_silver(lake)
    elif pending := lake.new_documents(lake.silver):
        documents, marks = pending
        records, record_count = materialize_with_metric(
            extract_raw_records(documents), F.count("*")
        )
        writes = (
            partial(
                merge_newest,
                lake.silver,
                get_latest_silver_records(records, lake.silver),
                **marks,
            ),
            partial(note_bronze_ids, lake, records, record_count, **marks),
        )
        for_each_together(lake.spark, lambda write: write(), writes)


# Tables within a stage are independent. Each stage starts only after the previous one succeeds.
SILVER_STAGE = [RefreshTask(attrgetter("silver"), refresh_silver_and_ids)]
DIMENSION_STAGE = [
    RefreshTask(d.table, partial(refresh_dimension, dimension=d, tallies=ALL_TALLIES))
    for d in DIMENSIONS
]
FACT_STAGE = [RefreshTask(attrgetter("fact"), refresh_fact)]
AGGREGATE_STAGE = [
    RefreshTask(a.table, partial(refresh_aggregate, aggregate=a, tallies=ALL_TALLIES))
    for a in AGGREGATES
]
GOLD_STAGES = (DIMENSION_STAGE, FACT_STAGE, AGGREGATE_STAGE)
STAGES = (SILVER_STAGE, *GOLD_STAGES)


def refresh_tables(
    lake: Lake,
    as_of: datetime,
    target_lag: str,
    stages: Sequence[list[RefreshTask]] = STAGES,
) -> None:
    """Refresh silver and gold with the data loaded up to ``as_of``. Failed attempts are also logged."""
    log_entries = []

    def run_task(task: RefreshTask) -> None:
        table, data_timestamp = task.table(lake), None
        layer, table_name = table.path.upper().split("/")[-2:]
        mode = "INCREMENTAL" if _can_refresh_incrementally(lake, table) else "FULL"
        try:
            task.run(lake)
            data_timestamp = as_of
        finally:
            log_entries.append(
                (table_name, layer, target_lag, mode, "ACTIVE", data_timestamp, as_of)
            )

    try:
        for stage in stages:
            for_each_together(lake.spark, run_task, stage)
    finally:
        last_id = lake.refresh_log.mark("refresh_id", 0)
        log_rows = [
            (refresh_id, *entry)
            for refresh_id, entry in enumerate(log_entries, last_id + 1)
        ]
        log_df = create_literal_df(
            lake.spark, log_rows, SCHEMAS["refresh_log"]
        ).coalesce(1)
        lake.refresh_log.append(log_df, refresh_id=last_id + len(log_entries))


def _can_refresh_incrementally(lake: Lake, table: Table) -> bool:
    return (
        table.exists()
        if table is lake.silver
        else get_pending_merges(table, lake.silver) is not None
    )
