"""A single stream that updates silver and all gold tables, and records quality metrics after every change."""

from collections.abc import Callable, Sequence
from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltmart.functions.timestamps import utc_now
from voltmart.gold.refresh import SILVER_VERSION
from voltmart.lake import Lake
from voltmart.plans.refresh import GOLD_STAGES, RefreshTask, refresh_tables
from voltmart.quality.metrics import CHECKS, SIZE_CHECKS, MetricCheck, measure_lake
from voltmart.silver.merge import merge_newest
from voltmart.silver.registrations import build_latest_registrations
from voltmart.streaming.batches import start


def start_silver_gold_stream(
    documents_df: DataFrame,
    lake: Lake,
    every: str | None = None,
    checks: Sequence[MetricCheck] = (*CHECKS, *SIZE_CHECKS),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Merge a stream of bronze documents into silver, refreshing gold and metrics at startup and after each change.

    Metrics are committed with the silver version they describe. A batch that changes nothing
    therefore adds no metrics, and a restart records only the missing measurement.
    """
    target_lag = every or "on demand"

    def refresh_gold_and_metrics(now: datetime) -> None:
        silver_version = lake.silver.edition().rows_edition
        if (
            silver_version
            and lake.metric_results.mark(SILVER_VERSION) != silver_version
        ):
            refresh_tables(lake, now, target_lag, GOLD_STAGES)
            measure_lake(lake, now, checks, **{SILVER_VERSION: silver_version})

    def write_batch(batch_df: DataFrame, _: int) -> None:
        now = clock()
        latest_df = build_latest_registrations(batch_df, lake.silver)
        merge_task = RefreshTask(
            attrgetter("silver"), lambda _: merge_newest(lake.silver, latest_df)
        )
        refresh_tables(lake, now, target_lag, [[merge_task]])
        refresh_gold_and_metrics(now)

    refresh_gold_and_metrics(clock())
    return start(documents_df, lake, "layers", write_batch, every)
