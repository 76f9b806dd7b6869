"""Streaming queries that keep the silver and gold tables up to date.

Per-vehicle state is stored in the lake's keyed tables rather than Spark's state store: it is as
large as the full registration dataset, and batch jobs and readers need it too.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltmart.bronze.records import VERSION_ORDER
from voltmart.functions.timestamps import utc_now
from voltmart.gold.aggregates import COUNTY_RANKING
from voltmart.gold.dimensions import LOCATION
from voltmart.gold.fact import fact_rows
from voltmart.gold.refresh import refresh_aggregate
from voltmart.lake import VEHICLE_ID_COLUMNS, Lake
from voltmart.operators.joins import union_all
from voltmart.quality.metrics import MetricCheck, measure_if_changed
from voltmart.silver.merge import merge_newest
from voltmart.silver.registrations import build_latest_registrations
from voltmart.sources.keyed_tables import select_with_merge_key
from voltmart.streaming.batches import append_once, start


def follow_silver(
    documents: DataFrame,
    lake: Lake,
    every: str | None = None,
    checks: Sequence[MetricCheck] = (),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Upsert each vehicle's latest record from a bronze stream into silver; evaluate ``checks`` after each change."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_newest(lake.silver, build_latest_registrations(batch_df, lake.silver))
        measure_if_changed(lake, clock(), checks, "silver_stream")

    return start(documents, lake, "silver", write_batch, every)


def follow_county_ranking(
    documents: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Refresh the county ranking per micro-batch. A vehicle that moves is removed from its previous county's count."""
    vehicle_counties = lake.keyed_table("silver/vehicle_homes", VEHICLE_ID_COLUMNS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = build_latest_registrations(batch_df, vehicle_counties)
        merge_newest(
            vehicle_counties,
            select_with_merge_key(
                latest_df,
                *VEHICLE_ID_COLUMNS,
                *COUNTY_RANKING.silver_columns,
                *VERSION_ORDER
            ),
        )
        refresh_aggregate(lake, COUNTY_RANKING, silver=vehicle_counties)

    return start(documents, lake, "county_ranking", write_batch, every)


def follow_star(
    registrations: DataFrame,
    lake: Lake,
    every: str | None = None,
    checks: Sequence[MetricCheck] = (),
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Append a fact row for each incoming silver row, and evaluate ``checks`` after each change.

    The location dimension is upserted first to prevent orphaned fact rows.
    """
    location_table = LOCATION.table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = (
            [batch_df, location_table.read()] if location_table.exists() else [batch_df]
        )
        location_table.upsert(
            LOCATION.build(
                union_all(df.select(*LOCATION.silver_columns) for df in source_dfs)
            )
        )
        append_once(lake.unkeyed_fact, fact_rows(batch_df), "star", batch_id)
        measure_if_changed(lake, clock(), checks, "star_stream")

    return start(registrations, lake, "star", write_batch, every)


def locations_with_fact_rows(lake: Lake) -> DataFrame:
    """Return the location dimension rows referenced by the fact table, each with its fact row count."""
    fact_counts_df = (
        lake.fact.read()
        .groupBy(*LOCATION.join_columns)
        .agg(F.count("*").alias("fact_rows"))
    )
    return LOCATION.table(lake).read().join(fact_counts_df, LOCATION.join_columns)
