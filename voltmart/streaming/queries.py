"""Predefined streaming queries. Each processes the available input into a new lake and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.defaults import RUN_TIME
from voltmart.gold.aggregates import COUNTY_RANKING
from voltmart.gold.dimensions import LOCATION
from voltmart.lake import Lake
from voltmart.quality.metrics import last_measurement, summarise_results
from voltmart.sources.inputs import stream_table
from voltmart.streaming import layers, quality, register


def stream_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per vehicle in silver, regardless of the order in which bronze documents arrive."""
    lake = Lake.sized_for(spark, "stream-silver", data_dir, "ev_raw")
    register.follow_silver(
        stream_table(lake.spark, data_dir, "ev_raw"), lake
    ).awaitTermination()
    return lake.silver.read().select(
        "dol_vehicle_id",
        "county",
        "state",
        "make",
        "model",
        "cafv_eligibility",
        "ingested_at",
    )


def stream_county_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the county ranking from bronze documents, accounting for vehicles that change county."""
    lake = Lake.sized_for(spark, "stream-counties", data_dir, "ev_raw")
    register.follow_county_ranking(
        stream_table(lake.spark, data_dir, "ev_raw"), lake
    ).awaitTermination()
    return COUNTY_RANKING.table(lake).read()


def stream_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fact table and location dimension from silver rows, and return locations with fact row counts."""
    lake = Lake.fresh(spark, "stream-star")
    register.follow_star(
        stream_table(spark, data_dir, "ev_registrations"), lake
    ).awaitTermination()
    locations_df = register.locations_with_fact_rows(lake)
    return locations_df.select(
        LOCATION.key,
        *LOCATION.columns,
        "legislative_district",
        "census_tract",
        "fact_rows"
    )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, current_year: int = RUN_TIME.year
) -> DataFrame:
    """Compute quality metrics for each load as its documents arrive, before deduplication."""
    lake = Lake.fresh(spark, "stream-load-quality")
    quality.start_load_quality_stream(
        stream_table(spark, data_dir, "ev_raw"), lake, current_year
    ).awaitTermination()
    return quality.load_quality_table(lake).read()


def stream_metric_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value and pass/fail status of every quality check as measurements arrive."""
    lake = Lake.fresh(spark, "stream-metric-status")
    quality.follow_metric_status(
        stream_table(spark, data_dir, "metric_results"), lake
    ).awaitTermination()
    return quality.metric_status_table(lake).read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an outbox alert for every half hour with reconciliation failures or warnings in the preceding hour."""
    lake = Lake.fresh(spark, "stream-alerts")
    quality.follow_alerts(
        stream_table(spark, data_dir, "run_audit"), lake
    ).awaitTermination()
    return quality.alert_table(lake).read().drop("subject", "body")
