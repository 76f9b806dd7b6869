"""Predefined analysis queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltmart.analysis import estimates, missing_range
from voltmart.analysis.hotspots import find_hotspots
from voltmart.analysis.regions import find_service_regions
from voltmart.defaults import RUN_TIME
from voltmart.lake import Lake
from voltmart.sources.inputs import read_table, table_path

log = logging.getLogger(__name__)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct vehicles as a cheap check on the silver row count."""
    lake = Lake.fresh(spark, "load-sketches")
    lake.bronze.attach(table_path(data_dir, "ev_raw"))
    return estimates.estimate_vehicles_per_load(estimates.refresh_load_sketches(lake))


def approx_county_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles, models and VIN prefixes per county."""
    return estimates.estimate_county_cardinalities(
        read_table(spark, data_dir, "ev_registrations")
    )


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of electric range by model year and EV type."""
    return estimates.estimate_range_quantiles(
        read_table(spark, data_dir, "ev_registrations")
    )


def registration_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster in-state registrations into twelve hotspots, regardless of county boundaries."""
    return find_hotspots(read_table(spark, data_dir, "ev_registrations"))


def utility_service_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group utilities into regions by shared service area, counting each vehicle once in the region totals."""
    return find_service_regions(read_table(spark, data_dir, "ev_registrations"))


def estimate_missing_range(
    spark: SparkSession, data_dir: str, current_year: int = RUN_TIME.year
) -> DataFrame:
    """Impute unresearched ranges and write the holdout error to a report table."""
    lake = Lake.fresh(spark, "range-estimates")
    predictions = missing_range.estimate_ranges(
        read_table(spark, data_dir, "ev_registrations"), current_year
    )
    predictions = lake.table("models/range_estimates").replace(predictions)
    report = lake.table("models/range_error")
    log.info(
        "range estimates: %s; see %s",
        report.replace(missing_range.compute_holdout_error(predictions)).first(),
        report.path,
    )
    return predictions.drop("electric_range")


def range_estimate_error(
    spark: SparkSession, data_dir: str, current_year: int = RUN_TIME.year
) -> DataFrame:
    """Evaluate the range estimates against the researched ranges in the holdout set."""
    silver = read_table(spark, data_dir, "ev_registrations")
    return missing_range.compute_holdout_error(
        missing_range.estimate_ranges(silver, current_year)
    )
