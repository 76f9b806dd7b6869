"""Predefined gold-layer jobs. Each writes to a new lake and returns the rows it wrote."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.ratios import share_within, total
from voltmart.gold.aggregates import BY_COUNTY, BY_COUNTY_TYPE, BY_YEAR_MAKE, Aggregate
from voltmart.gold.dimensions import (
    LOCATION,
    UTILITY,
    VEHICLE,
    Dimension,
    find_key_collisions,
    report_duplicate_keys,
)
from voltmart.gold.fact import FACT_COLUMNS, fact_rows
from voltmart.gold.refresh import refresh_aggregate, refresh_dimension, refresh_fact
from voltmart.lake import Lake
from voltmart.operators.joins import union_all
from voltmart.silver.registrations import flatten_coordinates
from voltmart.sources.inputs import read_table
from voltmart.sources.keyed_tables import DELETED, UPDATED


def _write_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    lake = Lake.fresh(spark, dimension.name)
    dimension_df = dimension.table(lake).replace(
        dimension.build(read_table(spark, data_dir, "ev_registrations"))
    )
    report_duplicate_keys(lake, dimension)
    return dimension_df.select(dimension.key, *dimension.columns, *dimension.attributes)


def _write_aggregate(
    spark: SparkSession, data_dir: str, aggregate: Aggregate
) -> DataFrame:
    aggregate_df = aggregate.build(read_table(spark, data_dir, "ev_registrations"))
    return aggregate.table(Lake.fresh(spark, aggregate.name)).replace(aggregate_df)


def gold_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle dimension: one row per make, model, year, type and eligibility, with its maximum range."""
    return _write_dimension(spark, data_dir, VEHICLE)


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension: one row per county, city, state and postal code."""
    return _write_dimension(spark, data_dir, LOCATION)


def gold_dim_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the utility dimension: one row per ``electric_utility`` value, even if it lists several utilities."""
    return _write_dimension(spark, data_dir, UTILITY)


def gold_fact_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: one row per silver row, with foreign keys to the three dimensions."""
    silver_df = read_table(spark, data_dir, "ev_registrations", spread=True)
    fact_df = Lake.fresh(spark, "fact").unkeyed_fact.replace(fact_rows(silver_df))
    return flatten_coordinates(fact_df.select(*FACT_COLUMNS))


def agg_registrations_by_year_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-state registrations by model year, make and EV type, with average range and share of the year."""
    return _write_aggregate(spark, data_dir, BY_YEAR_MAKE)


def agg_adoption_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by in-state registrations, with distinct make and model counts."""
    return _write_aggregate(spark, data_dir, BY_COUNTY)


def agg_ev_type_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each county's in-state registrations by EV type."""
    return _write_aggregate(spark, data_dir, BY_COUNTY_TYPE)


def dimension_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle and location hash keys shared by multiple natural keys."""
    silver_df = read_table(spark, data_dir, "ev_registrations")
    return union_all(
        find_key_collisions(silver_df, dimension) for dimension in (VEHICLE, LOCATION)
    )
