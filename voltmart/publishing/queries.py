"""Predefined publishing jobs. Each publishes to a new folder and computes its result from the published data only."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.defaults import FEATURED_COUNTY
from voltmart.gold.aggregates import (
    AGGREGATES,
    BY_COUNTY,
    BY_COUNTY_TYPE,
    Aggregate,
    write_aggregates,
)
from voltmart.lake import Lake
from voltmart.publishing import open_tables, sharing
from voltmart.sources.inputs import read_table
from voltmart.sources.scratch import new_scratch_path


def _publish(
    spark: SparkSession, data_dir: str, *aggregates: Aggregate
) -> dict[str, str]:
    silver = read_table(spark, data_dir, "ev_registrations")
    tables = {aggregate.name: aggregate.build(silver) for aggregate in aggregates}
    return open_tables.publish(spark, tables, new_scratch_path(spark, "published"))


def publish_open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three aggregates and return the row count and registration total of each."""
    locations = _publish(spark, data_dir, *AGGREGATES)
    return open_tables.published_totals(
        {
            name: open_tables.read_published(spark, path)
            for name, path in locations.items()
        }
    )


def published_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the county aggregate, register it as an external consumer would, and return the top ten counties."""
    location = _publish(spark, data_dir, BY_COUNTY)[BY_COUNTY.name]
    return open_tables.top_ranked_counties(
        open_tables.register_published(spark, location, "adoption_by_county")
    )


def published_type_share(
    spark: SparkSession, data_dir: str, county: str = FEATURED_COUNTY
) -> DataFrame:
    """Publish the EV type aggregate and read back the breakdown for ``county``."""
    location = _publish(spark, data_dir, BY_COUNTY_TYPE)[BY_COUNTY_TYPE.name]
    return open_tables.type_split(open_tables.read_published(spark, location), county)


def share_aggregate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three aggregates, share them as views, and return the counts visible to partners."""
    lake = Lake.fresh(spark, "share")
    write_aggregates(lake, read_table(spark, data_dir, "ev_registrations"))
    sharing.share_aggregates(lake)
    return sharing.shared_counts(spark)
