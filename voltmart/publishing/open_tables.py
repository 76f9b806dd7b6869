"""Publish the aggregates as open-format tables.

Each table version is a separate Parquet folder that any engine can read without this library. Its
location is exposed only after the write completes and is immutable, so readers see a consistent snapshot
regardless of later writes. For a stable name, see :mod:`voltmart.publishing.releases`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.ratios import total
from voltmart.operators.concurrency import for_each_together
from voltmart.operators.joins import null_safe_join, union_all
from voltmart.sources.filesystem import escape_glob
from voltmart.sources.tables import Table

TOP_COUNTIES = 10


def publish(
    spark: SparkSession, aggregates: Mapping[str, DataFrame], folder: str
) -> dict[str, str]:
    """Publish a new version of each aggregate under ``folder`` and return the new locations by name."""
    for_each_together(
        spark,
        lambda name: Table(spark, f"{folder}/{name}").replace(aggregates[name]),
        aggregates,
    )
    return {name: current_location(spark, folder, name) for name in aggregates}


def current_location(spark: SparkSession, folder: str, table_name: str) -> str:
    """Return the location of the latest committed version of a published table."""
    table = Table(spark, f"{folder}/{table_name}")
    if not table.exists():
        raise FileNotFoundError(f"nothing has been published at {table.path}")
    return table.location(*table.edition().parts)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(escape_glob(location))


def register_published(spark: SparkSession, location: str, view_name: str) -> DataFrame:
    """Register a published version as the temporary view ``view_name`` without modifying its files."""
    read_published(spark, location).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def published_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and registration total of each published table. The totals must all match."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total("registration_count").alias("registration_total"),
        )
        for name, df in tables.items()
    )


def top_ranked_counties(by_county: DataFrame) -> DataFrame:
    ranked = by_county.orderBy("county_rank", F.asc_nulls_last("county"))
    return ranked.select("county", "registration_count", "county_rank").limit(
        TOP_COUNTIES
    )


def type_split(by_county_type: DataFrame, county: str) -> DataFrame:
    return by_county_type.where(F.col("county") == county).orderBy(
        F.desc("pct_of_county"), "ev_type"
    )


def republish_counties(by_county: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Republish the county table and compare each county's count and rank with the previous version."""
    spark = by_county.sparkSession

    def read_county_stats(location: str, prefix: str) -> DataFrame:
        count = F.col("registration_count").alias(f"{prefix}_count")
        rank = F.col("county_rank").alias(f"{prefix}_rank")
        return read_published(spark, location).select("county", count, rank)

    old_df = read_county_stats(current_location(spark, folder, table_name), "old")
    new_df = read_county_stats(
        publish(spark, {table_name: by_county}, folder)[table_name], "new"
    )
    rank_gain = (F.col("old_rank") - F.col("new_rank")).alias("rank_gain")
    return null_safe_join(new_df, old_df, ["county"], "left").select(
        *old_df.columns, "new_count", "new_rank", rank_gain
    )
