"""The three gold aggregates of in-state registrations. Nulls and empty strings are grouped separately.

Each accepts either silver rows or pre-aggregated rows weighted by a ``row_count`` column. Window
functions run only after aggregation, over one row per county, or per year, make and type.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.ratios import share_within, total, weighted_mean
from voltmart.functions.rules import is_in_state, is_researched
from voltmart.lake import Lake
from voltmart.operators.concurrency import for_each_together
from voltmart.sources.tables import Table

ROW_COUNT = "row_count"


def _weight(rows: DataFrame) -> Column:
    return F.col(ROW_COUNT) if ROW_COUNT in rows.columns else F.lit(1)


def _county_rank() -> Column:
    return F.rank().over(Window.orderBy(F.desc("registration_count"))).cast("long")


def count_in_state(rows: DataFrame, *group_cols: str) -> DataFrame:
    return (
        rows.where(is_in_state())
        .groupBy(*group_cols)
        .agg(F.sum(_weight(rows)).alias("registration_count"))
    )


def registrations_by_year_make(rows: DataFrame) -> DataFrame:
    """Count registrations by model year, make and EV type, with the mean range of researched vehicles."""
    weight = _weight(rows)
    researched_range = F.col("researched_range")
    return (
        rows.where(is_in_state())
        .withColumn(
            "researched_range", F.when(is_researched(), F.col("electric_range"))
        )
        .groupBy("model_year", "make", "ev_type")
        .agg(
            F.sum(weight).alias("registration_count"),
            total(F.when(researched_range.isNotNull(), weight)).alias(
                "researched_count"
            ),
            weighted_mean(researched_range, weight).alias("avg_range_miles"),
        )
        .withColumn("pct_of_year", share_within("registration_count", "model_year"))
    )


def adoption_by_county(rows: DataFrame) -> DataFrame:
    """Rank counties by registration count, with distinct make and model counts and the model year range."""
    # Two distinct counts expand their input threefold, so pre-aggregate first.
    return (
        count_in_state(rows, "county", "make", "model", "model_year")
        .groupBy("county")
        .agg(
            F.sum("registration_count").alias("registration_count"),
            F.count_distinct("make").alias("unique_makes"),
            F.count_distinct("model").alias("unique_models"),
            F.min("model_year").alias("earliest_year"),
            F.max("model_year").alias("latest_year"),
        )
        .withColumn("county_rank", _county_rank())
    )


def ev_type_share_by_county(rows: DataFrame) -> DataFrame:
    """Count registrations by county and EV type, with each type's share of the county total."""
    counts_df = count_in_state(rows, "county", "ev_type")
    return counts_df.withColumn(
        "pct_of_county", share_within("registration_count", "county")
    )


def county_ranking(rows: DataFrame) -> DataFrame:
    """Just the counts and ranks of :func:`adoption_by_county`."""
    return count_in_state(rows, "county").withColumn("county_rank", _county_rank())


@dataclass(frozen=True)
class Aggregate:
    """Definition of a gold aggregate table, which ``build`` computes from ``silver_columns``."""

    name: str
    silver_columns: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]

    def table(self, lake: Lake) -> Table:
        return lake.table(f"gold/{self.name}")


BY_YEAR_MAKE = Aggregate(
    "agg_registrations_by_year_make",
    ("state", "model_year", "make", "ev_type", "cafv_eligibility", "electric_range"),
    registrations_by_year_make,
)
BY_COUNTY = Aggregate(
    "agg_adoption_by_county",
    ("state", "county", "make", "model", "model_year"),
    adoption_by_county,
)
BY_COUNTY_TYPE = Aggregate(
    "agg_ev_type_share_by_county",
    ("state", "county", "ev_type"),
    ev_type_share_by_county,
)
COUNTY_RANKING = Aggregate("agg_county_ranking", ("state", "county"), county_ranking)

AGGREGATES = (BY_YEAR_MAKE, BY_COUNTY, BY_COUNTY_TYPE)


def write_aggregates(lake: Lake, silver_df: DataFrame) -> None:
    """Rebuild the three aggregates from ``silver_df`` and overwrite their tables."""
    for_each_together(
        lake.spark,
        lambda agg: agg.table(lake).replace(agg.build(silver_df)),
        AGGREGATES,
    )
