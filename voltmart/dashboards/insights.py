"""Insights dashboard. Panels are computed from the three gold aggregates, never from the fact table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.ratios import (
    round_for_display,
    display_percent,
    share_within,
    total,
    weighted_mean,
)
from voltmart.functions.rules import is_bev, is_phev
from voltmart.gold.aggregates import (
    BY_COUNTY,
    BY_COUNTY_TYPE,
    BY_YEAR_MAKE,
    Aggregate,
    count_in_state,
)
from voltmart.lake import Lake
from voltmart.operators.joins import union_all
from voltmart.operators.ranking import top_per_key

MAX_CHART_BARS = 15
COUNT_COLUMN = "registration_count"


def _count_where(condition: Column) -> Column:
    return total(F.when(condition, F.col(COUNT_COLUMN)))


@dataclass(frozen=True)
class InsightsDashboard:
    """Dashboard panels over the gold aggregates, each loaded lazily through ``read``."""

    read: Callable[[Aggregate], DataFrame]

    @classmethod
    def of_lake(cls, lake: Lake) -> "InsightsDashboard":
        """Create a dashboard that reads the stored aggregate tables."""
        return cls(lambda aggregate: aggregate.table(lake).read())

    @classmethod
    def of_silver(cls, silver: DataFrame) -> "InsightsDashboard":
        """Create a dashboard that computes the aggregates from silver on demand."""
        return cls(lambda aggregate: aggregate.build(silver))

    @cached_property
    def by_year_make(self) -> DataFrame:
        return self.read(BY_YEAR_MAKE)

    @cached_property
    def by_county(self) -> DataFrame:
        return self.read(BY_COUNTY)

    @cached_property
    def by_county_type(self) -> DataFrame:
        return self.read(BY_COUNTY_TYPE)

    def year_make_table(self) -> DataFrame:
        return self.by_year_make.orderBy(
            F.asc_nulls_last("model_year"), F.desc(COUNT_COLUMN), "make", "ev_type"
        )

    def county_table(self) -> DataFrame:
        return self.by_county.orderBy("county_rank", F.asc_nulls_last("county"))

    def county_type_table(self) -> DataFrame:
        return self.by_county_type.orderBy(
            F.asc_nulls_last("county"), F.asc_nulls_last("ev_type")
        )

    def register_tables(self) -> None:
        """Register the three sorted tables as ``insights_*`` temp views for this session's SQL clients."""
        self.year_make_table().createOrReplaceTempView("insights_year_make")
        self.county_table().createOrReplaceTempView("insights_county")
        self.county_type_table().createOrReplaceTempView("insights_county_type")

    def headline(self) -> DataFrame:
        """Return one row of KPIs: total registrations, county count, make count and top county."""
        sort_key = F.when(
            F.col(COUNT_COLUMN).isNotNull(),
            F.struct(-F.col(COUNT_COLUMN), F.col("county").isNull(), "county"),
        )
        makes = self.by_year_make.select("make").distinct()
        return union_all([self.by_county.select("county", COUNT_COLUMN), makes]).agg(
            total(COUNT_COLUMN).alias("total_registrations"),
            F.count(COUNT_COLUMN).alias("county_count"),
            F.count("make").alias("make_count"),
            F.when(F.count(COUNT_COLUMN) == 0, "N/A")
            .otherwise(F.min_by("county", sort_key))
            .alias("top_county"),
        )

    def top_makes(self) -> DataFrame:
        make_counts = (
            self._with_known("make")
            .groupBy("make")
            .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
        )
        return make_counts.orderBy(F.desc(COUNT_COLUMN), "make").limit(MAX_CHART_BARS)

    def make_summary(self) -> DataFrame:
        """Return registrations per make and the mean of its group average ranges, not weighted by group size."""
        by_make = self._with_known("make").groupBy("make")
        summary = by_make.agg(
            F.sum(COUNT_COLUMN).alias("registrations"),
            F.avg("avg_range_miles").alias("avg_range"),
        )
        return summary.orderBy(F.desc("registrations"), "make")

    def county_detail(self) -> DataFrame:
        """Return each county's sort position, total and top EV types for the county selector."""
        type_counts = self.by_county_type.where(F.col("county").isNotNull())
        type_counts = type_counts.withColumn(
            "county_total", F.sum(COUNT_COLUMN).over(Window.partitionBy("county"))
        )
        top_types = top_per_key(
            type_counts,
            ["county"],
            [F.desc(COUNT_COLUMN), F.asc_nulls_last("ev_type")],
            MAX_CHART_BARS,
            "bar",
        )
        county_order = (
            F.dense_rank()
            .over(Window.orderBy("county"))
            .cast("long")
            .alias("county_order")
        )
        return top_types.select(
            "county", "ev_type", county_order, "county_total", COUNT_COLUMN
        )

    def ev_type_by_year(self) -> DataFrame:
        """Return registrations by model year and EV type for the stacked chart, zero-filling missing pairs."""
        by_year_type = self._with_known("model_year", "ev_type").groupBy(
            "model_year", "ev_type"
        )
        counts = by_year_type.agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)).withColumns(
            {
                "types": F.collect_set("ev_type").over(Window.partitionBy()),
                "is_first": F.row_number().over(
                    Window.partitionBy("model_year").orderBy("ev_type")
                )
                == 1,
            }
        )
        # Explode each year's first row across all EV types to fill gaps; other rows keep their own type.
        exploded_type = F.explode(
            F.when(F.col("is_first"), F.col("types")).otherwise(F.array("ev_type"))
        )
        grid = counts.withColumn("shown", exploded_type).groupBy(
            "model_year", F.col("shown").alias("ev_type")
        )
        count = _count_where(F.col("ev_type") == F.col("shown"))
        return grid.agg(count.alias(COUNT_COLUMN)).orderBy("model_year", "ev_type")

    def bev_share(self) -> DataFrame:
        """Return the stacked chart's BEV and PHEV totals, and the BEV share of their sum."""
        bev_total = _count_where(is_bev())
        phev_total = _count_where(is_phev())
        return self._with_known("model_year", "ev_type").agg(
            bev_total.alias("bev_total"),
            phev_total.alias("phev_total"),
            display_percent(bev_total, bev_total + phev_total).alias("bev_pct"),
        )

    def range_coverage(self) -> DataFrame:
        """Count the registrations included in the range chart and those excluded as not researched."""
        miles = F.col("avg_range_miles")
        included = _count_where(miles > 0)
        excluded = _count_where(miles.isNull() | (miles == 0))
        return self.by_year_make.agg(
            included.alias("included_rows"),
            excluded.alias("excluded_rows"),
            F.coalesce(
                display_percent(excluded, included + excluded), F.lit(0.0)
            ).alias("exclusion_pct"),
        )

    def weighted_range_by_year(self) -> DataFrame:
        """Return the range chart's yearly averages, weighting each group by all its vehicles, researched or not."""
        miles = F.col("avg_range_miles")
        by_year = self._with_known("model_year").where(miles > 0).groupBy("model_year")
        avg_range = round_for_display(weighted_mean(miles, F.col(COUNT_COLUMN)))
        return by_year.agg(
            F.sum(COUNT_COLUMN).alias("total_count"), avg_range.alias("avg_range")
        ).orderBy("model_year")

    def exact_range_by_year(self) -> DataFrame:
        """Return the exact mean range of researched vehicles per year, weighting groups by ``researched_count``."""
        researched_count = F.col("researched_count")
        by_year = self.by_year_make.where(researched_count > 0).groupBy("model_year")
        avg_range = weighted_mean(F.col("avg_range_miles"), researched_count)
        return by_year.agg(
            F.sum(researched_count).alias("researched_count"),
            avg_range.alias("avg_range"),
        )

    def _with_known(self, *columns: str) -> DataFrame:
        return self.by_year_make.dropna(subset=list(columns))


def top_makes_by_county(silver: DataFrame) -> DataFrame:
    """Return each county's top makes and their market share. Reads silver because no aggregate has this grain."""
    make_counts = count_in_state(
        silver.dropna(subset=["county", "make"]), "county", "make"
    )
    shares = make_counts.withColumn("share_pct", share_within(COUNT_COLUMN, "county"))
    ranked_makes = top_per_key(
        shares,
        ["county"],
        [F.desc(COUNT_COLUMN), F.asc("make")],
        MAX_CHART_BARS,
        "make_rank",
    )
    return ranked_makes.select("county", "make", "make_rank", COUNT_COLUMN, "share_pct")
