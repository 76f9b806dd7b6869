"""Analyst-verified queries for recurring questions about in-state registrations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.ratios import growth_percent, percent, share_within, total
from voltmart.functions.rules import is_bev
from voltmart.semantic.answers import semantic_query
from voltmart.semantic.registers import Register

TOP_COUNTIES = 20
MIN_COUNTY_SIZE_FOR_SHARE = 10


def _with_growth(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add year-over-year growth relative to the previous available year, even if the years are not consecutive."""
    year_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("model_year")
    )
    df = df.withColumn(
        "prev_year_registrations", F.lag("registrations").over(year_window)
    )
    return df.withColumn(
        "yoy_growth_pct",
        growth_percent(F.col("registrations"), F.col("prev_year_registrations")),
    )


def registrations_by_year(register: Register) -> DataFrame:
    return semantic_query(register, ["registrations"], ["model_year"]).orderBy(
        F.asc_nulls_last("model_year")
    )


def yearly_growth(register: Register) -> DataFrame:
    yearly_counts = semantic_query(register, ["registrations"], ["model_year"])
    return _with_growth(yearly_counts).orderBy(F.asc_nulls_last("model_year"))


def yearly_growth_by_county(register: Register) -> DataFrame:
    yearly_counts = semantic_query(
        register, ["registrations"], ["county", "model_year"]
    ).where(F.col("model_year").isNotNull())
    county_window = Window.partitionBy("county").orderBy(F.asc_nulls_last("model_year"))
    return _with_growth(yearly_counts, "county").withColumn(
        "running_total", F.sum("registrations").over(county_window)
    )


def leading_counties(register: Register) -> DataFrame:
    county_counts = semantic_query(register, ["registrations"], ["county"])
    return county_counts.orderBy(
        F.desc("registrations"), F.asc_nulls_last("county")
    ).limit(TOP_COUNTIES)


def type_breakdown(register: Register) -> DataFrame:
    return semantic_query(register, ["registrations"], ["ev_type"]).orderBy(
        F.desc("registrations"), "ev_type"
    )


def make_share_by_county(register: Register, make: str) -> DataFrame:
    """Return a make's market share per county, excluding counties too small for a meaningful share."""
    by_county = semantic_query(register, ["vehicles"], ["county", "make"]).groupBy(
        "county"
    )
    make_count = total(
        F.when(F.col("make") == make.strip(" ").upper(), F.col("vehicles"))
    )
    return (
        by_county.agg(F.sum("vehicles").alias("total"), make_count.alias("of_make"))
        .where(F.col("total") >= MIN_COUNTY_SIZE_FOR_SHARE)
        .withColumn("share_pct", percent(F.col("of_make"), F.col("total")))
        .orderBy(F.desc("of_make"), "county")
    )


def eligibility_breakdown(register: Register) -> DataFrame:
    counts = semantic_query(
        register, ["vehicles"], ["cafv_eligibility"]
    ).withColumnRenamed("vehicles", "cnt")
    return counts.withColumn("pct_of_all", share_within("cnt")).orderBy(
        F.desc("cnt"), "cafv_eligibility"
    )


def average_range_by_year(register: Register) -> DataFrame:
    """Return the average electric range per model year.

    Each vehicle contributes its group's maximum range, so this can exceed the mean of the individual ranges.
    """
    yearly_ranges = semantic_query(
        register, ["researched_vehicles", "avg_range"], ["model_year"]
    )
    return yearly_ranges.withColumnRenamed("researched_vehicles", "vehicle_count")


def utility_breakdown(register: Register) -> DataFrame:
    """Return vehicle, BEV and distinct county counts for each ``electric_utility`` value."""
    counts = semantic_query(
        register, ["vehicles"], ["electric_utility", "county", "ev_type"]
    )
    utilities = counts.groupBy("electric_utility").agg(
        F.sum("vehicles").alias("registration_count"),
        total(F.when(is_bev(), F.col("vehicles"))).alias("bev_count"),
        F.count_distinct("county").alias("county_count"),
    )
    # Utility combinations grow with the data, so use a scalar subquery rather than an unpartitioned window.
    in_state_total = counts.agg(F.sum("vehicles")).scalar()
    return utilities.withColumn(
        "pct_of_all", percent(F.col("registration_count"), in_state_total)
    )
