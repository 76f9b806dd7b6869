"""Utility service regions. An address can have several utilities, so summing per-utility totals double counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.rules import is_in_state
from voltmart.operators.components import connected_components
from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize


def _explode_utility_names(silver: DataFrame) -> DataFrame:
    """Explode each distinct utility string into one row per name, with the string's ``vehicles`` and ``first_name``."""
    utility_names = F.transform(
        F.split("electric_utility", r"\|"), lambda name: F.trim(name)
    )
    return (
        silver.where(is_in_state())
        .groupBy("electric_utility")
        .agg(F.count("*").alias("vehicles"))
        .select(
            "vehicles",
            F.array_remove(F.array_distinct(utility_names), "").alias("names"),
        )
        .select("vehicles", "names", F.array_min("names").alias("first_name"))
        # With a plain explode, Spark would push down a non-empty filter and split the string for every silver row.
        .select(
            "vehicles", "first_name", F.explode_outer("names").alias("utility_name")
        )
        .dropna(subset="utility_name")
    )


def find_service_regions(silver: DataFrame) -> DataFrame:
    """Assign each utility to a region: its connected component of utilities linked by shared addresses.

    Linking each name in a utility string to ``first_name`` gives the same components as linking all pairs.
    """
    edges = materialize(_explode_utility_names(silver))
    regions = connected_components(edges.select("utility_name", "first_name")).toDF(
        "utility_name", "region_name"
    )

    # Attribute each vehicle to its alphabetically first utility so region totals count it exactly once.
    is_first_utility = F.col("utility_name") == F.col("first_name")
    utilities = edges.groupBy("utility_name").agg(
        F.sum("vehicles").alias("registration_count"),
        F.sum(F.when(is_first_utility, F.col("vehicles"))).alias("counted_here"),
    )
    utilities = utilities.join(regions, "utility_name", "left")
    utilities = utilities.withColumn(
        "region_name", F.coalesce("region_name", "utility_name")
    )
    region_totals = utilities.groupBy("region_name").agg(
        F.count("*").alias("region_size"),
        F.sum("counted_here").alias("region_registrations"),
    )
    return lookup_join(utilities, region_totals, ["region_name"]).select(
        "utility_name",
        "region_name",
        "region_size",
        "registration_count",
        "region_registrations",
    )
