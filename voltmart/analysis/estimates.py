"""Approximate distinct counts and quantiles. Sketches shuffle kilobytes per group instead of the raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.bronze.records import flatten
from voltmart.functions.fields import field
from voltmart.functions.rules import is_in_state, is_researched
from voltmart.lake import Lake

# 2^14 registers give a standard error of 0.8%, with negligible error below about 1,000 distinct values.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _hll_sketch(column: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def refresh_load_sketches(lake: Lake) -> DataFrame:
    """Append per-load record counts and HLL sketches for unprocessed bronze files, and return the full table.

    Late-arriving rows add another sketch for their load; sketches merge without double counting.
    """
    table = lake.table("governance/load_sketches")
    if pending := lake.new_documents(table):
        documents, commit_metadata = pending
        by_load = flatten(documents, keep_empty=True).groupBy("ingested_at")
        id_sketch = _hll_sketch(field("dol_vehicle_id")).alias("ids")
        table.append(
            by_load.agg(F.count("record_index").alias("record_count"), id_sketch),
            **commit_metadata,
        )
    return table.read()


def estimate_vehicles_per_load(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct vehicle counts using only the stored sketches."""
    loads = sketches.groupBy("ingested_at").agg(
        F.sum("record_count").alias("record_count"), F.hll_union_agg("ids").alias("ids")
    )
    cumulative_window = Window.orderBy("ingested_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return loads.select(
        "ingested_at",
        "record_count",
        F.hll_sketch_estimate("ids").alias("vehicles_in_load"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "vehicles_so_far"
        ),
    )


def estimate_county_cardinalities(silver: DataFrame) -> DataFrame:
    """Count in-state registrations and estimate distinct vehicles, models and VIN prefixes per county."""
    columns_by_alias = {
        "approx_vehicles": "dol_vehicle_id",
        "approx_models": "model",
        "approx_vin_prefixes": "vin_prefix",
    }
    estimates = [
        F.hll_sketch_estimate(_hll_sketch(F.col(column))).alias(alias)
        for alias, column in columns_by_alias.items()
    ]
    return (
        silver.where(is_in_state())
        .groupBy("county")
        .agg(F.count("*").alias("registration_count"), *estimates)
    )


def estimate_range_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate quantiles of researched, positive ranges for in-state vehicles by model year and EV type."""
    ranges = silver.where(
        is_in_state() & is_researched() & (F.col("electric_range") > 0)
    )
    range_stats = ranges.groupBy("model_year", "ev_type").agg(
        F.count("*").alias("vehicle_count"),
        F.percentile_approx(
            "electric_range", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {name: F.get("quantiles", i) for i, name in enumerate(QUANTILES)}
    return range_stats.withColumns(quantile_columns).drop("quantiles")
