"""The fact table: one row per silver row."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.gold.dimensions import DIMENSIONS, Dimension
from voltmart.lake import Lake
from voltmart.operators.concurrency import for_each_together
from voltmart.sources.keyed_tables import select_with_merge_key

FACT_COLUMNS = (
    "registration_key",
    "dol_vehicle_id",
    "vin_prefix",
    "vehicle_key",
    "location_key",
    "utility_key",
    "model_year",
    "base_msrp",
    "vehicle_location",
    "ingested_at",
)


@cache
def _fact_expressions() -> list[Column]:
    join_keys = {
        name: expr
        for dimension in DIMENSIONS
        for name, expr in dimension.join_values().items()
    }
    exprs = (
        {name: F.col(name) for name in FACT_COLUMNS}
        | join_keys
        | {"registration_key": F.md5("dol_vehicle_id")}
    )
    return [expr.alias(name) for name, expr in exprs.items()]


def build_fact_struct() -> Column:
    """Return a struct expression that maps a silver row to its fact row."""
    return F.struct(*_fact_expressions())


def fact_rows(silver_df: DataFrame) -> DataFrame:
    """Build fact rows from silver. Dimension keys are hashed from each row's own values, so no join is needed."""
    return select_with_merge_key(silver_df, *_fact_expressions())


def write_star(
    lake: Lake, silver_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Overwrite the fact table and ``dimensions`` from ``silver_df``, which may contain duplicate vehicles."""
    outputs = {lake.unkeyed_fact: fact_rows(silver_df)} | {
        dim.table(lake): dim.build(silver_df) for dim in dimensions
    }
    for_each_together(lake.spark, lambda table: table.replace(outputs[table]), outputs)
