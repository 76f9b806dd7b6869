"""Registration data sources for the semantic layer.

All return the same results, except when filtering on an empty string, which dimension tables store as null.

``cells(attributes)`` returns the attributes with ``row_count`` (fact rows in the cell) and ``id_count``
(those with a non-null vehicle id). Cells may have a finer grain than the requested attributes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null
from voltmart.gold.dimensions import DIMENSIONS, Dimension
from voltmart.gold.fact import fact_rows
from voltmart.gold.refresh import SILVER_VERSION
from voltmart.lake import Lake
from voltmart.semantic.model import Attribute


class Register(Protocol):
    def cells(self, attributes: Sequence[Attribute]) -> DataFrame: ...


@dataclass(frozen=True)
class StarRegister:
    """A register backed by the fact table and its dimension tables."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    @classmethod
    def of_lake(cls, lake: Lake) -> "StarRegister":
        """Load the star schema. Fall back to silver if its tables are out of sync, as joins would drop rows."""
        fact_snapshot = lake.fact.edition()
        dim_snapshots = {dim: dim.table(lake).edition() for dim in DIMENSIONS}
        if (
            len(
                {
                    snapshot.marks.get(SILVER_VERSION)
                    for snapshot in (fact_snapshot, *dim_snapshots.values())
                }
            )
            > 1
        ):
            return cls.of_silver(lake.silver.read())
        dim_dfs = {
            dim: dim.table(lake).read(snapshot)
            for dim, snapshot in dim_snapshots.items()
            if snapshot.number
        }
        return cls(lake.fact.read(fact_snapshot), dim_dfs)

    @classmethod
    def of_silver(cls, silver: DataFrame) -> "StarRegister":
        return cls(fact_rows(silver), {dim: dim.build(silver) for dim in DIMENSIONS})

    def cells(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Pre-aggregate the fact table by key, then join only the required dimensions.

        Aggregating first keeps hot keys from skewing the joins. Dimensions grow with the
        data, so Spark decides whether to broadcast each one based on its size.
        """
        fact_columns = {attr.name for attr in attributes if attr.dimension is None}
        required_dims = [
            dim
            for dim in DIMENSIONS
            if any(attr.dimension is dim for attr in attributes)
        ]
        join_keys = [name for dim in required_dims for name in dim.join_columns]
        cells = self.fact.groupBy(*join_keys, *fact_columns).agg(
            F.count("*").alias("row_count"), F.count("dol_vehicle_id").alias("id_count")
        )
        for dim in required_dims:
            cells = cells.join(self.dimensions[dim], dim.join_columns)
        return cells


@dataclass(frozen=True)
class SilverRegister:
    """A register backed by the denormalised silver table. Avoids building a star schema when none is stored."""

    silver: DataFrame

    def cells(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return one cell per silver row, unless an attribute is aggregated over a dimension group.

        Such an attribute, like a vehicle group's maximum range, is computed by a window over pre-aggregated cells.
        Vehicle-level cells would overload that window, so they are read from the star schema instead.
        """
        has_id = F.col("dol_vehicle_id").isNotNull().cast("long")
        dim_by_agg_attr = {
            a.name: a.dimension
            for a in attributes
            if a.dimension and a.name in a.dimension.attributes
        }
        if not dim_by_agg_attr:
            return self.silver.withColumns(
                {"row_count": F.lit(1).cast("long"), "id_count": has_id}
            )
        if any(attr.dimension is None for attr in attributes):
            return StarRegister.of_silver(self.silver).cells(attributes)

        grain = [attr.name for attr in attributes if attr.name not in dim_by_agg_attr]
        grain += [name for dim in dim_by_agg_attr.values() for name in dim.columns]
        cells = self.silver.groupBy(*dict.fromkeys(grain)).agg(
            F.count("*").alias("row_count"),
            F.sum(has_id).alias("id_count"),
            *(
                F.max(dim.attributes[name]()).alias(name)
                for name, dim in dim_by_agg_attr.items()
            ),
        )

        def build_window(dim: Dimension) -> Window:
            return Window.partitionBy(
                *(blank_as_null(self.silver.schema[name]) for name in dim.columns)
            )

        return cells.withColumns(
            {
                name: F.max(name).over(build_window(dim))
                for name, dim in dim_by_agg_attr.items()
            }
        )
