"""The three dimensions of the star schema."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null, hash_key, key_split
from voltmart.functions.rules import is_in_state, is_researched
from voltmart.lake import Lake
from voltmart.sources.keyed_tables import KeyedTable
from voltmart.sources.scratch import write_with_metric

log = logging.getLogger(__name__)


def _max_by_group(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    if not value_cols:
        return df.select(*group_cols).distinct()
    return df.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with one row per natural key (``columns``), holding the maximum of each attribute.

    ``attributes`` maps each name to a function returning its expression over a silver row.
    ``measured_from`` lists the silver columns those expressions need in addition to ``columns``.
    """

    subject: str
    columns: tuple[str, ...]
    attributes: dict[str, Callable[[], Column]]
    measured_from: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"dim_{self.subject}"

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def join_columns(self) -> list[str]:
        """Join keys for the fact table. The hash key alone is ambiguous if a value contains its separator."""
        return [self.key, f"{self.key}_split"] if len(self.columns) > 1 else [self.key]

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return (*self.columns, *self.measured_from)

    def join_values(self) -> dict[str, Column]:
        return dict(
            zip(
                self.join_columns,
                (hash_key(self.columns), key_split(self.columns)),
                strict=False,
            )
        )

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Build the dimension from silver rows, or any rows with the same distinct ``silver_columns`` combinations."""
        normalised_keys = {
            name: blank_as_null(silver_df.schema[name]) for name in self.columns
        }
        df = silver_df.withColumns(
            normalised_keys
            | {name: expr_fn() for name, expr_fn in self.attributes.items()}
        )
        # max() on a string forces a sort-based aggregate, so pre-aggregate with the strings as grouping keys.
        if str_cols := [
            name
            for name, dtype in df.dtypes
            if name in self.attributes and dtype == "string"
        ]:
            df = _max_by_group(
                df,
                [*self.columns, *str_cols],
                [col for col in self.attributes if col not in str_cols],
            )
        df = _max_by_group(df, self.columns, list(self.attributes)).withColumns(
            self.join_values()
        )
        key_col, *split_cols = self.join_columns
        return df.select(key_col, *self.columns, *self.attributes, *split_cols)

    def table(self, lake: Lake) -> KeyedTable:
        return lake.keyed_table(f"gold/{self.name}", self.columns)


VEHICLE = Dimension(
    "vehicle",
    ("make", "model", "model_year", "ev_type", "cafv_eligibility"),
    {
        "electric_range": lambda: F.col("electric_range"),
        "range_is_researched": is_researched,
    },
    measured_from=("electric_range",),
)
LOCATION = Dimension(
    "location",
    ("county", "city", "state", "postal_code"),
    {
        "legislative_district": lambda: F.col("legislative_district"),
        "census_tract": lambda: F.col("census_tract"),
        "is_wa_registration": is_in_state,
    },
    measured_from=("legislative_district", "census_tract"),
)
UTILITY = Dimension("utility", ("electric_utility",), {})

DIMENSIONS = (VEHICLE, LOCATION, UTILITY)


def report_duplicate_keys(lake: Lake, dimension: Dimension) -> None:
    """Check the stored dimension's surrogate key for uniqueness and write any duplicates to a report table.

    The library's own joins are unaffected, but a tool that joins on the key alone would double-count rows.
    """
    table = dimension.table(lake)
    report = lake.table(f"governance/shared_keys/{dimension.name}")
    version = table.edition()
    if (
        len(dimension.columns) == 1
        or report.mark("checked_edition") == version.rows_edition
    ):
        return
    dupes_df = (
        table.read(version)
        .groupBy(dimension.key)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )
    _, count = write_with_metric(
        dupes_df,
        F.count("*"),
        partial(report.replace, checked_edition=version.rows_edition),
    )
    if count:
        log.warning(
            "%s is not unique; the shared keys are listed in %s",
            dimension.key,
            report.path,
        )


def find_key_collisions(silver_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the hash keys shared by multiple natural keys, with the cause of each collision.

    ``null_or_empty`` variants collapse into one dimension row; ``separator`` variants remain separate rows.
    """
    variants_df = silver_df.groupBy(*dimension.columns).agg(F.count("*").alias("rows"))
    is_ambiguous = F.min("split") != F.max("split")
    return (
        variants_df.withColumns(
            {
                "hash_key": hash_key(dimension.columns),
                "split": key_split(dimension.columns),
            }
        )
        .groupBy(F.lit(dimension.subject).alias("dimension"), "hash_key")
        .agg(
            F.count("*").alias("variant_count"),
            F.sum("rows").alias("row_count"),
            F.when(is_ambiguous, "separator").otherwise("null_or_empty").alias("cause"),
        )
        .where(F.col("variant_count") > 1)
    )
