"""One-way and two-way cross-tabulations of measures, computed in a single pass over the register."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null
from voltmart.semantic.answers import measure_cells, sum_partial_aggregates
from voltmart.semantic.model import MODEL, SemanticModel
from voltmart.semantic.registers import Register

GROUPINGS = (
    "county",
    "city",
    "postal_code",
    "legislative_district",
    "census_tract",
    "make",
    "model",
    "model_year",
    "ev_type",
    "cafv_eligibility",
    "electric_utility",
)
CELL_KEY_COLUMNS = ("first_group", "first_value", "second_group", "second_value")


def cross_tabs(
    register: Register,
    groupings: Sequence[str] = GROUPINGS,
    measures: Sequence[str] = ("registrations", "avg_range"),
    model: SemanticModel = MODEL,
) -> DataFrame:
    """One in-state row per value of each grouping, and per two values of two groupings that occur together.

    Eleven groupings make 66 cuts, and copying every cell that often would be the whole cost. The cells
    are therefore first reduced to a few coarser tables, each one dimension's groupings with at most one
    of another's, and every cut is then taken from its table.
    """
    attributes = [model.attribute(term) for term in groupings]
    resolved_measures = [model.measure(term) for term in measures]
    group_columns = [attribute.name for attribute in attributes]
    same_dimension_columns = {
        a.name: {b.name for b in attributes if b.dimension is a.dimension}
        for a in attributes
    }
    sets_by_rollup: dict[frozenset, list[tuple]] = {}
    for first, second in [
        *((name, None) for name in group_columns),
        *combinations(group_columns, 2),
    ]:
        sets_by_rollup.setdefault(
            frozenset({*same_dimension_columns[first], second or first}), []
        ).append((first, second))

    cells = measure_cells(
        register, model, [*group_columns, model.home_attribute], resolved_measures
    ).where(model.is_at_home())
    cells = cells.withColumns(
        {
            name: blank_as_null(cells.schema[name]).cast("string")
            for name in group_columns
        }
    )

    def build_rollup_key(rollup_id: int, grain: frozenset) -> Column:
        values = (
            F.when(F.lit(name in grain), F.col(name)).alias(name)
            for name in group_columns
        )
        return F.struct(F.lit(rollup_id).alias("table"), *values)

    def build_cell_key(first: str, second: str | None) -> Column:
        fields = (
            F.lit(first),
            F.col(first),
            F.lit(second),
            F.col(second) if second else F.lit(None),
        )
        return F.struct(
            *(
                field.cast("string").alias(name)
                for field, name in zip(fields, CELL_KEY_COLUMNS, strict=True)
            )
        )

    exploded = cells.withColumn(
        "row",
        F.explode(
            F.array(*map(build_rollup_key, range(len(sets_by_rollup)), sets_by_rollup))
        ),
    )
    rollups = sum_partial_aggregates(
        exploded,
        [F.col("row")[name].alias(name) for name in ("table", *group_columns)],
        resolved_measures,
    )
    cell_keys = (
        F.when(
            F.col("table") == rollup_id,
            F.array(*(build_cell_key(*grouping_set) for grouping_set in grouping_sets)),
        )
        for rollup_id, grouping_sets in enumerate(sets_by_rollup.values())
    )
    totals = sum_partial_aggregates(
        rollups.select("*", F.inline(F.coalesce(*cell_keys))),
        CELL_KEY_COLUMNS,
        resolved_measures,
    )
    return totals.select(
        *CELL_KEY_COLUMNS,
        *(measure.value().alias(measure.name) for measure in resolved_measures)
    )
