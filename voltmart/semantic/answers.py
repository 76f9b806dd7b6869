"""Aggregate measures by attributes using the semantic model, for one query or a batch of requests in a single pass."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null
from voltmart.operators.joins import lookup_join
from voltmart.semantic.model import MODEL, Measure, SemanticModel
from voltmart.semantic.registers import Register


def optional_filter(filter_column: str, predicate: Column) -> Column:
    """Return a condition that applies ``predicate`` only where ``filter_column`` is not null."""
    return F.col(filter_column).isNull() | predicate


def _partial_aggregates(measures: Sequence[Measure]) -> dict[str, Column]:
    return {
        name: expr for measure in measures for name, expr in measure.parts().items()
    }


def sum_partial_aggregates(
    df: DataFrame, group_by: Sequence[Column | str], measures: Sequence[Measure]
) -> DataFrame:
    """Roll up the partial aggregates from :func:`measure_cells` to the ``group_by`` grain."""
    return df.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in _partial_aggregates(measures))
    )


def measure_cells(
    register: Register,
    model: SemanticModel,
    attribute_names: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Return the register's cells by ``attribute_names``, with the partial aggregates for ``measures``."""
    required_attributes = dict.fromkeys(
        [
            *attribute_names,
            *(name for measure in measures for name in measure.attributes),
        ]
    )
    return register.cells(
        [model.attribute(name) for name in required_attributes]
    ).withColumns(_partial_aggregates(measures))


def semantic_query(
    register: Register,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    filters: Mapping[str, object] | None = None,
    all_states: bool = False,
    model: SemanticModel = MODEL,
) -> DataFrame:
    """Compute ``measures`` per group. Terms may be the model's names or synonyms; empty strings are grouped as null.

    Raises :class:`~voltmart.semantic.model.RefusedError` for a term that is unknown or forbidden.
    """
    resolved_measures = [model.measure(term) for term in measures]
    group_columns = [model.attribute(term).name for term in group_by]
    resolved_filters = {
        model.attribute(term): value for term, value in (filters or {}).items()
    }

    names = [
        *group_columns,
        *(attribute.name for attribute in resolved_filters),
        *([] if all_states else [model.home_attribute]),
    ]
    cells = measure_cells(register, model, names, resolved_measures)
    if not all_states:
        cells = cells.where(model.is_at_home())
    for attribute, value in resolved_filters.items():
        cells = cells.where(attribute.passes(attribute.clean_filter(F.lit(value))))

    totals = sum_partial_aggregates(
        cells,
        [blank_as_null(cells.schema[name]).alias(name) for name in group_columns],
        resolved_measures,
    )
    if group_columns:
        totals = totals.where(
            reduce(operator.or_, (measure.has_rows() for measure in resolved_measures))
        )
    return totals.select(
        *group_columns,
        *(measure.value().alias(measure.name) for measure in resolved_measures)
    )


def _preaggregate_by_groups(
    register: Register,
    model: SemanticModel,
    group_columns: list[str],
    filter_columns: list[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Compute partial aggregates by ``filter_columns`` alone and combined with each of ``group_columns``."""
    grain = list(dict.fromkeys([*filter_columns, *group_columns]))
    cells = measure_cells(register, model, [*grain, model.home_attribute], measures)
    cells = sum_partial_aggregates(
        cells, [*grain, model.is_at_home().alias("is_at_home")], measures
    )

    def build_group_struct(name: str | None) -> Column:
        value = blank_as_null(cells.schema[name]) if name else F.lit(None)
        return F.struct(
            F.lit(name).cast("string").alias("group_column"),
            value.cast("string").alias("group_value"),
        )

    exploded = cells.select(
        "*", F.inline(F.array(*map(build_group_struct, [None, *group_columns])))
    )
    return sum_partial_aggregates(
        exploded,
        ["group_column", "group_value", "is_at_home", *filter_columns],
        measures,
    )


def answer_all(
    register: Register, requests: DataFrame, model: SemanticModel = MODEL
) -> DataFrame:
    """Return ``request_id``, ``group_value`` and ``measure_value`` for accepted requests, scanning the register once.

    Requests have the columns of :func:`voltmart.semantic.requests.resolve_requests`. The register is pre-aggregated
    by the requests' grouping and filter attributes. For an exact-match filter, each cell is keyed by both its
    own value and null (a wildcard), which turns the optional filter into an equi-join.
    """
    # Safe to collect: at most one row per (measure, attribute) pair in the model.
    request_types = requests.select("measure_name", "group_column").distinct().collect()
    measures = list(
        map(
            model.measure,
            sorted(
                {row.measure_name for row in request_types} | {model.default_measure}
            ),
        )
    )
    group_columns = sorted({row.group_column for row in request_types} - {None})

    filter_columns = list(model.request_filters.values())
    predicates = [F.col("all_states") | F.col("is_at_home")]

    aggregates = _preaggregate_by_groups(
        register, model, group_columns, filter_columns, measures
    )
    join_keys = ["group_column"]
    for column, attribute in model.filtered_attributes().items():
        if attribute.matches_part:
            predicates.append(optional_filter(column, attribute.passes(F.col(column))))
        else:
            aggregates = aggregates.withColumn(
                column,
                F.explode(F.array_distinct(F.array(attribute.name, F.lit(None)))),
            )
            join_keys.append(column)
    matches = lookup_join(aggregates, requests, join_keys, "inner").where(
        reduce(operator.and_, predicates)
    )

    def select_by_measure(get_expr: Callable[[Measure], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("measure_name") == measure.name, get_expr(measure))
                for measure in measures
            )
        )

    totals = sum_partial_aggregates(
        matches, ["request_id", "measure_name", "group_value"], measures
    )
    value = select_by_measure(Measure.value).cast("double").alias("measure_value")
    return totals.where(select_by_measure(Measure.has_rows)).select(
        "request_id", "group_value", value
    )
