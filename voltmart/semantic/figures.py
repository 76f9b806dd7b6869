"""Compute metrics for a batch of chat requests in a single pass over the register's cells.

A request has a ``measure_name``, a ``group_column``, an optional secondary grouping ``within_column``,
``filters``, a ``years`` range, a state ``scope``, and an ``is_ascending`` flag for the ranking order.
A filter requires its ``attribute`` to match one of ``names``, or none of them if ``is_excluded`` is set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null
from voltmart.functions.ratios import growth_percent, share_within
from voltmart.operators.joins import lookup_join
from voltmart.semantic.model import MODEL
from voltmart.semantic.names import UTILITY, split_utilities
from voltmart.semantic.phrases import ANALYSES, ATTRIBUTES
from voltmart.semantic.registers import Register
from voltmart.semantic.wording import word_list
from voltmart.sources.scratch import materialize, materialize_with_metric

REQUEST_COLUMNS = (
    "measure_name",
    "group_column",
    "within_column",
    "filters",
    "years",
    "scope",
    "is_ascending",
)
PARTIAL_MATCH_ATTRIBUTES = [
    name for name in ATTRIBUTES if MODEL.attribute(name).matches_part
]

_MEASURES = [
    MODEL.measure(name)
    for name in dict.fromkeys(measure for measure, _ in ANALYSES.values())
]


def count_cells(register: Register) -> DataFrame:
    """Scan the register once and materialize its counts, grouped by all queryable attributes."""
    attribute_names = [
        *ATTRIBUTES,
        *(name for measure in _MEASURES for name in measure.attributes),
    ]
    cells = register.cells([MODEL.attribute(name) for name in attribute_names])
    grouped = cells.groupBy(
        *(blank_as_null(cells.schema[name]).alias(name) for name in attribute_names)
    )
    return materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in ("row_count", "id_count")))
    )


def matches_name(attribute: Column, value: Column, names: Column) -> Column:
    """Return whether the attribute's ``value`` matches any of ``names``; false for null."""
    is_match = (
        F.when(
            attribute.isin(PARTIAL_MATCH_ATTRIBUTES),
            F.exists(names, lambda name: value.contains(name)),
        )
        .when(attribute == UTILITY, F.arrays_overlap(split_utilities(value), names))
        .otherwise(F.array_contains(names, value))
    )
    return F.coalesce(is_match, F.lit(False))


def is_within(year: Column, year_range: Column) -> Column:
    """Return whether ``year`` is in the inclusive ``year_range``. A null range or bound is treated as unbounded."""
    first = year_range["first"]
    last = year_range["last"]
    return (first.isNull() | (year.try_cast("long") >= first)) & (
        last.isNull() | (year.try_cast("long") <= last)
    )


def compute_figures(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each group's measure per distinct ``request_id``, with its rank, share and growth in its ``within_value``."""
    partial_aggs = {
        name: expr for measure in _MEASURES for name, expr in measure.parts().items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in partial_aggs]
    # Safe to collect: a shape is an attribute subset plus an anchor attribute, so their number is independent of data size.
    requests, shapes = materialize_with_metric(
        _with_join_keys(requests), F.collect_set("shape")
    )
    aggregates = (
        _expand_cells_by_shape(cells.withColumns(partial_aggs), shapes or [0])
        .groupBy("shape", "values", "is_at_home")
        .agg(*sum_exprs)
    )
    aggregates = aggregates.withColumn(
        "anchor", F.get("values", F.shiftright("shape", len(ATTRIBUTES)) - 1)
    )

    def matches_filter(spec: Column) -> Column:
        return (
            matches_name(
                spec["attribute"], _attribute_value(spec["attribute"]), spec["names"]
            )
            != spec["is_excluded"]
        )

    in_scope = (F.col("scope") == "all") | (
        F.col("is_at_home") == (F.col("scope") == "home")
    )
    matches = lookup_join(aggregates, requests, ["shape", "anchor"], "inner").where(
        in_scope
        & F.forall("filters", matches_filter)
        & is_within(_attribute_value(F.lit("model_year")), F.col("years"))
    )
    group_values = (
        _attribute_value(F.col(f"{prefix}_column")).alias(f"{prefix}_value")
        for prefix in ("group", "within")
    )
    totals = matches.groupBy(
        "request_id", "measure_name", "group_column", "is_ascending", *group_values
    ).agg(*sum_exprs)
    measure_conditions = {
        measure: F.col("measure_name") == measure.name for measure in _MEASURES
    }
    has_rows = F.coalesce(
        *(
            F.when(condition, measure.has_rows())
            for measure, condition in measure_conditions.items()
        )
    )
    value = F.coalesce(
        *(
            F.when(condition, measure.value())
            for measure, condition in measure_conditions.items()
        )
    )
    return _with_comparison_metrics(
        totals.where(has_rows).withColumn("measure_value", value.cast("double"))
    )


def _attribute_position(attribute: Column) -> Column:
    """Return the 1-based position of ``attribute`` in ``ATTRIBUTES``."""
    return F.array_position(word_list(ATTRIBUTES), attribute).cast("int")


def _attribute_value(attribute: Column) -> Column:
    return F.get("values", _attribute_position(attribute) - 1)


def _with_join_keys(requests: DataFrame) -> DataFrame:
    """Add the ``shape`` and ``anchor`` join keys to each request.

    ``shape`` is a bitmask of the attributes the request uses, with the anchor attribute's position in the high bits.
    The anchor is an exact-match filter used as an equi-join key, so the request joins only to cells with its values.
    """
    year_attribute = F.when(F.col("years").isNotNull(), "model_year")
    used_attributes = F.array_compact(
        F.array_union(
            "filters.attribute",
            F.array("group_column", "within_column", year_attribute),
        )
    )
    bitmask = F.aggregate(
        used_attributes,
        F.lit(0),
        lambda mask, name: mask + F.pow(2, _attribute_position(name) - 1).cast("int"),
    )
    exact_filters = F.filter(
        "filters",
        lambda spec: ~spec["is_excluded"]
        & ~spec["attribute"].isin(*PARTIAL_MATCH_ATTRIBUTES, UTILITY),
    )
    anchor_filter = F.get(exact_filters, 0)
    shape = bitmask + F.shiftleft(
        F.coalesce(_attribute_position(anchor_filter["attribute"]), F.lit(0)),
        len(ATTRIBUTES),
    )
    return requests.select(
        "*",
        shape.alias("shape"),
        F.explode_outer(anchor_filter["names"]).alias("anchor"),
    )


def _expand_cells_by_shape(cells: DataFrame, shapes: list[int]) -> DataFrame:
    """Explode each cell into one row per shape, populating ``values`` only for that shape's attributes."""
    exploded = cells.withColumn("shape", F.explode(F.lit(shapes)))
    values = (
        F.when(F.getbit("shape", F.lit(bit)) == 1, F.col(name).cast("string"))
        for bit, name in enumerate(ATTRIBUTES)
    )
    return exploded.withColumns(
        {"values": F.array(*values), "is_at_home": MODEL.is_at_home()}
    )


def _with_comparison_metrics(totals: DataFrame) -> DataFrame:
    value = F.col("measure_value")
    is_count = F.col("measure_name") == MODEL.default_measure
    year = F.when(
        F.col("group_column") == "model_year", F.col("group_value").try_cast("long")
    )
    window = Window.partitionBy("request_id", "within_value")
    rank_order = F.when(F.col("is_ascending"), value).otherwise(-value).asc_nulls_last()
    previous_value = F.lag(value).over(window.orderBy(year.asc_nulls_last()))
    return totals.select(
        "request_id",
        "group_value",
        "within_value",
        value,
        F.rank().over(window.orderBy(rank_order)).cast("long").alias("group_rank"),
        F.count("*").over(window).alias("group_count"),
        F.when(
            is_count, share_within("measure_value", "request_id", "within_value")
        ).alias("share_pct"),
        F.when(
            is_count & year.isNotNull(), growth_percent(value, previous_value)
        ).alias("growth_pct"),
    )
