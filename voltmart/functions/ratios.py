"""Percentages and means that return null instead of failing on division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part * 100.0, whole)


def share_within(count_column: str, *partition_columns: str) -> Column:
    """Return a count as a percentage of its partition total, or of the grand total if unpartitioned.

    This uses a window function, so apply it only to aggregated rows.
    """
    return percent(
        F.col(count_column),
        F.sum(count_column).over(Window.partitionBy(*partition_columns)),
    )


def weighted_mean(values: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    return F.try_divide(
        F.sum(values.cast("double") * weight), F.sum(F.when(values.isNotNull(), weight))
    )


def _decimal_percent(part: Column, whole: Column) -> Column:
    """Compute a percentage from two counts using decimal arithmetic, so rounding ties are exact."""
    return F.try_divide(part.cast("decimal(19,0)") * 100, whole.cast("decimal(19,0)"))


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change between two counts, rounded half away from zero to one decimal place."""
    return F.round(_decimal_percent(current - previous, previous), 1).cast("double")


def display_percent(part: Column, whole: Column) -> Column:
    """Compute a dashboard percentage from two counts, rounded half-even to one decimal place."""
    return F.bround(_decimal_percent(part, whole), 1).cast("double")


def round_for_display(value: Column) -> Column:
    """Round half-even to one decimal place, after removing floating-point noise caused by summation order."""
    return F.bround(F.round(value, 9), 1)
