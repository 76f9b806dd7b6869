"""Business rule predicates on silver columns. Each returns null when a required input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_STATE = "WA"
NOT_RESEARCHED = "not been researched"
EARLIEST_MODEL_YEAR = 1990
MAX_MODEL_YEARS_AHEAD = 2


def is_in_state() -> Column:
    return F.col("state") == HOME_STATE


def is_researched() -> Column:
    """Return whether the range has been researched, according to ``cafv_eligibility``. Unresearched ranges are 0."""
    return ~F.lower("cafv_eligibility").contains(NOT_RESEARCHED)


def is_bev() -> Column:
    return F.col("ev_type").contains("BEV")


def is_phev() -> Column:
    return F.col("ev_type").contains("PHEV")


def has_invalid_range() -> Column:
    return (F.col("electric_range") <= 0) & is_researched()


def is_implausible_year(year: Column, current_year: int) -> Column:
    return (year < EARLIEST_MODEL_YEAR) | (year > current_year + MAX_MODEL_YEARS_AHEAD)
