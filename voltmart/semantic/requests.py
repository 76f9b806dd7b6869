"""Fill saved analyst requests from session context and validate their terms against the semantic model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.operators.sequences import fill_nulls_in_order
from voltmart.semantic.model import MODEL, SemanticModel

REQUEST_FIELDS = ("measure_term", "group_term", *MODEL.request_filters, "all_states")


def map_term(term: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``term`` in ``mapping`` and return the value as a string, or null if it is missing."""
    keys, values = (
        F.split(F.lit("\n".join(map(str, items))), "\n")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(
        F.map_from_arrays(keys, values), F.when(F.lit(bool(mapping)), term)
    )


def with_session_context(requests: DataFrame) -> DataFrame:
    """Forward-fill null request fields from earlier turns of the same session, regardless of session length."""
    return fill_nulls_in_order(
        requests, ["session_id"], ["turn", "request_id"], REQUEST_FIELDS
    )


def _normalise_term(term: Column | str) -> Column:
    return F.lower(F.trim(term))


def resolve_requests(
    requests: DataFrame, model: SemanticModel = MODEL, keep: Sequence[str] = ()
) -> DataFrame:
    """Resolve request terms to canonical names and add a ``verdict``: ``ok`` or a rejection code."""
    measure = F.coalesce(_normalise_term("measure_term"), F.lit(model.default_measure))
    group_term = _normalise_term("group_term")
    group_column = map_term(group_term, model.request_groups())
    verdict = (
        F.when(measure.isin(list(model.forbidden_measures)), "forbidden_measure")
        .when(~measure.isin(model.request_measures()), "unknown_measure")
        .when(group_term.isin(list(model.forbidden_groups)), "forbidden_group")
        .when(group_term.isNotNull() & group_column.isNull(), "unknown_group")
        .otherwise("ok")
    )
    return requests.select(
        "request_id",
        measure.alias("measure_name"),
        group_column.alias("group_column"),
        *(
            attr.clean_filter(F.col(name)).alias(name)
            for name, attr in model.filtered_attributes().items()
        ),
        F.coalesce("all_states", F.lit(False)).alias("all_states"),
        verdict.alias("verdict"),
        *keep,
    )


def is_accepted() -> Column:
    return F.col("verdict") == "ok"


def refused_requests(requests: DataFrame, model: SemanticModel = MODEL) -> DataFrame:
    """Return rejected requests, each with the invalid term and a user-facing reason."""
    rejected = resolve_requests(
        requests, model, keep=["measure_term", "group_term"]
    ).where(~is_accepted())
    is_measure = F.col("verdict").endswith("measure")
    invalid_term = F.when(is_measure, F.col("measure_term")).otherwise(
        F.col("group_term")
    )
    forbidden_reason = map_term(
        _normalise_term(invalid_term),
        {**model.forbidden_measures, **model.forbidden_groups},
    )
    unknown_term_reason = F.when(is_measure, "the model has no such measure").otherwise(
        "the model has no such column to group by"
    )
    reason = F.when(
        F.col("verdict").startswith("forbidden"), forbidden_reason
    ).otherwise(unknown_term_reason)
    return rejected.select(
        "request_id", "verdict", invalid_term.alias("term"), reason.alias("reason")
    )
