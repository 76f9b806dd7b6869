"""Render chat requests and answers as text, and generate SQL that can be run to verify each answer.

Expects the columns produced by :mod:`voltmart.semantic.figures`, plus the question's
``only_names``, ``only_years`` and ``rank_limit``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.functions.rules import HOME_STATE, NOT_RESEARCHED
from voltmart.gold.dimensions import LOCATION, VEHICLE, Dimension
from voltmart.operators.ranking import top_per_key
from voltmart.semantic.figures import PARTIAL_MATCH_ATTRIBUTES
from voltmart.semantic.names import UTILITY
from voltmart.semantic.phrases import ATTRIBUTES
from voltmart.semantic.requests import map_term
from voltmart.sources.scratch import materialize

MAX_REPLY_ROWS = 5

_MEASURE_LABELS = {
    "registrations": "Registrations",
    "avg_range": "Average range in miles",
}
_SCOPE_LABELS = {
    "home": f"in {HOME_STATE}",
    "away": f"outside {HOME_STATE}",
    "all": "in all states",
}

_MEASURE_SQL = {
    "registrations": "count(dol_vehicle_id)",
    "avg_range": "avg(group_electric_range)",
}
_SCOPE_SQL = {
    "home": f"state = '{HOME_STATE}'",
    "away": f"state NOT IN ('{HOME_STATE}', '')",
    "all": "true",
}
_RESEARCHED_SQL = f"cafv_eligibility NOT ILIKE '%{NOT_RESEARCHED}%'"
_VALUE_SQL = {
    name: f"group_{name}" if name in LOCATION.attributes else name
    for name in ATTRIBUTES
}


def _concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def reading() -> Column:
    """Describe the parsed question, e.g. "Registrations by ev type per county, in WA, make not TESLA"."""

    def format_label(attribute: Column) -> Column:
        return F.replace(attribute, F.lit("_"), F.lit(" "))

    def format_filter(attribute: Column, names: Column, is_excluded: Column) -> Column:
        return _concat_text(
            format_label(attribute),
            F.when(is_excluded, " not ").otherwise(" "),
            F.array_join(names, " or "),
        )

    years = F.coalesce("years", "only_years")
    group = F.col("group_column")
    subject = _concat_text(
        map_term(F.col("measure_name"), _MEASURE_LABELS), " by ", format_label(group)
    )
    return F.concat_ws(
        ", ",
        F.concat_ws(" per ", subject, format_label(F.col("within_column"))),
        map_term(F.col("scope"), _SCOPE_LABELS),
        format_filter(group, F.col("only_names"), F.lit(False)),
        F.transform(
            "filters",
            lambda spec: format_filter(
                spec["attribute"], spec["names"], spec["is_excluded"]
            ),
        ),
        _concat_text("from model year ", years["first"]),
        _concat_text("up to model year ", years["last"]),
        F.when(F.col("is_ascending"), "lowest first"),
        _concat_text("ranks 1 to ", F.col("rank_limit")),
    )


def summaries(answers: DataFrame) -> DataFrame:
    """Return ``answer_rows`` and a ``summary`` per ``answer_id``, listing the top rows and counting the rest."""
    value = F.col("measure_value")
    details = F.concat_ws(
        ", ",
        _concat_text("rank ", F.col("group_rank"), " of ", F.col("group_count")),
        _concat_text(F.format_number("share_pct", 1), "%"),
        _concat_text("growth ", F.col("growth_pct"), "%"),
    )
    label = F.concat_ws(
        " in ", F.coalesce("group_value", F.lit("unknown")), "within_value"
    )
    formatted_value = F.when(
        value == F.floor(value), F.format_number(value, 0)
    ).otherwise(F.format_number(value, 1))
    line = _concat_text(
        label, ": ", F.coalesce(formatted_value, F.lit("none")), " (", details, ")"
    )
    lines = materialize(answers.withColumn("line", line))

    # Ranks are not comparable across within_value partitions, so two-level groupings sort by descending measure.
    order = [
        F.when(F.isnull("within_value"), F.col("group_rank")).asc_nulls_last(),
        value.desc(),
        "line",
    ]
    top_lines = top_per_key(lines, ["answer_id"], order, MAX_REPLY_ROWS, "place")
    previews = top_lines.groupBy("answer_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"].alias("told")
    )
    counts = lines.groupBy("answer_id").agg(F.count("*").alias("answer_rows"))
    suffix = _concat_text(
        "and ", F.nullif(F.col("answer_rows") - F.size("told"), F.lit(0)), " more"
    )
    return (
        previews.join(counts, "answer_id")
        .withColumn("summary", F.concat_ws("; ", "told", suffix))
        .drop("told")
    )


def statement() -> Column:
    """Build the Spark SQL query on ``ev_registrations`` that reproduces the answer's groups, measure and ranks."""
    group = F.col("group_column")
    is_range = F.col("measure_name") == "avg_range"

    def build_string_cast(attribute: Column) -> Column:
        return _concat_text(
            "nullif(CAST(",
            F.coalesce(map_term(attribute, _VALUE_SQL), F.lit("NULL")),
            " AS STRING), '')",
        )

    def build_predicate(spec: Column) -> Column:
        predicate = _matches_name_sql(
            spec["attribute"], map_term(spec["attribute"], _VALUE_SQL), spec["names"]
        )
        return F.when(
            spec["is_excluded"], _concat_text(predicate, " IS NOT TRUE")
        ).otherwise(predicate)

    source_filter = F.concat_ws(
        " AND ",
        map_term(F.col("scope"), _SCOPE_SQL),
        F.when(is_range, "group_is_researched"),
        F.transform("filters", build_predicate),
        *_year_sql("model_year", F.col("years")),
    )
    name_filter = _matches_name_sql(group, F.lit("group_value"), F.col("only_names"))
    rank_filter = _concat_text("group_rank <= ", F.col("rank_limit"))
    group_filter = _concat_text(
        "(", F.nullif(F.concat_ws(" OR ", name_filter, rank_filter), F.lit("")), ")"
    )
    result_filter = F.concat_ws(
        " AND ",
        group_filter,
        *_year_sql("CAST(group_value AS BIGINT)", F.col("only_years")),
    )
    return F.concat_ws(
        "\n",
        _concat_text(
            "WITH totals AS (\n  SELECT ", build_string_cast(group), " AS group_value,"
        ),
        _concat_text(
            "         ", build_string_cast(F.col("within_column")), " AS within_value,"
        ),
        _concat_text(
            "         ",
            map_term(F.col("measure_name"), _MEASURE_SQL),
            " AS measure_value",
        ),
        _concat_text(
            "  FROM ",
            _source_sql(is_range),
            "\n  WHERE ",
            source_filter,
            "\n  GROUP BY 1, 2),",
        ),
        F.lit("ranked AS (\n  SELECT *, rank() OVER (PARTITION BY within_value"),
        _concat_text(
            "    ORDER BY measure_value ",
            F.when(F.col("is_ascending"), "ASC").otherwise("DESC"),
            " NULLS LAST)",
        ),
        F.lit("    AS group_rank\n  FROM totals)\nSELECT * FROM ranked"),
        _concat_text("WHERE ", F.nullif(result_filter, F.lit(""))),
        F.lit("ORDER BY within_value, group_rank, group_value"),
    )


def _matches_name_sql(attribute: Column, value: Column, names: Column) -> Column:
    quoted = F.transform(
        names,
        lambda name: _concat_text("'", F.regexp_replace(name, r"['\\]", "$0$0"), "'"),
    )
    contains_sql = F.array_join(
        F.transform(
            quoted, lambda name: _concat_text("contains(", value, ", ", name, ")")
        ),
        " OR ",
    )
    in_clause = _concat_text(" IN (", F.array_join(quoted, ", "), ")")
    predicate = (
        F.when(attribute.isin(PARTIAL_MATCH_ATTRIBUTES), contains_sql)
        .when(
            attribute == UTILITY,
            _concat_text(
                "exists(split(", value, ", '[|]'), name -> trim(name)", in_clause, ")"
            ),
        )
        .otherwise(_concat_text(value, in_clause))
    )
    return _concat_text("(", predicate, ")")


def _year_sql(year_expr: str, bounds: Column) -> tuple[Column, Column]:
    return _concat_text(f"{year_expr} >= ", bounds["first"]), _concat_text(
        f"{year_expr} <= ", bounds["last"]
    )


def _source_sql(is_range: Column) -> Column:
    """Build the FROM source, adding dimension-level window aggregates if the request needs them."""

    def build_window_sql(dim: Dimension, **exprs: str) -> str:
        partition_keys = ", ".join(
            f"nullif(CAST({name} AS STRING), '')" for name in dim.columns
        )
        return ", ".join(
            f"max({expr}) OVER (PARTITION BY {partition_keys}) AS group_{name}"
            for name, expr in exprs.items()
        )

    location_exprs = {name: name for name in ATTRIBUTES if name in LOCATION.attributes}
    used_attributes = F.concat(
        "filters.attribute", F.array("group_column", "within_column")
    )
    window_columns = F.concat_ws(
        ", ",
        F.when(
            is_range,
            build_window_sql(
                VEHICLE, electric_range="electric_range", is_researched=_RESEARCHED_SQL
            ),
        ),
        F.when(
            F.arrays_overlap(used_attributes, F.lit(list(location_exprs))),
            build_window_sql(LOCATION, **location_exprs),
        ),
    )
    return F.when(window_columns == "", "ev_registrations").otherwise(
        _concat_text("(SELECT *, ", window_columns, " FROM ev_registrations)")
    )
