"""Answer free-text questions without an external NLP service.

A trained router selects the analysis, entity names are looked up in the register, and years and qualifiers
are extracted by pattern matching. Follow-ups inherit unspecified fields from earlier turns. Each question then
becomes a request to the semantic model; requests are deduplicated and evaluated in a single pass.
A question with constraints that its request cannot express is declined with a reason.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.joins import lookup_join
from voltmart.operators.sequences import fill_nulls_in_order
from voltmart.semantic.figures import (
    REQUEST_COLUMNS,
    count_cells,
    compute_figures,
    matches_name,
    is_within,
)
from voltmart.semantic.mentions import with_mentions
from voltmart.semantic.phrases import ANALYSES, ATTRIBUTES, RANKING_TOPIC
from voltmart.semantic.registers import Register
from voltmart.semantic.replies import reading, statement, summaries
from voltmart.semantic.requests import map_term
from voltmart.semantic.routing import Router
from voltmart.semantic.wording import (
    NOT_UNDERSTOOD,
    count_wordings,
    decline_struct,
    parse_wordings,
    default_group,
    normalise_text,
)
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.schemas import SCHEMAS
from voltmart.sources.scratch import materialize

# Questions suggested to new users. They are always in the training set, so every analysis is reachable.
SUGGESTED_QUESTIONS = {
    "growth": "What is the trend of growth in registrations from year to year?",
    "top_counties": "Which counties rank top, with the most registrations?",
    "type_split": "What is the breakdown by type, BEV vs PHEV?",
    "make_share": "What market share does each make or brand hold?",
    "eligibility": "What percentage of vehicles is eligible for the CAFV incentive?",
    "range": "What is the average electric range in miles of researched vehicles?",
}

# Topic columns reset on a new topic; filter columns reset only on a question that is not a follow-up.
TOPIC_COLUMNS = ("topic", "grouping", "top", "is_ascending", "shows_others")
FILTER_COLUMNS = ("scope", "years", *ATTRIBUTES)
# Post-aggregation filters that select which of a request's groups are returned for a question.
RESULT_FILTER_COLUMNS = ("only_names", "only_years", "rank_limit")
RESULT_COLUMNS = (
    "group_value",
    "within_value",
    "measure_value",
    "group_rank",
    "group_count",
    "share_pct",
    "growth_pct",
)


class _Answers(NamedTuple):
    """One row per question (``asked``) and the result rows for each distinct ``answer_id`` (``shown``)."""

    asked: DataFrame
    shown: DataFrame


def train_router(spark: SparkSession, labelled: DataFrame | None = None) -> Router:
    """Train a router on the suggested questions and any ``labelled`` questions that have a topic."""
    examples = create_literal_df(
        spark, list(SUGGESTED_QUESTIONS.items()), "topic string, question string"
    )
    return Router.train(
        examples
        if labelled is None
        else examples.unionByName(labelled.select(examples.columns))
    )


def build_conversation(
    spark: SparkSession, turns: Sequence[str], asked_at: datetime
) -> DataFrame:
    """Build the input DataFrame for :func:`answer_questions` from one user's ordered questions."""
    rows = [
        (question_id, 1, asked_at, question, None)
        for question_id, question in enumerate(turns, 1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["analyst_questions"])


def answer_questions(
    questions: DataFrame, router: Router, register: Register
) -> DataFrame:
    """Return one row per question and result group, or one row with null metrics for an unanswered question.

    ``status`` is ``answered``, ``no_data``, or (with a ``reason``) ``refused``, ``off_topic`` or ``not_understood``.
    ``reading`` describes how the question was interpreted, and ``ignored_words`` lists the unused words. Ranks and
    shares are computed over the ``group_count`` groups with the same ``within_value``. All groups are returned
    unless the question names specific ones or asks for the top N, in which case N is the ``rank_limit``.
    """
    requests, results = _compute_answers(questions, router, register)
    return lookup_join(requests, results, ["answer_id"]).select(
        "question_id",
        "conversation_id",
        _status("group_rank"),
        "declined.reason",
        "is_follow_up",
        "topic",
        F.when(F.isnull("declined"), reading()).alias("reading"),
        "ignored_words",
        "measure_name",
        "group_column",
        "within_column",
        "rank_limit",
        *RESULT_COLUMNS,
    )


def reply_to_questions(
    questions: DataFrame, router: Router, register: Register
) -> DataFrame:
    """Return one row per question with its ``status``, a text ``reply`` and, unless declined, the equivalent ``query``.

    The reply lists the first few of the ``answer_rows`` result rows and says how many remain. The
    query is Spark SQL against the ``ev_registrations`` table and returns the full result.
    """
    requests, results = _compute_answers(questions, router, register)
    reply = F.concat(
        reading(),
        F.lit(". "),
        F.coalesce("summary", F.lit("No registration matches")),
        F.lit("."),
    )
    ignored_note = F.when(
        F.col("ignored_words") != "",
        F.format_string('Not taken into account: "%s".', "ignored_words"),
    )
    decline_message = F.format_string(
        "There is no answer to that: %s.", "declined.reason"
    )
    return lookup_join(requests, summaries(results), ["answer_id"]).select(
        "question_id",
        "conversation_id",
        _status("summary"),
        F.when(F.isnull("declined"), F.concat_ws(" ", reply, ignored_note))
        .otherwise(decline_message)
        .alias("reply"),
        F.coalesce("answer_rows", F.lit(0)).alias("answer_rows"),
        F.when(F.isnull("declined"), statement()).alias("query"),
    )


def _status(result_column: str) -> Column:
    return F.coalesce(
        "declined.status",
        F.when(F.isnull(result_column), "no_data").otherwise("answered"),
    ).alias("status")


def _compute_answers(
    questions: DataFrame, router: Router, register: Register
) -> _Answers:
    cells = count_cells(register)
    hash_inputs = {
        "request_id": REQUEST_COLUMNS,
        "answer_id": (*REQUEST_COLUMNS, *RESULT_FILTER_COLUMNS),
    }
    requests = _as_requests(
        _with_conversation_context(_parse_questions(questions, router, cells))
    )
    requests = materialize(
        requests.withColumns(
            {
                name: F.md5(F.to_json(F.struct(*columns)))
                for name, columns in hash_inputs.items()
            }
        )
    )
    accepted = requests.where(F.isnull("declined"))

    metrics = compute_figures(
        accepted.select("request_id", *REQUEST_COLUMNS).distinct(), cells
    )
    result_filters = accepted.select(
        "answer_id", "request_id", "group_column", *RESULT_FILTER_COLUMNS
    ).distinct()
    value = F.col("group_value")
    is_name_match = matches_name(F.col("group_column"), value, F.col("only_names"))
    include_all = F.isnull("only_names") & F.isnull("rank_limit")
    results = lookup_join(metrics, result_filters, ["request_id"], "inner").where(
        (include_all | is_name_match | (F.col("group_rank") <= F.col("rank_limit")))
        & is_within(value, F.col("only_years"))
    )
    return _Answers(requests, results.select("answer_id", *RESULT_COLUMNS))


def _parse_questions(
    questions: DataFrame, router: Router, cells: DataFrame
) -> DataFrame:
    """Parse each question independently, without conversation context."""
    wordings = materialize(count_wordings(questions).drop("count"))
    parsed = parse_wordings(
        materialize(
            with_mentions(wordings, cells).join(router.route(wordings), "wording")
        )
    )
    turns = questions.select(
        "question_id",
        "conversation_id",
        "asked_at",
        normalise_text("question").alias("wording"),
    )
    return lookup_join(turns, parsed, ["wording"]).drop("wording")


def _with_conversation_context(parsed: DataFrame) -> DataFrame:
    """Forward-fill unspecified fields into follow-ups. Standalone questions reset the context; declined ones are skipped."""
    is_accepted = F.isnull("declined")
    context_columns = (*TOPIC_COLUMNS, *FILTER_COLUMNS)

    def build_context_update(name: str) -> Column:
        resets_context = (
            F.col("topic").isNotNull()
            if name in TOPIC_COLUMNS
            else ~F.col("is_follow_up")
        )
        # A single year overrides a year range, and vice versa.
        overriding_column = {"years": "model_year", "model_year": "years"}.get(
            name, name
        )
        is_updated = (
            resets_context
            | F.col(name).isNotNull()
            | F.col(overriding_column).isNotNull()
        )
        # Wrap in a struct so that null ("no filter") is forward-filled like any other value.
        return F.when(is_accepted & is_updated, F.struct(F.col(name).alias("value")))

    updates = parsed.withColumns(
        {name: build_context_update(name) for name in context_columns}
    )
    filled = fill_nulls_in_order(
        updates, ["conversation_id"], ["asked_at", "question_id"], context_columns
    )
    return filled.withColumns(
        {name: F.when(is_accepted, F.col(name)["value"]) for name in context_columns}
    )


def _with_groups(questions: DataFrame) -> DataFrame:
    """Add the ``groups`` to aggregate by. Growth and splits keep their default group; ranking and range can override it."""
    topic = F.col("topic")
    default_groups = F.array(default_group(F.col("topic")))
    rank_by, group_by = (
        F.coalesce(F.col("grouping")[name], F.array()) for name in ("ranked", "by")
    )
    requested = F.array_union(rank_by, group_by)
    groups = F.when(
        topic.isin(RANKING_TOPIC, "range") & (F.size(requested) > 0), requested
    ).otherwise(F.array_union(default_groups, requested))

    has_ranking = F.col("top").isNotNull() | F.col("is_ascending").isNotNull()
    is_ranking_unsupported = (topic == "growth") | (
        F.get(rank_by, 0) != F.get(groups, 0)
    )
    validation_error = (
        F.when(
            topic.isNull(),
            decline_struct(
                NOT_UNDERSTOOD, "there is no earlier question that this follows up on"
            ),
        )
        .when(
            F.size(groups) > 2,
            decline_struct(NOT_UNDERSTOOD, "an answer can have two groupings at most"),
        )
        .when(
            has_ranking & is_ranking_unsupported,
            decline_struct(NOT_UNDERSTOOD, "only counts and ranges can be ranked"),
        )
    )
    return questions.withColumns(
        {"groups": groups, "declined": F.coalesce("declined", validation_error)}
    )


def _as_requests(questions: DataFrame) -> DataFrame:
    """Convert each question to a request and the filters to apply to that request's result.

    An inclusion filter on the grouping attribute is applied after aggregation and ranking,
    so that "is King among the biggest counties" returns King's rank among all counties.
    """
    group_column = F.get("groups", 0)

    def build_filter(attribute: str, mode: str) -> Column:
        names = F.col(attribute)[mode]
        is_excluded = F.lit(mode == "without")
        return F.struct(
            F.lit(attribute).alias("attribute"),
            is_excluded.alias("is_excluded"),
            names.alias("names"),
        )

    def is_result_filter(spec: Column) -> Column:
        return (spec["attribute"] == group_column) & ~spec["is_excluded"]

    filter_specs = F.array(
        *(
            build_filter(attribute, mode)
            for attribute in ATTRIBUTES
            for mode in ("only", "without")
        )
    )
    questions = _with_groups(questions).withColumn(
        "stated", F.filter(filter_specs, lambda spec: F.size(spec["names"]) > 0)
    )
    references_state = F.col("state").isNotNull() | F.array_contains("groups", "state")
    request_fields = {
        "measure_name": map_term(
            F.col("topic"), {name: measure for name, (measure, _) in ANALYSES.items()}
        ),
        "group_column": group_column,
        "within_column": F.get("groups", 1),
        "filters": F.filter("stated", lambda spec: ~is_result_filter(spec)),
        "years": F.when(group_column != "model_year", F.col("years")),
        "scope": F.coalesce("scope", F.when(references_state, "all").otherwise("home")),
        "is_ascending": F.col("is_ascending").isNotNull(),
        "only_names": F.when(
            F.isnull("shows_others"),
            F.get(F.filter("stated", is_result_filter), 0)["names"],
        ),
        "only_years": F.when(group_column == "model_year", F.col("years")),
        "rank_limit": F.col("top"),
    }
    request_columns = (
        F.when(F.isnull("declined"), value).alias(name)
        for name, value in request_fields.items()
    )
    passthrough_columns = (
        "question_id",
        "conversation_id",
        "declined",
        "is_follow_up",
        "topic",
        "ignored_words",
    )
    return questions.select(*passthrough_columns, *request_columns)
