"""Predefined queries against the semantic layer."""

import logging

from pyspark.sql import DataFrame, SparkSession

from voltmart.defaults import FEATURED_MAKE
from voltmart.gold.dimensions import LOCATION, VEHICLE
from voltmart.gold.fact import write_star
from voltmart.lake import Lake
from voltmart.semantic import chat, names, requests, routing, verified
from voltmart.semantic.answers import answer_all
from voltmart.semantic.cross_tabs import cross_tabs
from voltmart.semantic.registers import SilverRegister, StarRegister
from voltmart.silver.registrations import build_latest_registrations
from voltmart.sources.inputs import read_table

log = logging.getLogger(__name__)


def _load_silver_register(spark: SparkSession, data_dir: str) -> SilverRegister:
    return SilverRegister(read_table(spark, data_dir, "ev_registrations"))


def _load_star_register(spark: SparkSession, data_dir: str) -> StarRegister:
    return StarRegister.of_silver(read_table(spark, data_dir, "ev_registrations"))


def registrations_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-state registrations per model year."""
    return verified.registrations_by_year(_load_silver_register(spark, data_dir))


def yoy_growth_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth of in-state registrations by model year."""
    return verified.yearly_growth(_load_silver_register(spark, data_dir))


def county_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's growth and running total by model year."""
    return verified.yearly_growth_by_county(_load_silver_register(spark, data_dir))


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 counties by in-state registrations."""
    return verified.leading_counties(_load_silver_register(spark, data_dir))


def bev_vs_phev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down in-state registrations by EV type."""
    return verified.type_breakdown(_load_silver_register(spark, data_dir))


def tesla_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Tesla's share of in-state registrations in each county."""
    shares = verified.make_share_by_county(
        _load_silver_register(spark, data_dir), FEATURED_MAKE
    )
    return shares.withColumnsRenamed(
        {"of_make": "tesla", "share_pct": "tesla_share_pct"}
    )


def cafv_eligibility_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down in-state registrations by clean-fuel (CAFV) incentive eligibility."""
    return verified.eligibility_breakdown(_load_silver_register(spark, data_dir))


def avg_range_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average range of researched in-state vehicles per model year, using vehicle dimension values."""
    return verified.average_range_by_year(_load_silver_register(spark, data_dir))


def utility_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-state vehicles, battery electric vehicles and counties that each utility serves."""
    return verified.utility_breakdown(_load_silver_register(spark, data_dir))


def raw_to_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: write silver from bronze, build the star schema, and query yearly growth."""
    lake = Lake.sized_for(spark, "star", data_dir, "ev_raw")
    silver = lake.silver.replace(
        build_latest_registrations(
            read_table(lake.spark, data_dir, "ev_raw"), lake.silver
        )
    )
    write_star(lake, silver, [VEHICLE, LOCATION])
    return verified.yearly_growth(StarRegister.of_lake(lake))


def semantic_cross_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-state registrations and average range by each star schema grouping and each pair of them."""
    return cross_tabs(_load_star_register(spark, data_dir))


def resolve_followup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each saved request from earlier turns of its session, and validate it against the model."""
    return requests.resolve_requests(
        requests.with_session_context(read_table(spark, data_dir, "semantic_requests"))
    )


def refused_semantic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved requests that fail validation as submitted, with the invalid term and the reason."""
    return requests.refused_requests(read_table(spark, data_dir, "semantic_requests"))


def answer_semantic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each saved request independently, in one pass over the data. Write rejections to a report table."""
    saved_requests = read_table(spark, data_dir, "semantic_requests")
    report = Lake.fresh(spark, "requests").table("governance/refused_requests")
    if not report.replace(requests.refused_requests(saved_requests)).isEmpty():
        log.warning(
            "some requests were refused; they are listed with their reasons in %s",
            report.path,
        )
    return answer_all(
        _load_silver_register(spark, data_dir),
        requests.resolve_requests(saved_requests).where(requests.is_accepted()),
    )


def route_analyst_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every chat question to an analysis, and write the holdout accuracy to a report table."""
    lake = Lake.fresh(spark, "routing")
    routed = routing.route_with_holdout(
        read_table(spark, data_dir, "analyst_questions")
    )
    routed = lake.table("models/routed_questions").replace(routed)
    report = lake.table("models/routing_accuracy")
    for overall in (
        report.replace(routing.holdout_accuracy(routed))
        .where("topic IS NULL")
        .collect()
    ):
        log.info(
            "%.1f%% of held-out questions routed right; see %s",
            100 * overall["accuracy"],
            report.path,
        )
    return routed.drop("topic")


def question_routing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute routing accuracy on the holdout set, per topic and overall."""
    return routing.holdout_accuracy(
        routing.route_with_holdout(read_table(spark, data_dir, "analyst_questions"))
    )


def answer_free_text_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chat question, including follow-ups, from the star schema."""
    questions = read_table(spark, data_dir, "analyst_questions")
    return chat.answer_questions(
        questions,
        chat.train_router(spark, questions),
        _load_star_register(spark, data_dir),
    )


def reply_to_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text reply to every chat question, with the equivalent SQL or the rejection reason."""
    questions = read_table(spark, data_dir, "analyst_questions")
    return chat.reply_to_questions(
        questions,
        chat.train_router(spark, questions),
        _load_star_register(spark, data_dir),
    )


def link_question_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every known location, vehicle and utility name in the chat questions, with its position."""
    questions = read_table(spark, data_dir, "analyst_questions")
    return names.link_names(questions, read_table(spark, data_dir, "ev_registrations"))
