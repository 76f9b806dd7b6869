"""The command line: ``python -m voltmart --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from voltmart.bronze.ingest import list_landing_files, preview_documents
from voltmart.dashboards.panels import PANELS
from voltmart.functions.timestamps import make_batch_id, utc_now, utc_time
from voltmart.gold.aggregates import AGGREGATES
from voltmart.lake import Lake
from voltmart.plans.attempts import RunsSuspendedError, resume_runs
from voltmart.plans.daily import (
    FULL_CHAIN,
    SHORT_CHAIN,
    run_daily,
    run_history,
    run_summary,
)
from voltmart.plans.refresh import refresh_tables
from voltmart.publishing.open_tables import publish, published_totals, read_published
from voltmart.publishing.releases import (
    Destination,
    release_aggregates,
    released_tables,
)
from voltmart.publishing.sharing import share_aggregates
from voltmart.quality.metrics import (
    CHECKS,
    STAR_CHECKS,
    measure_if_changed,
    measure_lake,
    summarise_results,
)
from voltmart.quality.notices import alert, append_to_outbox
from voltmart.quality.reconciliation import latest_runs, reconcile_lake
from voltmart.semantic.answers import semantic_query
from voltmart.semantic.chat import (
    SUGGESTED_QUESTIONS,
    answer_questions,
    build_conversation,
    reply_to_questions,
    train_router,
)
from voltmart.semantic.model import MODEL, RefusedError
from voltmart.semantic.registers import StarRegister
from voltmart.session import build_session
from voltmart.silver.history import build_vehicle_history
from voltmart.silver.quarantine import dropped_records
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.landing import list_files
from voltmart.streaming.landing import start_landing_stream
from voltmart.views import create_views

QUERY_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "quality",
    "semantic",
    "dashboards",
    "publishing",
    "streaming",
    "analysis",
)

Arguments = argparse.Namespace


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        import_module(f"voltmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """run the daily chain from landing folder to notice"""
    run = run_daily(
        spark,
        args.landing,
        args.lake,
        args.at,
        chain=SHORT_CHAIN if args.short else FULL_CHAIN,
    )
    return latest_runs(run_history(run.lake), 1) if args.short else run_summary(run)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """allow daily runs again after they were suspended"""
    resume_runs(Lake(spark, args.lake))


def _watch(spark: SparkSession, args: Arguments) -> None:
    """load exports as they land, and refresh and measure silver and gold after each load"""
    lake = Lake(spark, args.lake)

    def refresh(loaded_at: datetime) -> None:
        refresh_tables(lake, loaded_at, args.every or "on demand")
        measure_if_changed(lake, loaded_at, CHECKS, "watch")

    start_landing_stream(
        lake, args.landing, args.every, after_load=refresh
    ).awaitTermination()


def _files(spark: SparkSession, args: Arguments) -> DataFrame:
    """list the landing folder, and show which files wait to be loaded"""
    return list_landing_files(
        Lake(spark, args.lake).bronze.read(), args.landing
    ).orderBy("file_name")


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """show the first exports of the landing folder without loading them"""
    return preview_documents(list_files(spark, args.landing), folder=args.landing)


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """write the records that silver drops to the quarantine table"""
    lake = Lake(spark, args.lake)
    return lake.quarantine.replace(dropped_records(lake.bronze.read()))


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """compare the row counts of bronze, silver and fact, and log the verdict"""
    return reconcile_lake(Lake(spark, args.lake), make_batch_id(args.at), args.at)


def _alert(spark: SparkSession, args: Arguments) -> DataFrame:
    """put an alert in the outbox if the past hour had a failed or doubtful reconciliation"""
    lake = Lake(spark, args.lake)
    return append_to_outbox(lake.alerts, alert(lake.audit.read(), args.at))


def _measure(spark: SparkSession, args: Arguments) -> DataFrame:
    """measure the stored tables, with every key and relationship of the star, and log the results"""
    return summarise_results(
        measure_lake(
            Lake(spark, args.lake),
            args.at,
            list(dict.fromkeys([*CHECKS, *STAR_CHECKS])),
        )
    )


def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """write every version of each vehicle that bronze holds to the history table"""
    lake = Lake(spark, args.lake)
    return lake.vehicle_history.replace(build_vehicle_history(lake.bronze.read()))


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """write new Parquet copies of the aggregates, and show where they lie"""
    lake = Lake(spark, args.lake)
    locations = publish(
        spark,
        {aggregate.name: aggregate.table(lake).read() for aggregate in AGGREGATES},
        args.to,
    )
    totals = published_totals(
        {name: read_published(spark, location) for name, location in locations.items()}
    )
    return totals.join(
        create_literal_df(
            spark, list(locations.items()), "table_name string, location string"
        ),
        "table_name",
    )


def _release(spark: SparkSession, args: Arguments) -> DataFrame:
    """create or replace the aggregates as tables of a catalog"""
    destination = Destination(args.to, args.catalog, args.namespace, args.format)
    release_aggregates(Lake(spark, args.lake), destination)
    return published_totals(released_tables(spark, destination))


def _share(spark: SparkSession, args: Arguments) -> None:
    """create the partners' views in the catalog"""
    share_aggregates(Lake(spark, args.lake))


def _ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """ask the star schema for measures by attributes"""
    star = StarRegister.of_lake(Lake(spark, args.lake))
    filters = dict(condition.split("=", 1) for condition in args.where)
    answer = semantic_query(star, args.measure, args.by, filters, args.all_states)
    return answer.orderBy(*answer.columns)


def _chat(spark: SparkSession, args: Arguments) -> DataFrame:
    """answer questions in plain English; later ones may follow up on earlier ones"""
    router = train_router(
        spark, spark.read.parquet(args.labelled) if args.labelled else None
    )
    questions = build_conversation(spark, args.questions, utc_now())
    star = StarRegister.of_lake(Lake(spark, args.lake))
    if args.in_words:
        return (
            reply_to_questions(questions, router, star)
            .drop("conversation_id")
            .orderBy("question_id")
        )
    answers = answer_questions(questions, router, star).drop("conversation_id")
    return answers.orderBy("question_id", "within_value", "group_rank", "group_value")


def _panel(spark: SparkSession, args: Arguments) -> DataFrame:
    """show a dashboard panel from the lake"""
    return PANELS[args.name](Lake(spark, args.lake))


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """run Spark SQL on the lake's tables"""
    create_views(Lake(spark, args.lake))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a ready-made query on a folder of input tables"""
    return discover_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voltmart", description="Electric-vehicle registration analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return options

    daily = command(_daily, "landing", "lake")
    daily.add_argument(
        "--short",
        action="store_true",
        help="only load, refresh silver and fact, and reconcile",
    )
    for timed in (
        daily,
        *(command(action, "lake") for action in (_reconcile, _alert, _measure)),
    ):
        timed.add_argument(
            "--at",
            type=utc_time,
            default=utc_now(),
            help="ISO time, in UTC if it names no zone",
        )
    command(_files, "landing", "lake")
    command(_preview, "landing")
    command(_quarantine, "lake")
    command(_history, "lake")
    command(_resume, "lake")
    watch = command(_watch, "landing", "lake")
    watch.add_argument(
        "--every", help='such as "10 minutes"; by default catch up and stop'
    )
    command(_publish, "lake", "to")
    release = command(_release, "lake", "to")
    release.add_argument("--catalog", default=Destination.catalog)
    release.add_argument("--namespace", default=Destination.namespace)
    release.add_argument(
        "--format",
        default=Destination.table_format,
        help="such as orc, or one that the catalog adds",
    )
    command(_share, "lake")
    ask = command(_ask, "lake")
    ask.add_argument("--measure", nargs="+", default=[MODEL.default_measure])
    ask.add_argument("--by", nargs="+", default=[], metavar="TERM")
    ask.add_argument("--where", nargs="+", default=[], metavar="TERM=VALUE")
    ask.add_argument("--all-states", action="store_true")
    chat = command(_chat, "lake")
    chat.add_argument(
        "questions", nargs="*", default=list(SUGGESTED_QUESTIONS.values())
    )
    chat.add_argument(
        "--labelled",
        metavar="PARQUET",
        help="earlier questions with their topic, to learn from",
    )
    chat.add_argument(
        "--in-words",
        action="store_true",
        help="reply in a sentence, with the SQL behind it",
    )
    command(_panel, "lake").add_argument("name", choices=list(PANELS))
    command(_sql, "lake").add_argument("statement")
    query = command(_query, "data")
    queries = discover_queries()
    query.add_argument("name", choices=list(queries), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltmart").setLevel(logging.INFO)
    try:
        result = args.action(build_session(local_cores=args.local), args)
    except (RefusedError, RunsSuspendedError, FileNotFoundError) as error:
        raise SystemExit(f"voltmart: {error}") from error
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.rows, truncate=False)
