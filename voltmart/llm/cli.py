"""Command-line interface for the corpus jobs: ``python -m voltmart.llm --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voltmart.llm import queries
from voltmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.token_counts,
        queries.pseudonymised_texts,
        queries.secret_findings,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.chat_sequences,
    )
}


def build_job_parser(description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options required by :func:`run_job`."""
    parser = argparse.ArgumentParser(
        description=description, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the tables, each as <table>.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="a new Parquet folder for the result",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    return parser


def run_job(
    job: Callable[[SparkSession, str], DataFrame], args: argparse.Namespace
) -> None:
    job(build_session("voltmart-corpus", args.local), args.data).write.parquet(args.out)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(
        "\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items())
    )
    parser.add_argument("job", choices=list(JOBS), metavar="JOB")
    args = parser.parse_args(argv)
    run_job(JOBS[args.job], args)
