"""The daily pipeline: ingest, refresh, measure, reconcile and notify under a single batch id.

Every step is idempotent, so an interrupted run can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.bronze.ingest import has_landed_by, ingest_folder
from voltmart.functions.ratios import total
from voltmart.functions.timestamps import make_batch_id
from voltmart.gold.aggregates import BY_COUNTY
from voltmart.gold.dimensions import DIMENSIONS
from voltmart.lake import Lake
from voltmart.operators.joins import union_all
from voltmart.plans import attempts
from voltmart.plans.refresh import FACT_STAGE, SILVER_STAGE, refresh_tables
from voltmart.quality import metrics, notices, reconciliation
from voltmart.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_LAG = "1 day"


@dataclass(frozen=True)
class Run:
    """Context shared by all steps of a run."""

    lake: Lake
    landing_folder: str
    run_at: datetime
    landed_by: datetime | None

    @property
    def batch_id(self) -> str:
        return make_batch_id(self.run_at)

    def has_written(self, log_table: Table) -> bool:
        """Return whether an earlier attempt at this run already appended to ``log_table``."""
        return log_table.mark("daily_run") == self.batch_id


Step = Callable[[Run], None]


def ingest(run: Run) -> None:
    ingest_folder(
        run.lake,
        run.landing_folder,
        run.run_at,
        has_landed_by(run.landed_by) if run.landed_by else None,
    )


def refresh(run: Run) -> None:
    refresh_tables(run.lake, run.run_at, TARGET_LAG)


def refresh_silver_and_fact(run: Run) -> None:
    refresh_tables(run.lake, run.run_at, TARGET_LAG, [SILVER_STAGE, FACT_STAGE])


def measure(run: Run) -> None:
    if not run.has_written(run.lake.metric_results):
        metrics.measure_lake(run.lake, run.run_at, daily_run=run.batch_id)


def reconcile(run: Run) -> None:
    if not run.has_written(run.lake.audit):
        reconciliation.reconcile_lake(
            run.lake, run.batch_id, run.run_at, daily_run=run.batch_id
        )


def notify(run: Run) -> None:
    if not run.has_written(run.lake.notices):
        batch_audit = run.lake.audit.read().where(F.col("batch_id") == run.batch_id)
        run.lake.notices.append(notices.notice(batch_audit), daily_run=run.batch_id)


FULL_CHAIN = (ingest, refresh, measure, reconcile, notify)
# Refreshes only the layers used in reconciliation. The other tables catch up in the next full run.
SHORT_CHAIN = (ingest, refresh_silver_and_fact, reconcile)


def _run_attempt(run: Run, chain: Sequence[Step]) -> None:
    attempts.record_start(
        run.lake, run.run_at, run.landed_by, [step.__name__ for step in chain]
    )
    for step in chain:
        log.info("%s: %s", run.batch_id, step.__name__)
        step(run)
    attempts.record_finish(run.lake)


def _resolve_chain(
    attempt: attempts.Attempt, extra_steps: Sequence[Step]
) -> list[Step]:
    steps_by_name = {
        step.__name__: step for step in (*FULL_CHAIN, *SHORT_CHAIN, *extra_steps)
    }
    if missing := [name for name in attempt.steps if name not in steps_by_name]:
        raise ValueError(
            f"the stopped run of {attempt.run_at} has the steps {missing}; pass a chain that holds them"
        )
    return [steps_by_name[name] for name in attempt.steps]


def run_daily(
    spark: SparkSession,
    landing_folder: str,
    lake_folder: str,
    run_at: datetime,
    landed_by: datetime | None = None,
    chain: Sequence[Step] = FULL_CHAIN,
) -> Run:
    """Run the steps in ``chain`` as of ``run_at``, stopping at the first failure.

    An interrupted run is retried first with its original batch id and steps, which are resolved by
    name. A completed run is not repeated. If ``landed_by`` is set, files modified after that cutoff
    are deferred to the next run.
    Raises :class:`~voltmart.plans.attempts.RunsSuspendedError` after three consecutive failed attempts.
    """
    run = Run(Lake(spark, lake_folder), landing_folder, run_at, landed_by)
    previous = attempts.last_attempt(run.lake)
    if previous and run_at < previous.run_at:
        raise ValueError(
            f"runs go forward in time, and there has been one at {previous.run_at}"
        )
    if previous and not previous.is_finished:
        _run_attempt(
            Run(run.lake, landing_folder, previous.run_at, previous.landed_by),
            _resolve_chain(previous, chain),
        )
    if not previous or run_at > previous.run_at:
        _run_attempt(run, chain)
    return run


def run_history(lake: Lake) -> DataFrame:
    """Return the audit row for each run, with the number of files it loaded."""
    file_counts = (
        lake.bronze.read().groupBy("batch_id").agg(F.count("*").alias("files_loaded"))
    )
    return (
        lake.audit.read()
        .join(file_counts, "batch_id", "left")
        .fillna({"files_loaded": 0})
    )


def run_summary(run: Run) -> DataFrame:
    """Return a single-row summary of the tables after the latest full run."""
    lake = run.lake
    is_current_batch = F.col("batch_id") == run.batch_id
    layer_cols = [
        "bronze_row_count",
        "silver_row_count",
        "quarantine_count",
        "gold_fact_count",
    ]
    stats = union_all(
        [
            lake.bronze.read()
            .where(is_current_batch)
            .select(F.lit(1).alias("files_loaded")),
            reconciliation.latest_runs(
                lake.audit.read().where(is_current_batch), 1
            ).select(*layer_cols, "overall_status"),
            *(
                dim.table(lake).read().select(F.lit(1).alias(f"{dim.name}_count"))
                for dim in DIMENSIONS
            ),
            BY_COUNTY.table(lake)
            .read()
            .select(F.col("registration_count").alias("wa_registrations")),
        ]
    )
    count_cols = [name for name in stats.columns if name != "overall_status"]
    return stats.agg(
        F.lit(run.batch_id).alias("batch_id"),
        *(total(name).alias(name) for name in count_cols),
        F.max("overall_status").alias("overall_status"),
    )
