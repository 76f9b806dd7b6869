"""Attempt log for the daily run.

Each attempt is logged before it starts and again on completion, so a killed attempt counts as
failed without an explicit failure record.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from voltmart.lake import Lake

SUSPEND_AFTER_FAILURES = 3


class RunsSuspendedError(RuntimeError):
    """Raised after too many consecutive failures. Investigate the cause, then call :func:`resume_runs`."""


@dataclass(frozen=True)
class Attempt:
    """A single attempt at a run. ``steps`` lists the names of its pipeline steps.

    ``unfinished`` counts consecutive incomplete attempts, including this one.
    """

    run_at: datetime
    landed_by: datetime | None
    steps: list[str]
    is_finished: bool = False
    unfinished: int = 0


def last_attempt(lake: Lake) -> Attempt | None:
    if not (entry_count := len(lake.runs)):
        return None
    entry = lake.runs.read(entry_count)
    timestamps = {
        name: entry[name] and datetime.fromisoformat(entry[name])
        for name in ("run_at", "landed_by")
    }
    return Attempt(**entry | timestamps)


def _write_attempt(lake: Lake, attempt: Attempt) -> None:
    timestamps = {
        "run_at": attempt.run_at.isoformat(),
        "landed_by": attempt.landed_by and attempt.landed_by.isoformat(),
    }
    lake.runs.write(len(lake.runs) + 1, vars(attempt) | timestamps)


def record_start(
    lake: Lake, run_at: datetime, landed_by: datetime | None, steps: list[str]
) -> None:
    previous = last_attempt(lake)
    failures = previous.unfinished if previous else 0
    if failures >= SUSPEND_AFTER_FAILURES:
        raise RunsSuspendedError(
            f"the last {failures} attempts in {lake.root} failed; fix the cause and resume runs"
        )
    _write_attempt(lake, Attempt(run_at, landed_by, steps, unfinished=failures + 1))


def record_finish(lake: Lake) -> None:
    _write_attempt(lake, replace(last_attempt(lake), is_finished=True, unfinished=0))


def resume_runs(lake: Lake) -> None:
    """Reset the failure count to allow runs again. The interrupted run is still retried first."""
    if previous := last_attempt(lake):
        _write_attempt(lake, replace(previous, unfinished=0))
