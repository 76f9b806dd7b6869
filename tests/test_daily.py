"""Tests for the daily pipeline: outputs, restart recovery and suspension."""

from contextlib import suppress
from functools import wraps

import pytest

from tests.samples import day, make_export, write_landing_files, record, values
from voltmart.plans import daily, refresh
from voltmart.plans.attempts import RunsSuspendedError, resume_runs
from voltmart.plans.daily import (
    FULL_CHAIN,
    SHORT_CHAIN,
    run_daily,
    run_history,
    run_summary,
)
from voltmart.quality import reconciliation
from voltmart.quality.reconciliation import reconcile_lake
from voltmart.sources.filesystem import Journal


class SimulatedFailure(Exception):
    pass


def crash(_):
    raise SimulatedFailure


def make_failing_pipeline(failing_step, steps):
    """Return the steps with `failing_step` replaced by a stub that raises immediately."""
    return [
        wraps(step)(lambda run: crash(run)) if step is failing_step else step
        for step in steps
    ]


@pytest.fixture
def run(spark, lake, tmp_path):
    """Return a function that writes landing files and runs the pipeline for a given day."""

    def run_pipeline(day_offset, files=None, **options):
        write_landing_files(tmp_path / "landing", files or {})
        return run_daily(
            spark, str(tmp_path / "landing"), lake.root, day(day_offset), **options
        )

    return run_pipeline


def test_restart_after_each_table_write_is_idempotent(lake, run, monkeypatch):
    original_write = Journal.write
    written_parts = set()
    completed_run = None

    def write_and_crash(journal, entry_number, entry):
        original_write(journal, entry_number, entry)
        if entry_number == 1 and "parts" in entry:
            written_parts.update(entry["parts"])
            raise SimulatedFailure

    files = {
        "a.json": make_export(
            record("1"), record("1"), record(None), record("2", state="OR")
        ),
        "b.json": "{",
    }
    monkeypatch.setattr(Journal, "write", write_and_crash)
    while not completed_run:
        with suppress(SimulatedFailure):
            completed_run = run(0, None if written_parts else files)
        resume_runs(lake)
    assert len(written_parts) > len(FULL_CHAIN)
    assert run_summary(run(0)).first().asDict() == {
        "batch_id": "batch_20260101_000000",
        "files_loaded": 1,
        "bronze_row_count": 4,
        "silver_row_count": 3,
        "quarantine_count": 1,
        "gold_fact_count": 3,
        "dim_vehicle_count": 1,
        "dim_location_count": 2,
        "dim_utility_count": 1,
        "wa_registrations": 2,
        "overall_status": "PASS",
    }
    log_tables = (
        lake.bronze,
        lake.rejected_files,
        lake.audit,
        lake.notices,
        lake.metric_results,
    )
    assert [table.read().count() for table in log_tables] == [1, 1, 1, 1, 9]
    assert "Status: PASS" in lake.notices.read().first().body
    assert len(set(values(lake.refresh_log.read(), "table_name"))) == 8


def test_interrupted_run_completes_with_original_batch_id_before_next_run(lake, run):
    with pytest.raises(SimulatedFailure):
        run(
            0,
            {"a.json": make_export(record("1"))},
            chain=make_failing_pipeline(daily.refresh_silver_and_fact, SHORT_CHAIN),
        )
    run(1, chain=SHORT_CHAIN)
    run(1, {"b.json": make_export(record("2"))}, chain=[crash])
    run(2, chain=SHORT_CHAIN)
    history_df = run_history(lake)
    assert values(
        history_df,
        "audit_id",
        "run_timestamp",
        "files_loaded",
        "gold_fact_count",
        "overall_status",
    ) == [
        (1, day(0), 1, 1, "PASS"),
        (2, day(1), 0, 1, "PASS"),
        (3, day(2), 1, 2, "PASS"),
    ]


def test_interrupted_run_resumes_with_original_steps_and_audit_row(lake, run):
    with pytest.raises(SimulatedFailure):
        run(
            0,
            {"a.json": make_export(record("1"))},
            chain=make_failing_pipeline(daily.notify, FULL_CHAIN),
        )
    reconcile_lake(lake, "by hand", day(0.5))
    run(0, chain=SHORT_CHAIN)
    assert values(lake.audit.read(), "batch_id") == ["batch_20260101_000000", "by hand"]
    assert values(lake.notices.read(), "subject") == [
        "Vehicle register: batch_20260101_000000 finished, PASS"
    ]


def test_resuming_interrupted_run_raises_if_step_is_missing(run):
    with pytest.raises(SimulatedFailure):
        run(0, chain=[crash])
    with pytest.raises(ValueError, match="crash"):
        run(1, chain=[])


def test_run_flattens_new_documents_once(lake, run, monkeypatch):
    monkeypatch.setattr(reconciliation, "id_counts", None)
    run(0, {"a.json": make_export(record("1"), record("1"))}, chain=SHORT_CHAIN)
    run(1, {"b.json": make_export(record("1"), record(None))}, chain=SHORT_CHAIN)
    counts = values(
        lake.audit.read(), "bronze_row_count", "bronze_minus_dupes", "overall_status"
    )
    assert counts == [(2, 1, "PASS"), (4, 2, "PASS")]


def test_failed_refresh_is_logged_and_skips_downstream_stages(lake):
    stages = [
        [refresh.RefreshTask(lambda lake: lake.silver, crash)],
        refresh.FACT_STAGE,
    ]
    with pytest.raises(SimulatedFailure):
        refresh.refresh_tables(lake, day(0), "1 day", stages)
    assert values(lake.refresh_log.read(), "table_name", "data_timestamp") == [
        ("EV_REGISTRATIONS", None)
    ]
    assert not lake.fact.exists()


def test_three_consecutive_failures_suspend_runs_until_resumed(lake, run):
    completed_runs = []

    def record_run(completed_run):
        completed_runs.append(completed_run)

    def fail_run(day_offset, times):
        for _ in range(times):
            with pytest.raises(SimulatedFailure):
                run(day_offset, chain=make_failing_pipeline(record_run, [record_run]))

    fail_run(0, times=2)
    run(0, chain=[record_run])
    fail_run(1, times=3)
    with pytest.raises(RunsSuspendedError):
        run(2, chain=[record_run])
    resume_runs(lake)
    run(2, chain=[record_run])
    assert [completed_run.run_at for completed_run in completed_runs] == [
        day(0),
        day(1),
        day(2),
    ]


def test_rejects_run_earlier_than_previous_run(run):
    run(1, chain=[])
    with pytest.raises(ValueError, match="forward in time"):
        run(0, chain=[])
