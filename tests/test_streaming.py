"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import threading
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import odd_tables
from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import (
    day,
    make_export,
    write_landing_files,
    record,
    make_registration,
    values,
    write_table,
)
from voltmart import plain_sql
from voltmart.bronze import ingest
from voltmart.gold.aggregates import COUNTY_RANKING
from voltmart.quality import metrics
from voltmart.silver.registrations import flatten_coordinates
from voltmart.sources.inputs import stream_table
from voltmart.streaming import quality, register
from voltmart.streaming.batches import append_once
from voltmart.streaming.landing import get_file_statuses, start_landing_stream

# Maps each reference SQL statement to (input table, function that starts the stream, output table reader).
STREAMS = {
    "silver/build_silver_registrations": (
        "ev_raw",
        register.follow_silver,
        lambda lake: flatten_coordinates(lake.silver.read()),
    ),
    "streaming/stream_county_adoption": (
        "ev_raw",
        register.follow_county_ranking,
        lambda lake: COUNTY_RANKING.table(lake).read(),
    ),
    "streaming/stream_gold_star": (
        "ev_registrations",
        register.follow_star,
        register.locations_with_fact_rows,
    ),
    "streaming/stream_quality_metrics": (
        "ev_raw",
        lambda documents, lake: quality.start_load_quality_stream(
            documents, lake, current_year=2026
        ),
        lambda lake: quality.load_quality_table(lake).read(),
    ),
    "streaming/stream_metric_status": (
        "metric_results",
        quality.follow_metric_status,
        lambda lake: quality.metric_status_table(lake).read(),
    ),
    "streaming/stream_quality_alerts": (
        "run_audit",
        quality.follow_alerts,
        lambda lake: quality.alert_table(lake).read(),
    ),
}


def fail_before_first_checkpoint(start_stream):
    """Fail a stream after its first micro-batch is written but before it is checkpointed, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        start_stream().awaitTermination()


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, lake, tmp_path, statement
):
    table_name, start_query, read_result = STREAMS[statement]
    rows = random.Random(2).sample(
        odd_tables.TABLES[table_name], len(odd_tables.TABLES[table_name])
    )

    def write_input_part(part):
        write_table(
            tmp_path / f"{table_name}.parquet" / f"{part}.parquet",
            table_name,
            rows[part::3],
        )

    def start_stream():
        return start_query(
            stream_table(spark, str(tmp_path), table_name, files_per_batch=1), lake
        )

    write_input_part(0)
    start_stream().awaitTermination()
    write_input_part(1)
    fail_before_first_checkpoint(start_stream)
    write_input_part(2)
    start_stream().awaitTermination()

    expected = run_reference_sql(str(tmp_path), plain_sql.load(statement))
    assert_same_rows(read_result(lake).select(expected.column_names), expected)


def test_ingests_each_landing_file_once_including_files_spark_skips(lake, tmp_path):
    folder = tmp_path / "landing [é]"

    def start_stream():
        return start_landing_stream(lake, str(folder), clock=lambda: day(1))

    # The malformed files are synthetic test data.
    write_landing_files(
        folder,
        {
            "a b/c+[1]%.json": make_export(record("1"), record("1"), record(None)),
            "cut.json": "{",
            "x.JSON": "{}",
        },
    )
    fail_before_first_checkpoint(start_stream)
    write_landing_files(folder, {"later 6:30.json": "17", "repaired.json": "["})
    start_stream().awaitTermination()
    write_landing_files(
        folder,
        {
            "empty.json": "",
            "_hidden/.last.json": make_export(record("2")),
            "repaired.json": "[]",
        },
    )
    start_stream().awaitTermination()

    assert values(
        get_file_statuses(lake), "file_name", "status", "record_count", "vehicle_count"
    ) == [
        ("_hidden/.last.json", "loaded", 1, 1),
        ("a b/c+[1]%.json", "loaded", 3, 1),
        ("cut.json", "rejected", 0, 0),
        ("empty.json", "rejected", 0, 0),
        ("later 6:30.json", "loaded", 0, 0),
        ("repaired.json", "loaded", 0, 0),
    ]
    assert values(lake.rejected_files.read(), "file_name") == [
        "cut.json",
        "empty.json",
        "repaired.json",
    ]


def test_running_stream_ingests_new_files(lake, tmp_path):
    folder = tmp_path / "landing"
    load_finished = threading.Event()
    folder.mkdir()
    write_landing_files(tmp_path / "upload", {"empty.json": "", "a.json": "{}"})
    query = start_landing_stream(
        lake,
        str(folder),
        "1 second",
        sweep_every=timedelta(0),
        after_load=lambda _: load_finished.set(),
    )
    try:
        (tmp_path / "upload").rename(folder / "day")
        assert load_finished.wait(120)
    finally:
        query.stop()
    statuses = dict(values(get_file_statuses(lake), "file_name", "status"))
    assert statuses == {"day/a.json": "loaded", "day/empty.json": "rejected"}


def test_backlog_loads_in_bounded_batches_with_one_full_listing(
    lake, tmp_path, monkeypatch
):
    list_calls = []
    loads = []
    original_list_files = ingest.list_files
    monkeypatch.setattr(
        ingest,
        "list_files",
        lambda *args: list_calls.append(1) or original_list_files(*args),
    )
    write_landing_files(tmp_path / "landing", {f"{i}.json": "{}" for i in range(5)})
    start_landing_stream(
        lake, str(tmp_path / "landing"), files_per_batch=2, after_load=loads.append
    ).awaitTermination()
    assert (len(list_calls), len(loads)) == (1, 3)
    assert values(lake.bronze.read(), "file_name") == [f"{i}.json" for i in range(5)]


def test_star_stream_records_metrics_once_per_change(spark, lake, tmp_path):
    def start_stream():
        checks = [metrics.MetricCheck("ROW_COUNT", metrics.FACT, ())]
        return register.follow_star(
            stream_table(spark, str(tmp_path), "ev_registrations", 1),
            lake,
            checks=checks,
        )

    for name in "ab":
        write_table(
            tmp_path / "ev_registrations.parquet" / name,
            "ev_registrations",
            [make_registration(name)],
        )
    fail_before_first_checkpoint(start_stream)
    start_stream().awaitTermination()
    assert values(lake.metric_results.read(), "measured_value") == [1, 2]


def test_alert_stream_is_stateless(spark, lake, odd_dir):
    query = quality.follow_alerts(stream_table(spark, odd_dir, "run_audit"), lake)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert all(values(quality.alert_table(lake).read(), "subject"))


def test_stream_table_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "run_audit")


def test_append_once_raises_on_lost_checkpoint(spark, lake):
    append_once(lake.table("table"), spark.range(1), "stream", 4)
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_once(lake.table("table"), spark.range(1), "stream", 0)
