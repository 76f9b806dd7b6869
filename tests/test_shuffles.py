"""Tests for the shuffles in silver and fact table writes, which determine a refresh's disk usage."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.comparison import get_executed_plan
from tests.samples import (
    day,
    document,
    make_export,
    make_dataframe,
    record,
    make_registration,
    values,
    write_table,
)
from voltmart.gold.fact import fact_rows
from voltmart.sources import inputs, keyed_tables

SILVER_ROWS = [
    make_registration(key, ingested_at=day(offset))
    for key in (None, "", *map(str, range(40)))
    for offset in (0, 2, 2)
]


@pytest.fixture
def data_dir(tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_table(tmp_path / "ev_registrations.parquet", "ev_registrations", SILVER_ROWS)
    return str(tmp_path)


def count_stages(spark, action) -> int:
    """Count the Spark stages executed by `action`. Each shuffle or write ends a stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        bool(stage and stage.numCompletedTasks)
        for stage in map(tracker.getStageInfo, stage_ids)
    )


def append_moved_vehicles(lake):
    newer_export = make_export(
        record("1", county="Pine"),
        record(None, county="Pine"),
        record("new", county="Pine"),
    )
    documents = [
        document(newer_export, "newer.json", day(3)),
        document(make_export(record("2", county="Pine")), "a.json", day(1)),
    ]
    lake.bronze.append(make_dataframe(lake.spark, "ev_raw", documents))


def test_hash_keys_compress_well_below_their_string_size(spark, lake, tmp_path):
    num_rows = 4000
    lake.fact.replace(
        fact_rows(
            make_dataframe(
                spark,
                "ev_registrations",
                [make_registration(str(key)) for key in range(num_rows)],
            )
        )
    )
    key_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert {chunk.path_in_schema for chunk in key_chunks} == {"registration_key"}
    assert sum(chunk.total_compressed_size for chunk in key_chunks) < 20 * num_rows


def test_old_versions_are_dropped_before_bucketing_shuffle(spark, lake):
    latest_df = lake.silver.newest(
        make_dataframe(spark, "ev_registrations", SILVER_ROWS), ["ingested_at"]
    )
    _, pre_shuffle_plan = get_executed_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_large_table_is_read_into_more_partitions_for_sorting(
    spark, data_dir, setting, monkeypatch
):
    setting("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(inputs, "SORTED_SPLIT_BYTES", 200)
    df = inputs.read_table_for_sorting(spark, data_dir, "ev_registrations", 3)
    assert df.rdd.getNumPartitions() > 4 * spark.sparkContext.defaultParallelism
    assert df.count() == len(SILVER_ROWS)


def test_sorting_session_for_large_tables_inherits_caller_catalogs(
    spark, data_dir, monkeypatch
):
    assert (
        inputs.get_session_for_sorting(spark, data_dir, ["ev_registrations"]) is spark
    )
    monkeypatch.setattr(inputs, "SORTED_SPLIT_BYTES", 200)
    caller = spark.newSession()
    caller.conf.set("spark.sql.catalog.partner.warehouse", "/partner")
    session = inputs.get_session_for_sorting(caller, data_dir, ["ev_registrations"])
    assert session.conf.get("spark.sql.catalog.partner.warehouse") == "/partner"
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > int(
        caller.conf.get("spark.sql.shuffle.partitions")
    )


def assert_bucket_count_invariant(query, spark, data_dir, monkeypatch):
    update_document = document(
        make_export(record("1", county="Pine"), record(None), record("new")),
        "newer.json",
        day(3),
    )
    write_table(Path(data_dir, "ev_raw.parquet"), "ev_raw", [update_document])
    expected = Counter(query(spark, data_dir).collect())
    bucket_counts = []
    original_write = keyed_tables.write_buckets

    def write_buckets_spy(df, location, key, count, **options):
        bucket_counts.extend([count] * ("dol_vehicle_id" in df.columns))
        original_write(df, location, key, count, **options)

    monkeypatch.setattr(keyed_tables, "write_buckets", write_buckets_spy)
    monkeypatch.setattr(inputs, "SORTED_SPLIT_BYTES", 1000)
    assert expected and Counter(query(spark, data_dir).collect()) == expected
    assert min(bucket_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
