"""Tests for atomic table versions, merges and scratch storage."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_executed_plan
from tests.samples import inject_task_failure, values
from voltmart.session import session_with_settings
from voltmart.sources import scratch
from voltmart.sources.filesystem import Journal
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.keyed_tables import KeyedTable, Versioning

KEY_VALUE_SCHEMA = "key string, value long"


def make_key_value_df(spark, data: dict):
    return create_literal_df(spark, list(data.items()), KEY_VALUE_SCHEMA)


def collect_as_dict(df) -> dict:
    pairs = values(df, "key", "value")
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


def test_unwritten_table_reads_as_empty_only_with_declared_schema(lake):
    assert lake.table("declared", KEY_VALUE_SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert lake.table("declared", KEY_VALUE_SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        lake.table("unknown").read()


@pytest.mark.parametrize("write", ["replace", "append", "upsert", "sync"])
def test_failed_write_leaves_data_and_commit_metadata_unchanged(spark, lake, write):
    table = (
        lake.table("table") if write == "append" else lake.keyed_table("table", ["key"])
    )
    table.replace(make_key_value_df(spark, {"a": 1}), step=1)
    with pytest.raises(Exception, match="lost halfway"):
        getattr(table, write)(inject_task_failure(table.read(), "value"), step=2)
    assert collect_as_dict(table.read()) == {"a": 1}
    assert table.mark("step") == 1


def test_reader_snapshot_is_isolated_from_later_writes(spark, lake):
    table = lake.table("table")
    snapshot = table.replace(make_key_value_df(spark, {"a": 1}))
    table.replace(make_key_value_df(spark, {"b": 2}))
    table.append(make_key_value_df(spark, {"c": 3}).select("value", "key"))
    assert collect_as_dict(snapshot) == {"a": 1}
    assert collect_as_dict(table.read()) == {"b": 2, "c": 3}
    assert collect_as_dict(table.appended_since(2)) == {"c": 3}


def test_reopened_journal_reports_correct_length(spark, tmp_path):
    writer = Journal(spark, str(tmp_path / "journal"))
    for length in range(20):
        assert len(writer) == len(Journal(spark, str(tmp_path / "journal"))) == length
        writer.write(length + 1, {})


def test_journal_rejects_second_write_to_same_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.write(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"by": "second"})
    assert (len(journal), journal.read(1)) == (1, {"by": "first"})


@pytest.mark.parametrize("buckets", [1, 3])
def test_merges_match_dict_semantics_and_replay_from_change_sets(
    spark, tmp_path, buckets
):
    rng = random.Random(buckets)
    keys = [None, "", "null", *"abcdefg"]
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets, fold_every=2)
    initial = {None: 9, "": 0, "a": None, "b": 1}
    table.replace(make_key_value_df(spark, initial))
    expected = initial
    for step, operation in enumerate(
        ["upsert", "upsert", "sync", "insert_new", "upsert"]
    ):
        batch = {key: rng.choice([None, 0, 1]) for key in rng.sample(keys, 6)} | {
            None: step
        }
        getattr(table, operation)(make_key_value_df(spark, batch))
        expected = {
            "upsert": expected | batch,
            "sync": batch,
            "insert_new": batch | expected,
        }[operation]
        assert collect_as_dict(table.read()) == expected
        assert len(table.edition().changes) <= 2

    replayed = dict(initial)
    for merge in table.merges_since(1):
        for change in table.change_sets([merge]).collect():
            assert (change.key in replayed) == (change.change_type != "inserted")
            assert replayed.pop(change.key, None) == (
                change.before and change.before.value
            )
            replayed |= (
                {} if change.change_type == "deleted" else {change.key: change.value}
            )
    assert replayed == expected
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_merges_since_returns_none_after_overwrite(spark, lake):
    table = lake.keyed_table("table", ["key"])
    table.replace(make_key_value_df(spark, {"a": 1}))
    assert table.merges_since(1) == []
    table.replace(make_key_value_df(spark, {"a": 2}))
    assert table.merges_since(1) is None


def test_noop_merge_updates_only_commit_metadata(spark, lake):
    table = lake.keyed_table("table", ["key"])
    versioning = Versioning(["value"], lambda a, b: a["value"] > b["value"])
    table.replace(make_key_value_df(spark, {"a": 5, None: 5}))
    table.upsert(make_key_value_df(spark, {"a": 4, None: 5}), versioning, step=2)
    assert (table.edition().rows_edition, table.mark("step")) == (1, 2)
    table.upsert(make_key_value_df(spark, {"a": 4, None: 6, "b": 0}), versioning)
    assert collect_as_dict(table.read()) == {"a": 5, None: 6, "b": 0}


def test_bucketed_data_is_scanned_once_without_shuffle(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=4)
    table.replace(make_key_value_df(spark, {str(i): i for i in range(500)}))
    table.upsert(make_key_value_df(spark, {"7": -7, None: 0}))
    unmatched = table.absent(make_key_value_df(spark, {"7": 0, None: 0, "new": 0}))
    assert collect_as_dict(unmatched) == {"new": 0}
    for df in (table.read(), unmatched, table.repeated_keys()):
        plan_lines = [
            (len(re.match("[ :+-]*", line)[0]), line)
            for line in get_executed_plan(df).splitlines()
        ]
        (scan_index,) = [
            i
            for i, (_, line) in enumerate(plan_lines)
            if "FileScan" in line and "voltmart_buckets" in line
        ]
        min_depth = plan_lines[scan_index][0]
        for depth, line in reversed(plan_lines[:scan_index]):
            assert depth >= min_depth or "Exchange" not in line
            min_depth = min(min_depth, depth)


def test_build_and_materialize_deletes_intermediate_files(spark):
    intermediate_files = []

    def build():
        df, count = scratch.materialize_with_metric(spark.range(3), F.count("*"))
        intermediate_files.extend(df.inputFiles())
        return df.withColumn("id", F.col("id") + count)

    assert values(scratch.build_and_materialize(build), "id") == [3, 4, 5]
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.scratch_scope():
        df = scratch.materialize(spark.range(3))
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert values(df, "id") == [0, 1, 2]
    assert not folder.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_child_session_inherits_config_without_modifying_parent(spark, setting):
    setting("spark.sql.shuffle.partitions", "7")
    child_session = session_with_settings(spark, {"spark.sql.files.openCostInBytes": 5})
    assert child_session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert child_session.conf.get("spark.sql.files.openCostInBytes") == "5"
    assert spark.conf.get("spark.sql.files.openCostInBytes") != "5"
