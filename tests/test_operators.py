"""Test generic operators against brute-force results on skewed and edge-case data."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_executed_plan
from tests.samples import values
from voltmart.operators import joins
from voltmart.operators.components import connected_components
from voltmart.operators.ranking import latest_per_key
from voltmart.operators.sequences import fill_nulls_in_order, with_exclusive_running_sum
from voltmart.sources.inputs import create_literal_df


@pytest.fixture
def uncoalesced(setting):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows are duplicates with a null key."""
    return spark.range(4000, numPartitions=16).select(
        F.when(F.col("id") % 2 == 0, F.col("id") % 100).alias("key")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_hot_keys_when_lookup_is_too_large_to_broadcast(
    spark, setting, uncoalesced, monkeypatch, how
):
    skewed_df = make_skewed_df(spark)
    lookup_rows = [(None, "hot"), (2, "twice"), *((key, "x") for key in range(90))]
    lookup_df = create_literal_df(spark, lookup_rows, "key long, name string")
    broadcast_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "HOT_FROM_ROWS", 100)
    salted_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)
    assert_same_rows(
        salted_df, joins.null_safe_join(skewed_df, lookup_df, ["key"], how)
    )
    hot_key_df = salted_df.withColumn("task", F.spark_partition_id()).where(
        F.col("name") == "hot"
    )
    assert len(set(values(hot_key_df, "task"))) > 2


def test_latest_per_key_drops_old_versions_before_shuffle(spark):
    latest_df = latest_per_key(
        make_skewed_df(spark).withColumn("version", F.spark_partition_id()),
        ["key"],
        ["version"],
    )
    assert values(latest_df, "key", "version") == sorted(
        [(key, 15) for key in [None, *range(0, 100, 2)]], key=repr
    )
    assert "row_number(), 1, Partial" in get_executed_plan(latest_df)


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("key", [["key"], []])
def test_fill_nulls_propagates_values_across_partitions(
    spark, setting, uncoalesced, key, backwards
):
    setting("spark.sql.shuffle.partitions", "9")
    rng = random.Random(3)
    groups = ["hot", "hot", "hot", "a", "z", None]
    rows = [
        (
            rng.choice(groups),
            i,
            i if rng.random() < 0.02 else None,
            rng.choice([i, None]),
        )
        for i in range(300)
    ]
    last_values_by_group, expected = {}, []
    for group, position, *row in sorted(
        rows, key=lambda row: row[1], reverse=backwards
    ):
        last_values = last_values_by_group.setdefault(
            group if key else "all", [None, None]
        )
        last_values[:] = [
            old if new is None else new
            for old, new in zip(last_values, row, strict=True)
        ]
        expected.append((group, position, *last_values))

    df = create_literal_df(
        spark, rows, "key string, place long, rare long, common long"
    )
    filled_df = fill_nulls_in_order(df, key, ["place"], ["rare", "common"], backwards)
    assert values(filled_df, *df.columns) == sorted(expected, key=repr)


def test_exclusive_running_sum_accumulates_across_partitions(
    spark, setting, uncoalesced
):
    setting("spark.sql.shuffle.partitions", "9")
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "z", None]), position, rng.randrange(9))
        for position in range(300)
    ]
    expected = [
        (*row, sum(size for key, _, size in rows[: row[1]] if key == row[0]))
        for row in rows
    ]
    df = create_literal_df(spark, rows, "key string, place long, size long")
    running_sum_df = with_exclusive_running_sum(
        df, ["key"], ["place"], "size", "before"
    )
    assert values(running_sum_df, *running_sum_df.columns) == sorted(expected, key=repr)


def test_connected_components_handles_long_paths_and_star_graphs(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    path_nodes = random.Random(5).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *((99, leaf) for leaf in range(50, 70)),
        (80, 80),
        (81, 82),
        (82, 81),
    ]
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(node, 50) for node in [*range(51, 70), 99]]
        + [(82, 81)]
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_task=4
    )
    assert sorted(values(components_df, "node", "component")) == sorted(expected)
