"""Tests for the tables and views published to external consumers."""

from dataclasses import replace

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows
from tests.samples import inject_task_failure, make_dataframe, make_registration, values
from voltmart.gold.aggregates import AGGREGATES, BY_COUNTY
from voltmart.publishing import open_tables, sharing


def make_silver_df(spark, *counties):
    return make_dataframe(
        spark,
        "ev_registrations",
        [make_registration(str(i), county=name) for i, name in enumerate(counties)],
    )


def test_publish_is_atomic_and_readable_by_standard_parquet_readers(spark, tmp_path):
    output_dir = str(tmp_path / "open copies")
    open_tables.publish(
        spark, {"counties": BY_COUNTY.build(make_silver_df(spark, "Old"))}, output_dir
    )
    current_df = BY_COUNTY.build(make_silver_df(spark, "King", "King", None, ""))
    location = open_tables.publish(spark, {"counties": current_df}, output_dir)[
        "counties"
    ]
    with pytest.raises(Exception, match="lost halfway"):
        open_tables.publish(
            spark,
            {"counties": inject_task_failure(current_df, "county_rank")},
            output_dir,
        )

    assert open_tables.current_location(spark, output_dir, "counties") == location
    assert_same_rows(current_df, spark.read.parquet(location))
    assert_same_rows(
        current_df,
        duckdb.connect().read_parquet(f"{location}/**/*.parquet").to_arrow_table(),
    )


def test_republishing_reports_rank_changes(spark, tmp_path):
    initial_df = make_silver_df(spark, "Ash", "Ash", None)
    updated_df = make_silver_df(spark, "Ash", None, None, "New")
    open_tables.publish(spark, {"counties": BY_COUNTY.build(initial_df)}, str(tmp_path))
    rank_changes_df = open_tables.republish_counties(
        BY_COUNTY.build(updated_df), str(tmp_path), "counties"
    )
    assert set(values(rank_changes_df, *rank_changes_df.columns)) == {
        ("Ash", 2, 1, 1, 2, -1),
        (None, 1, 2, 2, 1, 1),
        ("New", None, None, 1, 2, None),
    }


def test_share_reflects_refreshes_and_exposes_only_read_only_views(spark, lake):
    def refresh_aggregates(*counties):
        for aggregate in AGGREGATES:
            aggregate.table(lake).replace(
                aggregate.build(make_silver_df(spark, *counties))
            )

    refresh_aggregates("Ash")
    sharing.share_aggregates(lake, "test_gold", "test_share")
    assert values(sharing.shared_counts(spark, "test_share"), "registration_count") == [
        1,
        1,
        1,
    ]
    refresh_aggregates("Elm", "Elm")
    assert values(
        sharing.shared_counts(spark.newSession(), "test_share"), "registration_count"
    ) == [2, 2, 2]
    assert values(sharing.shared_counts(spark, "test_share"), "registration_count") == [
        2,
        2,
        2,
    ]

    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables("test_share")
        if not table.isTemporary
    }
    assert table_types == {f"sv_{aggregate.name}": "VIEW" for aggregate in AGGREGATES}
    view = f"test_share.sv_{BY_COUNTY.name}"
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {view} SELECT * FROM {view}")
