"""Read-only views of the aggregates for partners.

The views are created in a dedicated database, so granting a partner access to it exposes no
vehicle-level rows. Grants are managed by the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.gold.aggregates import AGGREGATES
from voltmart.lake import Lake
from voltmart.operators.joins import union_all
from voltmart.sources.catalog import quote_sql_literal

GOLD_DATABASE = "voltmart_gold"
SHARE_DATABASE = "voltmart_share"


def share_aggregates(
    lake: Lake, gold_database: str = GOLD_DATABASE, share_database: str = SHARE_DATABASE
) -> None:
    """Create or replace one view per stored aggregate. The views reflect subsequent refreshes."""
    spark = lake.spark
    for database in (gold_database, share_database):
        location = f"{lake.root}/databases/{database}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_literal(location)}"
        )
    for aggregate in AGGREGATES:
        table = f"`{gold_database}`.{aggregate.name}"
        aggregate.table(lake).register(table)
        # List columns explicitly so that any added to the aggregate later are not shared by accident.
        columns = ", ".join(spark.table(table).columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{share_database}`.sv_{aggregate.name} AS SELECT {columns} FROM {table}"
        )


def shared_counts(
    spark: SparkSession, share_database: str = SHARE_DATABASE
) -> DataFrame:
    """Return the grouping columns and registration counts from all shared views."""
    view_names = [f"sv_{aggregate.name}" for aggregate in AGGREGATES]
    views = union_all(
        spark.table(f"`{share_database}`.{name}").withColumn("view_name", F.lit(name))
        for name in view_names
    )
    return views.select(
        "view_name", "model_year", "make", "county", "ev_type", "registration_count"
    )
