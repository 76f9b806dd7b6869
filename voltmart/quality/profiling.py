"""Row- and column-level profiling for investigating data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from voltmart.functions.ratios import percent
from voltmart.functions.rules import has_invalid_range, is_implausible_year


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls and empty strings in each top-level column in a single scan, returning one row per column."""

    def profile_column(field: StructField) -> Column:
        value = F.col(field.name)
        is_empty = (
            value == "" if isinstance(field.dataType, StringType) else F.lit(False)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
        )

    profiles = df.agg(
        F.array(*map(profile_column, df.schema)).alias("profiles")
    ).select(F.inline("profiles"))
    return profiles.withColumn(
        "null_pct", percent(F.col("null_count"), F.col("row_count"))
    )


def find_duplicate_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their ``row_count`` and any ``extra_aggs``."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("row_count"), *extra_aggs).where(
        F.col("row_count") > 1
    )


def find_duplicate_ids(silver: DataFrame) -> DataFrame:
    """Return duplicated ids. A ``version_count`` of 1 means copies of one version; more means stale versions remain."""
    return find_duplicate_values(
        silver,
        "dol_vehicle_id",
        (F.count("*") - 1).alias("surplus_rows"),
        F.count_distinct("ingested_at").alias("version_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def find_rule_violations(silver: DataFrame, current_year: int) -> DataFrame:
    """Return one row per silver row and violated validation rule, with the invalid value."""
    is_invalid_range = has_invalid_range()
    is_invalid_year = is_implausible_year(F.col("model_year"), current_year)
    invalid_value_by_rule = {
        "INVALID_RANGE": F.when(is_invalid_range, F.col("electric_range")),
        "INVALID_MODEL_YEAR": F.when(is_invalid_year, F.col("model_year")),
    }
    id_columns = ["dol_vehicle_id", "make", "model", "ingested_at"]
    return (
        silver.where(is_invalid_range | is_invalid_year)
        .withColumns(invalid_value_by_rule)
        .unpivot(id_columns, list(invalid_value_by_rule), "rule_name", "bad_value")
        .where(F.col("bad_value").isNotNull())
        .select("rule_name", *id_columns, "bad_value")
    )


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys missing from the dimension, with their row count and first ingestion time.

    The fact table is aggregated to one row per key before the join, so hot keys do not cause skew.
    """
    fact_keys = fact.groupBy(key).agg(
        F.count("*").alias("orphan_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    return fact_keys.join(dimension, key, "left_anti").where(F.col(key).isNotNull())
