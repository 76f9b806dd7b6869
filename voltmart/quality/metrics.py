"""Declarative data quality checks, with results stored in a single long-format table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.defaults import DATABASE
from voltmart.functions.ratios import total
from voltmart.functions.rules import is_implausible_year
from voltmart.functions.timestamps import timestamp
from voltmart.gold.aggregates import AGGREGATES
from voltmart.gold.dimensions import DIMENSIONS, VEHICLE
from voltmart.lake import Lake
from voltmart.operators.joins import union_all
from voltmart.sources.keyed_tables import KeyedTable
from voltmart.sources.tables import ProgressMarker, Table

SILVER = "SILVER.EV_REGISTRATIONS"
FACT = "GOLD.FACT_EV_REGISTRATION"
DIMENSION_TABLES = {
    dimension: f"GOLD.{dimension.name.upper()}" for dimension in DIMENSIONS
}
AGGREGATE_TABLES = {
    aggregate: f"GOLD.{aggregate.name.upper()}" for aggregate in AGGREGATES
}

METRIC_SCHEMA = "GOVERNANCE"
STALE_AFTER_SECONDS = 3600


@dataclass(frozen=True)
class MetricCheck:
    """A metric on columns of a ``SCHEMA.TABLE``. For orphan counts, ``against`` names the referenced dimension."""

    metric: str
    table: str
    columns: tuple[str, ...]
    against: str | None = None


CHECKS = (
    MetricCheck("NULL_COUNT", SILVER, ("dol_vehicle_id",)),
    MetricCheck("NULL_COUNT", SILVER, ("make",)),
    MetricCheck("NULL_COUNT", SILVER, ("county",)),
    MetricCheck("DUPLICATE_COUNT", SILVER, ("dol_vehicle_id",)),
    MetricCheck("ROW_COUNT", SILVER, ("dol_vehicle_id",)),
    MetricCheck("FRESHNESS", SILVER, ("ingested_at",)),
    MetricCheck(
        "INVALID_RANGE_COUNT", SILVER, ("range_is_researched", "electric_range")
    ),
    MetricCheck("INVALID_MODEL_YEAR_COUNT", SILVER, ("model_year",)),
    MetricCheck(
        "ORPHAN_FACT_COUNT", FACT, ("vehicle_key",), against=DIMENSION_TABLES[VEHICLE]
    ),
)

# Star schema joins rely on unique keys and on referential integrity between the fact and its dimensions.
STAR_CHECKS = (
    MetricCheck("DUPLICATE_COUNT", FACT, ("dol_vehicle_id",)),
    *(
        MetricCheck("DUPLICATE_COUNT", table, (dimension.key,))
        for dimension, table in DIMENSION_TABLES.items()
    ),
    *(
        MetricCheck("ORPHAN_FACT_COUNT", FACT, (dimension.key,), table)
        for dimension, table in DIMENSION_TABLES.items()
    ),
)

SIZE_CHECKS = tuple(
    MetricCheck("ROW_COUNT", name, ())
    for name in (FACT, *(DIMENSION_TABLES | AGGREGATE_TABLES).values())
)

# Each metric maps (measurement time, *columns) to one aggregate expression. Metrics on the same table share a scan.
SCAN_METRICS: dict[str, Callable[..., Column]] = {
    "NULL_COUNT": lambda _, value: F.count_if(value.isNull()),
    "ROW_COUNT": lambda *_: F.count("*"),
    "FRESHNESS": lambda now, timestamp_col: (
        timestamp(now) - F.max(timestamp_col)
    ).cast("long"),
    "INVALID_RANGE_COUNT": lambda _, is_researched, miles: F.count_if(
        is_researched & (miles <= 0)
    ),
    "INVALID_MODEL_YEAR_COUNT": lambda now, year: F.count_if(
        is_implausible_year(year, now.year)
    ),
}


Tables = Mapping[str, DataFrame | Table]


def _as_dataframe(table: DataFrame | Table) -> DataFrame:
    return table.read() if isinstance(table, Table) else table


def _duplicate_counts(tables: Tables, checks: Mapping[int, MetricCheck]) -> DataFrame:
    def find_duplicate_keys(check_id: int, check: MetricCheck) -> DataFrame:
        table = tables[check.table]
        columns = list(check.columns)
        is_table_key = isinstance(table, KeyedTable) and table.key == columns
        duplicates = (
            table.repeated_keys()
            if is_table_key
            else _as_dataframe(table).groupBy(columns).count().where("count > 1")
        )
        return duplicates.dropna(subset=columns).select(
            F.lit(check_id).alias("check"), F.lit(1).alias("faults")
        )

    return union_all(find_duplicate_keys(*item) for item in checks.items())


def _orphan_counts(tables: Tables, checks: Mapping[int, MetricCheck]) -> DataFrame:
    """Count orphan rows for all checks in one scan, pre-aggregating by foreign key to avoid join skew."""

    def build_key_cols(check_id: int) -> list[Column]:
        return [
            F.lit(check_id).alias("check"),
            F.col(*checks[check_id].columns).cast("string").alias("key"),
        ]

    (table,) = {check.table for check in checks.values()}
    foreign_keys = _as_dataframe(tables[table]).select(
        F.inline(F.array(*(F.struct(*build_key_cols(check_id)) for check_id in checks)))
    )
    key_counts = (
        foreign_keys.where("key IS NOT NULL")
        .groupBy("check", "key")
        .agg(F.count("*").alias("faults"))
    )
    dimension_keys = union_all(
        _as_dataframe(tables[check.against]).select(build_key_cols(check_id))
        for check_id, check in checks.items()
    )
    return key_counts.join(dimension_keys, ["check", "key"], "anti").drop("key")


# Metrics that require a group-by. Each takes checks keyed by id and returns ``check`` and ``faults`` columns.
GROUPING_METRICS = {
    "DUPLICATE_COUNT": _duplicate_counts,
    "ORPHAN_FACT_COUNT": _orphan_counts,
}


def _result_struct(check: MetricCheck, value: Column, measured_at: datetime) -> Column:
    schema, table = check.table.split(".")
    return F.struct(
        timestamp(measured_at).alias("measurement_time"),
        F.lit(DATABASE).alias("metric_database"),
        F.lit(METRIC_SCHEMA).alias("metric_schema"),
        F.lit(check.metric).alias("metric_name"),
        F.lit(DATABASE).alias("table_database"),
        F.lit(schema).alias("table_schema"),
        F.lit(table).alias("table_name"),
        F.lit(list(check.columns)).cast("array<string>").alias("column_names"),
        value.alias("measured_value"),
    )


def measure(
    tables: Tables, measured_at: datetime, checks: Sequence[MetricCheck] = CHECKS
) -> DataFrame:
    """Return one row per check in the metric results schema. ``tables`` is keyed by the table names in ``checks``."""
    if (
        unknown := {check.metric for check in checks}
        - SCAN_METRICS.keys()
        - GROUPING_METRICS.keys()
    ):
        raise ValueError(f"unknown metrics: {sorted(unknown)}")

    scan_exprs: dict[str, list[Column]] = {}
    grouping_checks: dict[tuple[str, str], dict[int, MetricCheck]] = {}
    grouping_exprs = []
    for check_id, check in enumerate(checks):
        if check.metric in SCAN_METRICS:
            value = SCAN_METRICS[check.metric](measured_at, *map(F.col, check.columns))
            scan_exprs.setdefault(check.table, []).append(
                _result_struct(check, value, measured_at)
            )
        else:
            grouping_checks.setdefault((check.metric, check.table), {})[
                check_id
            ] = check
            grouping_exprs.append(
                _result_struct(
                    check,
                    total(F.when(F.col("check") == check_id, F.col("faults"))),
                    measured_at,
                )
            )
    results = [
        _as_dataframe(tables[table]).agg(F.array(*exprs).alias("results"))
        for table, exprs in scan_exprs.items()
    ]
    if grouping_exprs:
        violations = union_all(
            GROUPING_METRICS[metric](tables, checks_by_id)
            for (metric, _), checks_by_id in grouping_checks.items()
        )
        results.append(violations.agg(F.array(*grouping_exprs).alias("results")))
    return union_all(results).select(F.inline("results"))


def _stored_tables(lake: Lake, checks: Sequence[MetricCheck]) -> dict[str, Table]:
    tables = {
        name: definition.table(lake)
        for definition, name in (DIMENSION_TABLES | AGGREGATE_TABLES).items()
    }
    tables |= {SILVER: lake.silver, FACT: lake.fact}
    return {
        name: tables[name]
        for check in checks
        for name in (check.table, check.against)
        if name
    }


def measure_lake(
    lake: Lake,
    measured_at: datetime,
    checks: Sequence[MetricCheck] = CHECKS,
    **marks: ProgressMarker,
) -> DataFrame:
    """Run the checks on the lake's tables, append the results to the metrics log, and return the written rows."""
    return lake.metric_results.append(
        measure(_stored_tables(lake, checks), measured_at, checks), **marks
    )


def measure_if_changed(
    lake: Lake, measured_at: datetime, checks: Sequence[MetricCheck], marker_name: str
) -> None:
    """Run :func:`measure_lake` unless the checked tables are unchanged since the last run under ``marker_name``."""
    table_versions = " ".join(
        str(table.edition().rows_edition)
        for table in _stored_tables(lake, checks).values()
    )
    if checks and lake.metric_results.mark(marker_name) != table_versions:
        measure_lake(lake, measured_at, checks, **{marker_name: table_versions})


def last_measurement(lake: Lake) -> DataFrame:
    """Return the results most recently appended to the metrics log."""
    return lake.metric_results.appended_since(
        max(lake.metric_results.edition().number - 1, 0)
    )


def summarise_results(results: DataFrame) -> DataFrame:
    """Select each result's time, unqualified table and metric names, checked columns and value."""
    value = F.col("measured_value").alias("metric_value")
    return results.select(
        "measurement_time", "table_name", "metric_name", columns_checked(), value
    )


def is_register_result() -> Column:
    """Match results for the vehicle register's database, since the log is shared with other databases."""
    return F.col("table_database") == DATABASE


def columns_checked() -> Column:
    return F.array_join("column_names", ", ", null_replacement="").alias(
        "columns_checked"
    )


def is_failing(value: Column) -> Column:
    """Return the failure condition: zero for row counts, stale for freshness, and above zero for other metrics."""
    metric = F.col("metric_name")
    return (
        F.when(metric == "ROW_COUNT", value == 0)
        .when(metric == "FRESHNESS", value > STALE_AFTER_SECONDS)
        .otherwise(value > 0)
    )
