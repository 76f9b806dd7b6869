"""Cast raw records to the silver schema and deduplicate them to the latest record per vehicle."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.bronze.records import VERSION_ORDER, flatten
from voltmart.functions.fields import (
    NUMERIC_FIELDS,
    clean_make,
    parse_coordinates,
    field,
    make_point,
    whole_number,
)
from voltmart.functions.rules import is_in_state, is_researched
from voltmart.lake import VEHICLE_ID_COLUMNS
from voltmart.operators.ranking import latest_per_key
from voltmart.sources.keyed_tables import KeyedTable, select_with_merge_key

REGISTRATION_COLUMNS = (
    "dol_vehicle_id",
    "vin_prefix",
    "county",
    "city",
    "state",
    "postal_code",
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
    "electric_range",
    "base_msrp",
    "legislative_district",
    "vehicle_location",
    "electric_utility",
    "census_tract",
)
FLAG_COLUMNS = ("range_is_researched", "is_wa_registration")
SILVER_COLUMNS = (*REGISTRATION_COLUMNS, *FLAG_COLUMNS, *VERSION_ORDER)


def add_registration_flags(registrations: DataFrame) -> DataFrame:
    return registrations.withColumns(
        {"range_is_researched": is_researched(), "is_wa_registration": is_in_state()}
    )


@cache
def _raw_field_columns() -> list[Column]:
    return [field(name).alias(name) for name in REGISTRATION_COLUMNS]


@cache
def _typed_column_exprs() -> dict[str, Column]:
    numeric_exprs = {name: whole_number(F.col(name)) for name in NUMERIC_FIELDS}
    lon, lat = parse_coordinates(F.col("vehicle_location"))
    return numeric_exprs | {"make": clean_make(F.col("make")), "lon": lon, "lat": lat}


def _cast_to_silver(raw_records: DataFrame) -> DataFrame:
    typed_records = raw_records.withColumns(_typed_column_exprs()).withColumns(
        {
            "base_msrp": F.nullif("base_msrp", F.lit(0)),
            "vehicle_location": make_point(F.col("lon"), F.col("lat")),
        }
    )
    return select_with_merge_key(add_registration_flags(typed_records), *SILVER_COLUMNS)


def to_silver_records(records: DataFrame) -> DataFrame:
    """Convert flattened records to silver rows. Values that fail to cast become null; no record is dropped."""
    return _cast_to_silver(records.select(*_raw_field_columns(), *VERSION_ORDER))


def extract_raw_records(documents: DataFrame) -> DataFrame:
    """Extract every record from bronze ``documents``, with its fields as named string columns."""
    return flatten(documents).select(*_raw_field_columns(), *VERSION_ORDER)


def _get_latest_per_key(
    df: DataFrame, per: Sequence[str] | KeyedTable, version_cols: Sequence[str]
) -> DataFrame:
    return (
        per.newest(df, version_cols)
        if isinstance(per, KeyedTable)
        else latest_per_key(df, per, version_cols)
    )


def get_latest_silver_records(
    raw_records: DataFrame, per: Sequence[str] | KeyedTable = VEHICLE_ID_COLUMNS
) -> DataFrame:
    """Deduplicate :func:`extract_raw_records` output to the latest record per vehicle, then cast it to silver.

    ``per`` is either the key columns or the target table. Passing the table avoids a second shuffle.
    """
    return _cast_to_silver(_get_latest_per_key(raw_records, per, VERSION_ORDER))


def build_latest_registrations(
    documents: DataFrame, per: Sequence[str] | KeyedTable = VEHICLE_ID_COLUMNS
) -> DataFrame:
    """Build silver rows from bronze ``documents`` only."""
    return get_latest_silver_records(extract_raw_records(documents), per)


def import_registrations(
    registrations: DataFrame, per: Sequence[str] | KeyedTable = VEHICLE_ID_COLUMNS
) -> DataFrame:
    """Convert external registrations to silver rows, keeping the latest per id. File lineage columns are null."""
    null_lineage = {
        "file_name": F.lit(None).cast("string"),
        "file_row_number": F.lit(None).cast("long"),
        "record_index": F.lit(None).cast("long"),
    }
    latest_records = _get_latest_per_key(registrations, per, ["ingested_at"])
    return select_with_merge_key(
        add_registration_flags(latest_records).withColumns(null_lineage),
        *SILVER_COLUMNS,
    )


def flatten_coordinates(df: DataFrame) -> DataFrame:
    """Replace ``vehicle_location`` with ``lon`` and ``lat``, for consumers that do not support structs."""
    return df.select(
        *(f"{name}.*" if name == "vehicle_location" else name for name in df.columns)
    )
