"""Builders for small test inputs. All vehicles, places and names in the tests are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmart.functions.fields import FIELD_POSITIONS, RECORD_LENGTH
from voltmart.functions.timestamps import make_batch_id
from voltmart.sources.schemas import SCHEMAS

BEV = "Battery only (BEV)"
PHEV = "Plug-in with engine (PHEV)"
ELIGIBLE = "Qualifies"
UNRESEARCHED = "Open, range has not been researched"

_DEFAULT_VEHICLE = {
    "vin_prefix": "5AB12CD34E",
    "county": "King",
    "city": "Alder",
    "state": "WA",
    "postal_code": "98001",
    "model_year": 2022,
    "make": "TESLA",
    "model": "ONE",
    "ev_type": BEV,
    "cafv_eligibility": ELIGIBLE,
    "electric_range": 200,
    "legislative_district": 7,
    "electric_utility": "NORTH LIGHT",
    "census_tract": "0530",
}


def day(offset: float) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=offset)


def record(vehicle_id, **fields) -> list:
    row = [None] * RECORD_LENGTH
    merged = (
        _DEFAULT_VEHICLE
        | {
            "dol_vehicle_id": vehicle_id,
            "base_msrp": "0",
            "vehicle_location": "POINT (-122 47)",
        }
        | fields
    )
    for name, value in merged.items():
        row[FIELD_POSITIONS[name]] = value
    return row


def make_export(*records) -> str:
    return json.dumps({"meta": {"data": ["not", "records"]}, "data": records})


def document(
    text: str | None, file_name: str, loaded_at: datetime, row_number: int = 1
) -> dict:
    lineage = {
        "file_name": file_name,
        "file_row_number": row_number,
        "ingested_at": loaded_at,
        "batch_id": make_batch_id(loaded_at),
    }
    return {"raw_record": text} | lineage


def make_registration(vehicle_id, **fields) -> dict:
    silver_fields = {
        "dol_vehicle_id": vehicle_id,
        "vehicle_location": {"lon": -122.0, "lat": 47.0},
        "ingested_at": day(0),
    }
    return _DEFAULT_VEHICLE | silver_fields | fields


def make_audit_row(
    audit_id: int,
    run_at: datetime,
    status: str | None,
    notes: str | None = "note",
    **fields,
) -> dict:
    counts = {
        "bronze_row_count": 9,
        "silver_row_count": 7,
        "quarantine_count": 2,
        "gold_fact_count": 7,
    }
    run_metadata = {
        "audit_id": audit_id,
        "batch_id": make_batch_id(run_at),
        "run_timestamp": run_at,
    }
    return run_metadata | counts | {"overall_status": status, "notes": notes} | fields


def random_documents(
    seed: int, num_documents: int = 12, num_vehicles: int = 25
) -> list[dict]:
    """Generate documents over a few loads and vehicle IDs to produce duplicates, ties, relocations and updates."""
    rng = random.Random(seed)

    def make_random_record() -> list:
        return record(
            rng.choice([None, "", *map(str, range(num_vehicles))]),
            county=rng.choice(["King", "Pine", "Pine|X", "", None]),
            city=rng.choice(["Alder", "X|Alder"]),
            state=rng.choice(["WA", "WA", "WA", "OR", None]),
            make=rng.choice(["Tesla", " volta ", None]),
            model_year=rng.choice(["2020", 2021, "n/a"]),
            ev_type=rng.choice([BEV, PHEV, ""]),
            cafv_eligibility=rng.choice([ELIGIBLE, UNRESEARCHED, "", None]),
            electric_range=rng.choice([0, "90", 250, None]),
            legislative_district=rng.choice([1, 30, None]),
            census_tract=rng.choice(["9", "10", None]),
            electric_utility=rng.choice(["A", "A|B", "", None]),
        )

    exports = [
        make_export(*(make_random_record() for _ in range(rng.randrange(12))))
        for _ in range(num_documents)
    ]
    return [
        document(text, f"{rng.random():.6f}.json", day(rng.randrange(4)))
        for text in exports
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_landing_files(landing_dir: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        path = landing_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def inject_task_failure(df, column: str):
    """Return ``df`` with ``column`` replaced by an expression that fails the task when evaluated."""
    return df.withColumn(
        column, F.raise_error("lost halfway").cast(df.schema[column].dataType)
    )


def values(df, *columns) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted by ``repr``."""
    collected = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)
