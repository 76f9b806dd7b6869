"""Table layout of a vehicle registration data lake under a single root directory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.filesystem import Journal, SharedPath
from voltmart.sources.inputs import get_session_for_sorting
from voltmart.sources.keyed_tables import KeyedTable
from voltmart.sources.schemas import SCHEMAS
from voltmart.sources.scratch import new_scratch_path
from voltmart.sources.tables import ProgressMarker, Table

VEHICLE_ID_COLUMNS = ("dol_vehicle_id",)
BRONZE_VERSION = "bronze_edition"
# Vehicle-level tables get this many times more buckets than summary tables (one row per group or check).
SUMMARY_BUCKET_RATIO = 64

_REJECTED_FILES_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp_ntz, batch_id string, reason string"
# By default Parquet checks row group size at most once every 100 rows, and 100 raw exports can be gigabytes.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class Lake:
    """Central catalog of the lake's tables. Constructing it does not read or write anything.

    ``buckets`` is the bucket count for vehicle-level tables and defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.root = SharedPath(spark, root).qualified()

        self.bronze = Table(
            spark,
            f"{self.root}/bronze/ev_raw",
            SCHEMAS["ev_raw"],
            _LARGE_ROW_WRITE_OPTIONS,
        )
        self.loaded_files = self.table("bronze/loaded_files", "file_name string")
        self.rejected_files = self.table(
            "bronze/rejected_files", _REJECTED_FILES_SCHEMA
        )
        self.silver = self.keyed_table("silver/ev_registrations", VEHICLE_ID_COLUMNS)
        self.quarantine = self.table("silver/quarantine")
        self.vehicle_history = self.table("silver/vehicle_history")
        self.fact = self.keyed_table("gold/fact_ev_registration", VEHICLE_ID_COLUMNS)
        # For facts built from an external silver table, which may contain duplicate vehicles. Does not support merges.
        self.unkeyed_fact = self.table("gold/fact_ev_registration")

        self.bronze_ids = self.keyed_table(
            "governance/bronze_ids", VEHICLE_ID_COLUMNS, "dol_vehicle_id string"
        )
        self.audit = self.table("governance/run_audit", SCHEMAS["run_audit"])
        self.metric_results = self.table(
            "governance/metric_results", SCHEMAS["metric_results"]
        )
        self.refresh_log = self.table("governance/refresh_log", SCHEMAS["refresh_log"])
        self.runs = Journal(spark, f"{self.root}/governance/runs")
        self.alerts = self.table("outbox/alerts")
        self.notices = self.table("outbox/notices")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    @classmethod
    def sized_for(
        cls, spark: SparkSession, purpose: str, data_dir: str, *inputs: str
    ) -> "Lake":
        """Create a :meth:`fresh` lake with enough buckets for ``inputs``. Prefer its ``spark`` session to read them."""
        return cls.fresh(get_session_for_sorting(spark, data_dir, inputs), purpose)

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(
        self, name: str, key: Sequence[str], schema: str | None = None
    ) -> KeyedTable:
        buckets = (
            self.buckets
            if tuple(key) == VEHICLE_ID_COLUMNS
            else math.ceil(self.buckets / SUMMARY_BUCKET_RATIO)
        )
        return KeyedTable(self.spark, f"{self.root}/{name}", key, buckets, schema)

    def new_documents(
        self, target: Table, spread: bool = True
    ) -> tuple[DataFrame, dict[str, ProgressMarker]] | None:
        """Return the bronze rows ``target`` has not processed and the progress markers to write, or None if up to date.

        Progress is tracked by bronze file, so late-arriving rows from earlier loads are included.
        """
        version = self.bronze.edition()
        last_version = target.mark(BRONZE_VERSION)
        if last_version == version.number:
            return None
        return self.bronze.appended_since(last_version or 0, version, spread), {
            BRONZE_VERSION: version.number
        }

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Always move or copy checkpoints together with the tables."""
        return f"{self.root}/checkpoints/{stream_name}"
