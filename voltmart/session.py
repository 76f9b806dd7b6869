"""Spark session helpers and default configuration for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A bronze row holds an entire export and can be megabytes, so 4,096 rows per batch can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Prefer a shuffled hash join to a sort-merge join when the build side's partitions fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One lake refresh generates more classes than the default 100-entry codegen cache can keep for reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "voltmart", local_cores: int | None = None, **settings: str
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=SETTINGS | settings).getOrCreate()


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with ``spark``'s config plus ``settings``, isolating a job's tuning from the caller."""
    session = spark.newSession()
    defaults = session.conf.getAll
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if defaults.get(name) != value
    }
    for name, value in {**inherited, **settings}.items():
        if name.startswith(("fs.", "spark.sql.catalog.")) or session.conf.isModifiable(
            name
        ):
            session.conf.set(name, value)
    return session


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a setting for jobs run inside the context. Use for DataFrames already bound to ``spark``."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
