"""Scratch space on the cluster's shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from voltmart.sources.catalog import read_bucketed, write_buckets
from voltmart.sources.filesystem import ManagedFolder, SharedPath, escape_glob

Written = TypeVar("Written")

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return SharedPath(
        spark, f"{get_checkpoint_dir(spark)}/voltmart/{prefix}-{uuid4().hex}"
    ).qualified()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once and read them back, truncating their lineage and giving the planner their size.

    Each call writes its own files. They are deleted when the enclosing :func:`scratch_scope` exits,
    or at application exit if there is none.
    """
    return _write_and_read(rows, _SCOPE.get())


def materialize_bucketed(
    rows: DataFrame, key: str, count: int, **options: str
) -> DataFrame:
    """Like :func:`materialize`, but in ``count`` buckets by ``key``, so that joins on it do not shuffle the rows."""
    folder = _write_to_managed_folder(
        rows.sparkSession,
        lambda path: write_buckets(rows, path, key, count, **options),
        _SCOPE.get(),
    )
    return read_bucketed(rows.sparkSession, folder, rows.schema, key, count)


def write_with_metric(
    rows: DataFrame, metric: Column, write: Callable[[DataFrame], Written]
) -> tuple[Written, Any]:
    """Return the result of ``write(rows)`` and the aggregate ``metric`` (0 if null), observed without an extra job."""
    observation = Observation()
    result = write(rows.observe(observation, metric.alias("measure")))
    return result, observation.get["measure"] or 0


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    return write_with_metric(rows, metric, materialize)


def build_and_materialize(build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build``, then immediately delete its intermediate scratch files."""
    outer_scope = _SCOPE.get()
    with scratch_scope():
        return _write_and_read(build(), outer_scope)


def _write_and_read(rows: DataFrame, scope: ExitStack | None) -> DataFrame:
    folder = _write_to_managed_folder(rows.sparkSession, rows.write.parquet, scope)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def _write_to_managed_folder(
    spark: SparkSession, write: Callable[[str], None], scope: ExitStack | None
) -> str:
    folder = ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/voltmart")
    if scope:
        scope.callback(folder.remove)
    write(folder.qualified())
    if not scope:
        folder.remove_at_exit()
    return folder.qualified()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this context on exit, so that micro-batches do not leak scratch files."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield
