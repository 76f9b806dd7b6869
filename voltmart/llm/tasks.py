"""Helpers for running this package's Python code on executors, in batches of similar byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.arrays import lengths_to_offsets, slices_by_size
from voltmart.llm.corpus import sanitise_text
from voltmart.sources.filesystem import ManagedFolder, SharedPath
from voltmart.sources.scratch import get_checkpoint_dir

# Small enough for a batch's working arrays to fit in the CPU cache.
BATCH_BYTES = 2**19

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_path.relative_to(package_dir.parent).as_posix(),
                source_path.read_bytes(),
            )
    staging_dir = ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/voltmart")
    archive_path = SharedPath(
        spark, f"{staging_dir.qualified()}/voltmart-{uuid4().hex}.zip"
    )
    archive_path.create(archive.getvalue())
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile(archive_path.uri())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over Arrow batches of ``df``, each with about ``batch_bytes`` in its ``text`` column."""
    ship_package_to_executors(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"], batch_bytes):
                yield from func(batch[chunk])

    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as a scalar Arrow UDF.

    ``func`` receives about ``batch_bytes`` of text per call and never receives nulls.
    """
    ship_package_to_executors(spark)

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slice_by_bytes(texts, batch_bytes)]
        )

    return apply_in_batches(sanitise_text())


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    # Add a fixed per-row overhead to limit the row count in batches of very short texts.
    return slices_by_size(pc.binary_length(texts).to_numpy() + 64, max_bytes)
