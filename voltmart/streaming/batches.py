"""Helpers to start a streaming write to the lake and append its micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltmart.lake import Lake
from voltmart.sources.tables import Table


def start(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"10 minutes"``), or process available data and stop."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", lake.checkpoint(name)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def append_once(
    table: Table, batch_df: DataFrame, stream_name: str, batch_id: int
) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    marker_name = f"{stream_name}_batch"
    last_batch_id = table.mark(marker_name, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id} of {stream_name}, so its checkpoint was lost or replaced"
        )
    if batch_id > last_batch_id:
        table.append(batch_df, **{marker_name: batch_id})
