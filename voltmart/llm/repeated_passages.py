"""Exact substring deduplication using a corpus-wide suffix array, keeping each passage in its earliest document.

The suffix array is built in bounded-size buckets (:mod:`voltmart.llm.suffix_pieces`), each using
deep-shallow sorting (:mod:`voltmart.llm.deep_shallow`). Hashes are only used for bucketing; passages
are always compared byte for byte.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.arrays import (
    Texts,
    changes,
    lengths_to_offsets,
    owners,
    runs,
    mix64,
    slices_by_size,
)
from voltmart.llm.suffix_pieces import (
    SPAN_DTYPE,
    PieceFormat,
    merge_spans,
    pack,
    unpack,
)
from voltmart.llm.tasks import to_list_array, map_texts
from voltmart.operators.joins import union_all
from voltmart.session import changed_setting
from voltmart.sources.scratch import materialize, materialize_with_metric

# Maximum number of skewed anchors to redistribute across all buckets. Caps the broadcast at 8 MiB.
MAX_HOT_ANCHORS = 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_EDGES_DDL = "doc_id bigint, variant int, edges array<int>"
_BLOCK_DDL = "group int, pieces binary, spans binary"
_BLOCK_SCHEMA = pa.schema(
    {"group": pa.int32(), "pieces": pa.binary(), "spans": pa.binary()}
)


@dataclass(frozen=True)
class SuffixSortSettings:
    """Tuning options for the distributed suffix sort. They do not affect the result.

    Each task sorts ``bucket_suffixes`` suffixes at a time. Anchors are split across ``passes`` passes to
    limit shuffle disk usage. A task partitions its suffixes into at most ``fan_out`` blocks, which keeps
    them large enough to compress well; higher bucket counts require multiple shuffle hops.
    """

    bucket_suffixes: int = 2**22
    passes: int = 3
    fan_out: int = 512


def remove_repeated_passages(
    docs: DataFrame,
    match_bytes: int = 50,
    settings: SuffixSortSettings = SuffixSortSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it is part of a ``match_bytes``-byte substring that also occurs
    in a document with a smaller id. Substrings never cross document boundaries and are matched against the
    original input. Spans are maximal, sorted and end-exclusive. They may split a multi-byte character,
    so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    if match_bytes < 8:
        raise ValueError("match_bytes must be 8 or more")
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash(text).alias("variant"), text.alias("text")
    )
    spans = _find_spans(
        texts.where("doc_id IS NOT NULL"), PieceFormat(match_bytes), settings
    )
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.flatten(F.collect_list("edges")).alias("edges")
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    return map_texts(
        texts.join(spans_by_doc, ["doc_id", "variant"], "left"), _remove_spans, schema
    )


def _find_spans(
    texts: DataFrame, layout: PieceFormat, settings: SuffixSortSettings
) -> DataFrame:
    """Return duplicate spans as rows of ``doc_id``, ``variant`` and ``edges`` (alternating start and end offsets).

    A document's spans may be split across multiple rows.
    """
    spark = texts.sparkSession
    num_suffixes, hot_anchors = _estimate_suffix_distribution(texts, layout, settings)
    num_buckets = max(num_suffixes / settings.passes / settings.bucket_suffixes, 2)
    num_hops = math.ceil(math.log(num_buckets, settings.fan_out))
    fan_out = min(
        math.ceil(
            max(num_buckets, spark.sparkContext.defaultParallelism) ** (1 / num_hops)
        ),
        settings.fan_out,
    )
    sorter = _BucketSort(
        layout, settings, fan_out, num_hops, spark.sparkContext.broadcast(hot_anchors)
    )

    def run_pass(pass_index: int) -> DataFrame:
        blocks = map_texts(
            texts,
            partial(sorter.start, pass_index),
            _BLOCK_DDL,
            settings.bucket_suffixes,
        )
        for hop in range(1, num_hops):
            blocks = _apply_per_group(
                blocks, fan_out**num_hops, partial(sorter.forward, hop), _BLOCK_DDL
            )
        blocks = _apply_per_group(blocks, fan_out**num_hops, sorter.finish, _BLOCK_DDL)
        return materialize(
            _apply_per_group(
                blocks, fan_out**num_hops, _group_spans_by_document, _EDGES_DDL
            )
        )

    with changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return union_all(
            [run_pass(pass_index) for pass_index in range(settings.passes)]
        )


def _apply_per_group(
    blocks: DataFrame,
    num_groups: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups are similar in size, so they are partitioned round-robin, not by hash."""

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group))

    num_partitions = min(
        num_groups, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        blocks.repartitionById(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(process_group, schema)
    )


def _estimate_suffix_distribution(
    texts: DataFrame, layout: PieceFormat, settings: SuffixSortSettings
) -> tuple[int, np.ndarray]:
    """Estimate the total suffix count and find the hot anchors that would skew a bucket.

    Both come from sampling every n-th piece. They only affect load balancing, not the result.
    """
    stride = max(settings.bucket_suffixes // 2**12, 1)

    def sample_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, window_counts, anchors = layout.cut(Texts.of(batch["text"]))
        yield pa.record_batch(
            {
                "anchor": anchors[::stride].astype(np.int64),
                "suffixes": window_counts[::stride] * stride,
            }
        )

    sample = map_texts(
        texts.select("text"), sample_pieces, "anchor bigint, suffixes bigint"
    )
    counts = sample.groupBy("anchor").agg(F.sum("suffixes").alias("suffixes"))
    counts, total = materialize_with_metric(counts, F.sum("suffixes"))
    hot_anchors = (
        counts.where(F.col("suffixes") > settings.bucket_suffixes // 8)
        .orderBy(F.desc("suffixes"))
        .limit(MAX_HOT_ANCHORS)
    )
    return total, np.sort(hot_anchors.toArrow()["anchor"].to_numpy().astype(np.uint64))


@dataclass(frozen=True)
class _BucketSort:
    """Executor-side stages of the distributed suffix sort.

    Pieces are radix-partitioned into ``ways ** hops`` groups, one digit of the group id per shuffle hop.
    They are deduplicated before each hop, so a group receives a passage only once per sender, regardless
    of how many documents contain it. Spans found along the way are forwarded to the final stage.
    """

    layout: PieceFormat
    settings: SuffixSortSettings
    ways: int
    hops: int
    hot_anchors: Broadcast

    def start(self, pass_index: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = Texts.of(batch["text"])
        starts, window_counts, anchors = self.layout.cut(texts)
        selected = np.flatnonzero(mix64(anchors) % self.settings.passes == pass_index)
        for chunk in slices_by_size(
            window_counts[selected], self.settings.bucket_suffixes
        ):
            indices = selected[chunk]
            pieces = self._addressed(
                self.layout.read(texts.data, starts[indices], window_counts[indices]),
                anchors[indices],
            )
            row_idx = np.searchsorted(texts.offsets, starts[indices], "right") - 1
            pieces["doc_id"], pieces["variant"] = (
                batch["doc_id"].to_numpy()[row_idx],
                batch["variant"].to_numpy()[row_idx],
            )
            pieces["start"] = starts[indices] - texts.offsets[row_idx]
            initial_group = (
                hash((int(pieces["doc_id"][0]), int(anchors[indices].sum())))
                % self.ways**self.hops
            )
            yield self._deal(
                *self._spread_hot(pieces, anchors[indices]), initial_group, 0
            )

    def forward(self, hop: int, blocks: pa.Table) -> pa.RecordBatch:
        return self._deal(*self._unpacked(blocks), blocks["group"][0].as_py(), hop)

    def finish(self, blocks: pa.Table) -> pa.RecordBatch:
        """Sort one bucket and partition its duplicate spans by document.

        A repeated passage produces short spans in many buckets, so one more shuffle is used to merge
        them before they are expanded into Spark rows.
        """
        pieces, spans = self._unpacked(blocks)
        pieces, duplicate_spans = self.layout.without_copies(pieces)
        spans = merge_spans(
            np.concatenate(
                [spans, duplicate_spans, *self.layout.repeated_spans(pieces)]
            )
        )
        span_partitions = self._split(spans, mix64(spans["doc_id"].astype(np.uint64)))
        return self._blocks(
            blocks["group"][0].as_py(), 0, [pieces[:0]] * self.ways, span_partitions
        )

    def _addressed(self, pieces: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        pieces["bucket"], pieces["tag"] = (
            anchors >> 32
        ) % self.ways**self.hops, anchors & 0xFFFFFFFF
        return pieces

    def _spread_hot(
        self, pieces: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mitigate skew by bucketing the windows of hot anchors on a hash of their full content."""
        hot_anchors = self.hot_anchors.value
        is_hot = np.searchsorted(hot_anchors, anchors, "right") > np.searchsorted(
            hot_anchors, anchors
        )
        hot_pieces, duplicate_spans = self.layout.without_copies(
            pieces.compress(is_hot)
        )
        window_pieces = self._addressed(*self.layout.single_windows(hot_pieces))
        return (
            np.concatenate([pieces.compress(~is_hot), window_pieces]),
            duplicate_spans,
        )

    def _deal(
        self, pieces: np.ndarray, spans: np.ndarray, group_id: int, hop: int
    ) -> pa.RecordBatch:
        pieces, duplicate_spans = self.layout.without_copies(pieces)
        span_partitions = np.array_split(
            merge_spans(np.concatenate([spans, duplicate_spans])), self.ways
        )
        return self._blocks(
            group_id,
            hop,
            self._split(pieces, pieces["bucket"] // self.ways**hop),
            span_partitions,
        )

    def _split(self, records: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        partition_ids = (keys % self.ways).astype(np.int64)
        ends = np.cumsum(np.bincount(partition_ids, minlength=self.ways))
        return np.split(
            records.take(np.argsort(partition_ids, kind="stable")), ends[:-1]
        )

    def _blocks(
        self, group_id: int, hop: int, pieces: list[np.ndarray], spans: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Serialize one block per target group. Targets match ``group_id`` in every digit except this hop's."""
        place_value = self.ways**hop
        target_groups = (
            group_id
            + (np.arange(self.ways) - group_id // place_value % self.ways) * place_value
        )
        return pa.record_batch(
            [target_groups, list(map(pack, pieces)), list(map(pack, spans))],
            schema=_BLOCK_SCHEMA,
        )

    def _unpacked(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return unpack(blocks["pieces"].to_pylist(), self.layout.dtype), unpack(
            blocks["spans"].to_pylist(), SPAN_DTYPE
        )


def _group_spans_by_document(blocks: pa.Table) -> pa.RecordBatch:
    spans = merge_spans(unpack(blocks["spans"].to_pylist(), SPAN_DTYPE))
    doc_starts, span_counts = runs(changes(spans["doc_id"], spans["variant"]))
    edges = to_list_array(
        np.column_stack([spans["start"], spans["end"]]).reshape(-1), 2 * span_counts
    )
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"][doc_starts],
            "variant": spans["variant"][doc_starts],
            "edges": edges,
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    (data, offsets), edges = (
        Texts.of(batch["text"]),
        batch["edges"].flatten().to_numpy(),
    )
    spans = np.zeros(len(edges) // 2, SPAN_DTYPE)
    spans["doc_id"] = owners(
        batch["edges"].value_lengths().fill_null(0).to_numpy() // 2
    )
    spans["start"], spans["end"] = edges[::2], edges[1::2]
    spans = merge_spans(spans)

    row_idx = spans["doc_id"]
    starts = spans["start"].copy()
    ends = spans["end"].copy()
    bounds = np.concatenate(
        [
            [0],
            np.column_stack(
                [offsets[row_idx] + starts, offsets[row_idx] + ends]
            ).ravel(),
            [len(data)],
        ]
    )
    kept_bytes = data[np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))]
    span_counts = np.bincount(row_idx, minlength=len(batch))
    kept_offsets = (
        offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)]
    ).astype(np.int32)
    kept = pa.Array.from_buffers(
        pa.binary(),
        len(batch),
        [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
    )
    removed = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_counts
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": removed,
            "kept": kept,
        }
    )
