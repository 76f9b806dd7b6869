"""Group the suffixes of a corpus into pieces that can be sorted one bucket at a time.

Only the first ``match_bytes`` bytes of a suffix, its window, are compared. A window's anchor is its
minimizer, the smallest hash of its fixed-length substrings, so equal windows have the same anchor and
map to the same bucket. Consecutive windows usually share an anchor and are shuffled as one contiguous
piece of text, which costs about four bytes per suffix instead of a full window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from voltmart.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    changes,
    sliding_uint64,
    owners,
    concat_ranges,
    runs,
    mix64,
    slices_by_size,
)
from voltmart.llm.deep_shallow import SuffixArray, sort_suffixes

# Byte range ``[start, end)`` of a document. ``variant`` distinguishes different texts with the same id.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_HASHED_AT_ONCE, _SORTED_AT_ONCE = 2**15, 2**17


@dataclass(frozen=True)
class PieceFormat:
    """Splits texts into pieces, stored as ``dtype`` records, and finds duplicates among them."""

    match_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return max(2 * self.match_bytes // 5, 8)

    @property
    def most_windows(self) -> int:
        return self.match_bytes - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.most_windows + self.match_bytes - 1

    @property
    def dtype(self) -> np.dtype:
        location_fields = [
            ("doc_id", "<i8"),
            ("variant", "<i4"),
            ("start", "<i4"),
            ("windows", "<i4"),
        ]
        return np.dtype(
            [
                *location_fields,
                ("bucket", "<u4"),
                ("tag", "<u4"),
                ("bytes", f"V{self.width}"),
            ]
        )

    def cut(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into pieces that cover every window exactly once.

        Returns each piece's start offset in ``texts.data``, window count and anchor.
        """
        anchor_runs = [
            self._anchor_runs(texts.data, offset)
            for offset in range(0, len(texts.data) + 1, _HASHED_AT_ONCE)
        ]
        run_starts, anchors = (
            np.concatenate(column) for column in zip(*anchor_runs, strict=True)
        )
        is_new_anchor = changes(anchors)
        run_starts = run_starts[is_new_anchor]
        anchors = anchors[is_new_anchor]

        bounds = np.sort(np.concatenate([run_starts, texts.offsets]))
        starts = bounds[:-1][np.diff(bounds) > 0]
        ends = bounds[1:][np.diff(bounds) > 0]
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        ends = np.minimum(ends, text_ends - self.match_bytes + 1)
        piece_counts = -(np.minimum(starts - ends, 0) // self.most_windows)
        anchors = mix64(
            anchors[np.searchsorted(run_starts, starts[piece_counts > 0], "right") - 1]
        )
        starts = (
            np.repeat(starts, piece_counts)
            + concat_ranges(0, piece_counts) * self.most_windows
        )
        window_counts = np.minimum(
            np.repeat(ends, piece_counts) - starts, self.most_windows
        )
        return starts, window_counts, np.repeat(anchors, piece_counts[piece_counts > 0])

    def read(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Build piece records with the ``windows`` and zero-padded ``bytes`` fields populated."""
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )[starts]
        rows *= np.tri(self.width, dtype=np.uint8)[window_counts + self.match_bytes - 2]
        pieces = np.zeros(len(starts), self.dtype)
        pieces["windows"], pieces["bytes"] = (
            window_counts,
            rows.view(self.dtype["bytes"])[:, 0],
        )
        return pieces

    def single_windows(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode pieces into one piece per window, and return them with content hashes to use as anchors."""
        piece_idx = owners(pieces["windows"])
        window_offsets = concat_ranges(0, pieces["windows"])
        data = _piece_bytes(pieces)
        starts = piece_idx * self.width + window_offsets
        window_pieces = self.read(data, starts, np.ones_like(starts))
        window_pieces["doc_id"], window_pieces["variant"] = (
            pieces["doc_id"][piece_idx],
            pieces["variant"][piece_idx],
        )
        window_pieces["start"] = pieces["start"][piece_idx] + window_offsets
        return window_pieces, mix64(_string_hashes(data, self.match_bytes)[starts])

    def without_copies(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pieces by sorting on their full content.

        Returns the pieces not found in an earlier document, and the spans of those that were. Every window
        of a dropped piece is a duplicate, so the earlier piece represents it in later stages.
        """
        indices, anchor_keys = _find_shared_anchors(pieces)
        candidates = pieces.take(indices)
        starts = np.arange(len(candidates)) * self.width
        lengths = candidates["windows"] + self.match_bytes - 1
        suffixes = sort_suffixes(
            _piece_bytes(candidates), starts, starts + lengths, anchor_keys
        )
        duplicate_idx = _find_duplicate_suffixes(suffixes, candidates["doc_id"])

        keep_mask = np.ones(len(pieces), bool)
        keep_mask[indices[duplicate_idx]] = False
        # Duplicate input rows produce identical pieces at the same location; keep only one.
        location_keys = [
            candidates[name] for name in ("windows", "start", "variant", "doc_id")
        ]
        order = np.lexsort(location_keys)
        keep_mask[
            indices[order[~changes(*(column[order] for column in location_keys))]]
        ] = False
        return pieces.compress(keep_mask), _build_spans(
            candidates, duplicate_idx, 0, lengths[duplicate_idx]
        )

    def repeated_spans(self, pieces: np.ndarray) -> Iterator[np.ndarray]:
        """Sort suffixes that share an anchor and yield the spans of windows that also occur in an earlier document."""
        indices, anchor_keys = _find_shared_anchors(pieces)
        group_starts, group_sizes = runs(changes(anchor_keys))
        for chunk in slices_by_size(
            group_sizes * (self.most_windows // 2 + 1), _SORTED_AT_ONCE
        ):
            selected = concat_ranges(group_starts[chunk], group_sizes[chunk])
            candidates = pieces.take(indices[selected])
            piece_idx = owners(candidates["windows"])
            window_offsets = concat_ranges(0, candidates["windows"])
            starts = piece_idx * self.width + window_offsets
            suffixes = sort_suffixes(
                _piece_bytes(candidates),
                starts,
                starts + self.match_bytes,
                anchor_keys[selected][piece_idx],
            )
            duplicate_idx = np.sort(
                _find_duplicate_suffixes(suffixes, candidates["doc_id"][piece_idx])
            )
            run_starts, run_lengths = runs(
                changes(
                    duplicate_idx - np.arange(len(duplicate_idx)),
                    piece_idx[duplicate_idx],
                )
            )
            duplicate_idx = duplicate_idx[run_starts]
            yield _build_spans(
                candidates,
                piece_idx[duplicate_idx],
                window_offsets[duplicate_idx],
                run_lengths + self.match_bytes - 1,
            )

    def _anchor_runs(
        self, data: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and anchor of each run of same-anchor windows in the chunk at ``offset``."""
        min_hashes = _string_hashes(
            data[offset : offset + _HASHED_AT_ONCE + self.match_bytes - 1],
            self.anchor_bytes,
        )
        num_covered = 1
        while num_covered < self.most_windows:
            step = min(num_covered, self.most_windows - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step
        run_starts = np.flatnonzero(changes(min_hashes))
        return offset + run_starts, min_hashes[run_starts]


def pack(records: np.ndarray) -> bytes:
    """Compress records column by column, to about a third of their size in Spark's row-based shuffle format."""
    compressor = zstandard.ZstdCompressor(level=1)
    return b"".join(
        compressor.compress(records[name].tobytes())
        for name in records.dtype.names
        if len(records)
    )


def unpack(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    buffers = [
        decompressor.decompressobj(read_across_frames=True).decompress(block)
        for block in blocks
        if block
    ]
    records = np.empty(sum(map(len, buffers)) // dtype.itemsize, dtype)
    start = 0
    for buffer in buffers:
        count = len(buffer) // dtype.itemsize
        for name, (field_dtype, offset) in dtype.fields.items():
            records[name][start : start + count] = np.frombuffer(
                buffer, field_dtype, count, offset * count
            )
        start += count
    return records


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans, and return them sorted by document and start offset."""
    spans = spans.take(
        np.lexsort([spans[name] for name in ("start", "variant", "doc_id")])
    )
    doc_offsets = np.cumsum(changes(spans["doc_id"], spans["variant"])) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    run_starts, run_lengths = runs(
        doc_offsets + spans["start"] > np.concatenate([[0], running_max_end])[:-1]
    )
    merged = spans.take(run_starts)
    merged["end"] = (
        running_max_end[run_starts + run_lengths - 1] - doc_offsets[run_starts]
    )
    return merged


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. ``length`` must be at least 8."""
    chunk_hashes = mix64(sliding_uint64(data).copy())
    count = max(len(data) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += chunk_hashes[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    return hashes


def _piece_bytes(pieces: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(pieces["bytes"]).view(np.uint8)


def _find_shared_anchors(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and anchor keys of pieces that share an anchor, ordered by key (the first sort level)."""
    keys = pieces["bucket"].astype(np.uint64) << 32 | pieces["tag"]
    order = np.argsort(keys)
    _, group_sizes = runs(changes(keys[order]))
    indices = order[np.repeat(group_sizes > 1, group_sizes)]
    return indices, keys[indices]


def _find_duplicate_suffixes(suffixes: SuffixArray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes that also occur in a document with a smaller id."""
    run_starts, run_lengths = runs(suffixes.differs)
    suffix_doc_ids = doc_ids[suffixes.order]
    return suffixes.order[
        suffix_doc_ids
        > np.repeat(np.minimum.reduceat(suffix_doc_ids, run_starts), run_lengths)
    ]


def _build_spans(
    pieces: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray,
) -> np.ndarray:
    spans = np.empty(len(indices), SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = (
        pieces["doc_id"][indices],
        pieces["variant"][indices],
    )
    spans["start"] = pieces["start"][indices] + offsets
    spans["end"] = spans["start"] + lengths
    return spans
