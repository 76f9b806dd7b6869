"""Detect benchmark items in documents to keep evaluation data out of the training set.

Each sliding window of a document is compared with items of the same word count. The window's SimHash
is looked up in a multi-index of item fingerprints, and every candidate within the Hamming radius is
verified by the exact weighted Jaccard similarity of the shingles. Shingles are weighted by word
length, so runs of short common words contribute least.

Fingerprinting every window at every item length would cost one pass per length. A bitmap of the items'
shingles is therefore used to prune windows that provably cannot pass verification, without affecting results.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    slices_by_size,
)
from voltmart.llm.bags import jaccard
from voltmart.llm.corpus import sanitise_text
from voltmart.llm.simhash import HammingIndex, compute_fingerprints, hamming_radius_for
from voltmart.llm.tasks import apply_text_udf, ship_package_to_executors
from voltmart.llm.words import Words
from voltmart.sources.scratch import materialize, materialize_with_metric

MAX_WEIGHTED_WORD_LENGTH = 12
_WINDOWS_PER_BATCH = 2**16
_MATCHES_SCHEMA = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Benchmark matching settings. By default, the Hamming ``radius`` is derived from ``threshold``.

    Each broadcast index covers at most about ``index_bytes`` of items. A larger benchmark is split into
    shards, each matched in its own pass over the corpus, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int | None = None
    index_bytes: int = 2**24


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add ``benchmark_matches``, the ``benchmark`` items (``item_id``, ``text``) found anywhere in each text.

    Each match holds the ``item_id`` and the ``similarity``, ``first_word`` and ``n_words`` of the item's best
    window (the earliest on ties). Matches are sorted by descending similarity, then ascending id. Verbatim
    occurrences are always found, regardless of case and punctuation. Documents are not shuffled.

    An item shorter than one shingle only matches a document with the same words, and an item with no words
    never matches. Null texts, empty texts and an empty benchmark produce no matches. All rows are
    preserved, including duplicates, and an existing ``benchmark_matches`` column is overwritten.
    """
    matches_col = F.col("benchmark_matches")

    def merge_shard_matches(df: DataFrame, matches: Column) -> DataFrame:
        sortable = F.transform(
            F.concat(matches_col, matches),
            lambda x: F.struct(-x["similarity"], x.alias("match")),
        )
        return df.withColumn("benchmark_matches", F.sort_array(sortable)["match"])

    def is_best_match_for_item(match: Column, index: Column) -> Column:
        return ~F.exists(
            F.slice(matches_col, 1, index),
            lambda prior: prior["item_id"].eqNullSafe(match["item_id"]),
        )

    matched = _apply_per_benchmark_shard(
        docs.withColumn("benchmark_matches", F.array()),
        benchmark,
        settings,
        merge_shard_matches,
    )
    return matched.withColumn(
        "benchmark_matches", F.filter(matches_col, is_best_match_for_item)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows in which :func:`with_benchmark_matches` finds a match, leaving the rest unchanged."""
    return _apply_per_benchmark_shard(
        docs, benchmark, settings, lambda df, matches: df.where(F.size(matches) == 0)
    )


def _apply_per_benchmark_shard(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    apply_matches: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Call ``apply_matches`` per benchmark shard, materializing in between so each task holds only one index."""
    spark = benchmark.sparkSession
    ship_package_to_executors(spark)
    items = benchmark.select(F.col("item_id").cast("long"), sanitise_text()).distinct()
    items, total_bytes = materialize_with_metric(
        items, F.sum(F.octet_length("text") + 8)
    )
    num_shards = total_bytes // settings.index_bytes + 1

    def match_shard(shard: int) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        index = spark.sparkContext.broadcast(BenchmarkIndex(shard_items, settings))
        return apply_text_udf(
            spark, lambda texts: index.value.matches(texts), _MATCHES_SCHEMA
        )

    for shard in range(num_shards):
        docs = apply_matches(materialize(docs) if shard else docs, match_shard(shard))
    return docs


class Shingles(NamedTuple):
    """Weighted shingles for a batch of texts, flattened in word order with per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "Shingles":
        weights = words.fold(np.minimum(words.lengths, MAX_WEIGHTED_WORD_LENGTH), size)
        return cls(
            words.shingles(size),
            np.maximum(weights, 1),
            lengths_to_offsets(words.shingle_counts(size)),
        )

    def bag(self, start: int, end: int) -> Counter:
        return Counter(
            zip(
                self.hashes[start:end].tolist(),
                self.weights[start:end].tolist(),
                strict=True,
            )
        )


class BenchmarkIndex:
    """Index of benchmark items: fingerprints by length, shingles for verification and a bitmap for pruning."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings):
        words = Words.of(items["text"].combine_chunks())
        self._settings = settings
        self._shingles = Shingles.of(words, settings.shingle_words)
        hashes, weights, offsets = self._shingles
        non_empty = np.flatnonzero(words.counts)
        self._ids = items["item_id"].take(non_empty).to_pylist()
        self._word_counts = words.counts[non_empty].tolist()
        self._starts = offsets[non_empty]
        self._ends = offsets[non_empty + 1]

        lengths = self._ends - self._starts
        fingerprints = np.zeros(len(non_empty), np.uint64)
        for batch in slices_by_size(lengths, _WINDOWS_PER_BATCH):
            fingerprints[batch] = compute_fingerprints(
                hashes, weights, self._starts[batch], self._ends[batch]
            )
        radius = (
            hamming_radius_for(settings.threshold)
            if settings.radius is None
            else settings.radius
        )
        self._index = HammingIndex(fingerprints, lengths, radius)
        self._lengths = np.unique(lengths)

        self._bitmap = np.zeros(4 << len(hashes).bit_length(), np.uint8)
        np.bitwise_or.at(self._bitmap, *self._bits_of(hashes))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching window of every benchmark item found in each text."""
        shingles = Shingles.of(Words.of(texts), self._settings.shingle_words)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for starts, ends in self._windows(shingles):
            windows, items = self._index.search(
                compute_fingerprints(*shingles[:2], starts, ends), ends - starts
            )
            rows = np.searchsorted(shingles.offsets, starts[windows], "right") - 1
            for row, start, end, item in zip(
                rows, starts[windows], ends[windows], items, strict=True
            ):
                similarity = self._similarity(shingles.bag(start, end), item)
                item_id = self._ids[item]
                if (
                    similarity >= self._settings.threshold
                    and similarity > best_matches[row].get(item_id, (None, 0))[1]
                ):
                    best_matches[row][item_id] = (
                        item_id,
                        similarity,
                        start - shingles.offsets[row],
                        self._word_counts[item],
                    )
        return pa.array(
            [list(row_matches.values()) for row_matches in best_matches],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    def _similarity(self, window_bag: Counter, item: int) -> float:
        item_bag = self._shingles.bag(self._starts[item], self._ends[item])
        bags = window_bag & item_bag, window_bag, item_bag
        return jaccard(
            *(sum(weight * count for (_, weight), count in bag.items()) for bag in bags)
        )

    def _bits_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3 & len(self._bitmap) - 1).view(np.int64), 1 << (
            hashes.astype(np.uint8) & 7
        )

    def _windows(self, shingles: Shingles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item-length windows in start order, pruning those with too little weight in the bitmap to match."""
        if not len(self._lengths):
            return
        byte_indices, bit_masks = self._bits_of(shingles.hashes)
        in_bitmap = self._bitmap[byte_indices] & bit_masks != 0
        min_length = self._lengths[0]
        # This prefix sum decreases over a window iff its weighted bitmap hit rate is below the rounded-down threshold.
        prefix_sums = lengths_to_offsets(
            shingles.weights
            * (1024 * in_bitmap - math.floor(1024 * self._settings.threshold))
        )
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
        candidate_starts = np.flatnonzero(
            suffix_max[min_length:] >= prefix_sums[:-min_length]
        )
        max_lengths = (
            shingles.offsets[
                np.searchsorted(shingles.offsets, candidate_starts, "right")
            ]
            - candidate_starts
        )
        window_counts = np.searchsorted(self._lengths, max_lengths, "right")
        for batch in slices_by_size(window_counts, _WINDOWS_PER_BATCH):
            starts = candidate_starts[batch][owners(window_counts[batch])]
            ends = starts + self._lengths[concat_ranges(0, window_counts[batch])]
            if (is_candidate := prefix_sums[ends] >= prefix_sums[starts]).any():
                yield starts[is_candidate], ends[is_candidate]
