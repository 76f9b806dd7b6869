"""Encode each text as a bag of passages, with a fixed-length feature vector per passage."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voltmart.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    changes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
)
from voltmart.llm.words import Words

PASSAGE_BYTES = 512
WORD_BUCKETS = 128
# Byte frequencies, hashed word frequencies, then five repetition and length features.
FEATURES = 256 + WORD_BUCKETS + 5


class PassageBags(NamedTuple):
    """Passage features grouped by text: one ``features`` row per passage, ``counts[i] >= 1`` rows for text ``i``."""

    features: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "PassageBags":
        counts = self.counts[indices]
        return PassageBags(
            self.features[
                concat_ranges(lengths_to_offsets(self.counts)[indices], counts)
            ],
            counts,
        )


def encode_passages(column: pa.Array) -> PassageBags:
    """Split each full text into equal-length passages of at most ``PASSAGE_BYTES`` and compute their features."""
    texts, words = Texts.of(column), Words.of(column)
    counts = np.maximum(-(-np.diff(texts.offsets) // PASSAGE_BYTES), 1)
    n_bytes = np.diff(_passage_edges(texts.offsets, counts))
    n_words = np.diff(
        np.searchsorted(words.starts, _passage_edges(words.texts.offsets, counts))
    )

    passage_ids = owners(n_words)
    prev_hashes = np.where(changes(passage_ids), 0, np.roll(words.hashes, 1))
    word_stats = [
        np.bincount(passage_ids[words.hashes == prev_hashes], minlength=len(n_words)),
        _count_repeated_hashes(passage_ids, words.hashes, len(n_words)),
        _count_repeated_hashes(
            passage_ids, mix64(prev_hashes * GOLDEN_GAMMA + words.hashes), len(n_words)
        ),
        np.bincount(passage_ids, np.minimum(words.lengths, 20) / 20, len(n_words)),
    ]
    feature_columns = [
        _sqrt_frequencies(texts.data, n_bytes, 256),
        _sqrt_frequencies(
            (words.hashes % WORD_BUCKETS).view(np.int64), n_words, WORD_BUCKETS
        ),
        np.column_stack(word_stats) / np.maximum(n_words, 1)[:, None],
        n_bytes[:, None] / PASSAGE_BYTES,
    ]
    return PassageBags(np.hstack(feature_columns, dtype=np.float32), counts)


def _passage_edges(offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    text_ids = owners(counts)
    return np.append(
        offsets[text_ids]
        + np.diff(offsets)[text_ids] * concat_ranges(0, counts) // counts[text_ids],
        offsets[-1],
    )


def _sqrt_frequencies(values: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += values
    histograms = (
        np.bincount(flat_indices, minlength=len(sizes) * n_bins)
        .reshape(-1, n_bins)
        .astype(np.float32)
    )
    return np.sqrt(histograms / np.maximum(sizes, 1).astype(np.float32)[:, None])


def _count_repeated_hashes(
    passage_ids: np.ndarray, hashes: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count, per passage, the hashes that repeat an earlier hash in the same passage."""
    keys = np.sort(passage_ids << 32 | (hashes >> 32).view(np.int64))
    return np.bincount(keys[~changes(keys)] >> 32, minlength=n_passages)
