"""Represent texts as bags (multisets) of word shingles and compute their exact weighted Jaccard similarity."""

from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voltmart.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs,
)
from voltmart.llm.words import Words


class Bags(NamedTuple):
    """Non-empty multisets. Bag ``i`` is ``elements[offsets[i]:offsets[i + 1]]``, sorted and including duplicates."""

    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        words = Words.of(texts)
        elements = words.shingles(shingle_size)
        offsets = lengths_to_offsets(words.shingle_counts(shingle_size))
        for start, end in pairwise(offsets.tolist()):
            elements[start:end].sort()
        return cls(elements, offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each bag."""
        return [
            blake2b(bag, digest_size=16).digest()
            for bag in np.split(self.elements, self.offsets[1:-1])
        ]

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, value and count of each distinct element in each bag."""
        bag_idx = owners(self.sizes)
        run_starts, counts = runs(changes(self.elements, bag_idx))
        return bag_idx[run_starts], self.elements[run_starts], counts

    def as_sets(self) -> np.ndarray:
        """Give each repeat of an element a distinct value, so that bag overlap reduces to set intersection."""
        _, _, counts = self.weighted()
        return self.elements + concat_ranges(0, counts).astype(np.uint64) * GOLDEN_GAMMA


def jaccard(overlap, left_size, right_size):
    """Compute weighted Jaccard similarity (sum of minima over sum of maxima) for scalars, arrays or columns."""
    return overlap / (left_size + right_size - overlap)


def compute_paired_similarities(left: Bags, right: Bags) -> np.ndarray:
    """Compute the similarity of each bag in ``left`` to the bag at the same index in ``right``."""
    pairs = zip(
        *(np.split(bags.as_sets(), bags.offsets[1:-1]) for bags in (left, right)),
        strict=True
    )
    overlaps = np.array(
        [
            len(np.intersect1d(left_set, right_set, assume_unique=True))
            for left_set, right_set in pairs
        ]
    )
    return jaccard(overlaps, left.sizes, right.sizes)


def find_spanning_edges(
    bags: Bags, labels: np.ndarray, probes: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return a minimal set of edges connecting each probe's label to the labels of all bags similar to it.

    Bags with the same label are already connected and are not compared. Overlaps are counted with an
    inverted index, and probes that share too few elements to reach the threshold are skipped.
    """
    labels = labels.copy()
    sizes = bags.sizes
    edges = []
    _, element_ids, doc_freqs = np.unique(
        bags.as_sets(), return_inverse=True, return_counts=True
    )
    postings = owners(sizes)[np.argsort(element_ids)]
    starts = lengths_to_offsets(doc_freqs)
    shared_counts = np.add.reduceat(
        doc_freqs[element_ids] > 1, bags.offsets[:-1], dtype=np.int64
    )
    for probe in probes[shared_counts[probes] / sizes[probes] >= threshold]:
        upper_bounds = jaccard(
            np.minimum(shared_counts, shared_counts[probe]), sizes, sizes[probe]
        )
        if not np.any((upper_bounds >= threshold) & (labels != labels[probe])):
            continue
        lookup_ids = element_ids[bags.offsets[probe] : bags.offsets[probe + 1]]
        overlaps = np.bincount(
            postings[concat_ranges(starts[lookup_ids], doc_freqs[lookup_ids])],
            minlength=len(sizes),
        )
        matched_labels = np.unique(
            labels[jaccard(overlaps, sizes, sizes[probe]) >= threshold]
        )
        edges += [(int(matched_labels[0]), int(label)) for label in matched_labels[1:]]
        labels[np.isin(labels, matched_labels)] = matched_labels[0]
    return edges
