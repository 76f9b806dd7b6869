"""SimHash fingerprints for windows of weighted shingles, and an index for exact Hamming distance search."""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np

from voltmart.llm.arrays import owners, concat_ranges, slices_by_size

FINGERPRINT_BITS = 64
_PROBE_BATCH_SIZE = 2**18


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of shingles by a weighted majority vote per bit (Charikar, 2002).

    Prefix sums over the shingles covered by any window make the cost per window independent of its length.
    """
    min_start = starts.min()
    span_length = ends.max() - min_start + 1
    is_covered = (
        np.cumsum(
            np.bincount(starts - min_start, minlength=span_length)
            - np.bincount(ends - min_start, minlength=span_length)
        )
        > 0
    )
    covered_idx = min_start + np.flatnonzero(is_covered)
    bits = (
        np.unpackbits(hashes[covered_idx].view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .view(np.int8)
    )
    votes = np.zeros((len(covered_idx) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[covered_idx, None].astype(np.int32),
        axis=0,
        out=votes[1:],
    )
    majority = (
        votes[np.searchsorted(covered_idx, ends)]
        - votes[np.searchsorted(covered_idx, starts)]
        > 0
    )
    return np.packbits(majority).view(np.uint64)


def hamming_radius_for(similarity: float) -> int:
    """Return the Hamming radius that gives about 99.9% recall for texts with the given Jaccard similarity."""
    flip_prob = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return math.ceil(
        FINGERPRINT_BITS * flip_prob
        + 3 * math.sqrt(FINGERPRINT_BITS * flip_prob * (1 - flip_prob))
    )


class HammingIndex:
    """Exact radius search within groups of fingerprints, using multi-index hashing (Norouzi et al., 2012).

    The bits are split into blocks, each with its own lookup table. Fingerprints within the radius differ
    by at most ``radius // num_blocks`` bits in at least one block, so probing every table up to that
    distance gives no false negatives.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        groups: np.ndarray,
        radius: int,
        num_blocks: int | None = None,
    ):
        num_blocks = num_blocks or _optimal_block_count(
            radius, len(fingerprints) / max(len(np.unique(groups)), 1)
        )
        bounds = np.linspace(0, FINGERPRINT_BITS, num_blocks + 1).astype(int)
        self._stored = fingerprints
        self._radius = radius
        self._block_radius = radius // num_blocks
        self._blocks = list(
            zip(bounds[:-1].tolist(), np.diff(bounds).tolist(), strict=True)
        )
        keys = [_block_keys(fingerprints, groups, *block) for block in self._blocks]
        self._tables = [
            (np.sort(block_keys), np.argsort(block_keys)) for block_keys in keys
        ]

    def search(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all same-group pairs within the radius."""
        matches = [np.empty(0, np.int64)]
        for query_idx, stored_idx in self._candidates(queries, groups):
            is_within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            matches.append(
                query_idx[is_within_radius] << 32 | stored_idx[is_within_radius]
            )
        pairs = np.unique(np.concatenate(matches))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _candidates(
        self, queries: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (shift, width), (keys, stored_idx) in zip(
            self._blocks, self._tables, strict=True
        ):
            flip_masks = _bit_flip_masks(width, self._block_radius)
            query_keys = _block_keys(queries, groups, shift, width)
            for chunk in slices_by_size(
                np.full(len(query_keys), len(flip_masks)), _PROBE_BATCH_SIZE
            ):
                probes = (query_keys[chunk, None] ^ flip_masks).reshape(-1)
                starts = np.searchsorted(keys, probes)
                counts = np.searchsorted(keys, probes, "right") - starts
                yield chunk.start + owners(counts) // len(flip_masks), stored_idx[
                    concat_ranges(starts, counts)
                ]


def _block_keys(
    fingerprints: np.ndarray, groups: np.ndarray, shift: int, width: int
) -> np.ndarray:
    return groups << width | (fingerprints >> shift & (1 << width) - 1).view(np.int64)


@cache
def _bit_flip_masks(width: int, most: int) -> np.ndarray:
    masks = np.arange(1 << width)
    return masks[np.bitwise_count(masks) <= most]


def _optimal_block_count(radius: int, group_size: float) -> int:
    """Return the block count with the lowest estimated search cost.

    Fewer, wider blocks need more probes, while narrower blocks produce more false positives.
    """

    def estimate_cost(num_blocks: int) -> float:
        width = FINGERPRINT_BITS // num_blocks
        num_probes = num_blocks * sum(
            math.comb(width, num_flips) for num_flips in range(radius // num_blocks + 1)
        )
        return num_probes * (1 + group_size / 2**width)

    return min(range(4, FINGERPRINT_BITS // 2 + 1), key=estimate_cost)
