"""BagMinHash signatures, based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are discretised into levels. Shingle counts are integers, so each level is one count and no
rounding is needed. Each element has one Poisson process per level, seeded independently of the bag,
and a bag includes the levels up to that element's weight. Each point is assigned to one signature
component, which keeps its earliest point. Two bags match on a component if and only if the earliest
point of their union belongs to both, with probability equal to their weighted Jaccard similarity.

Levels are not sampled individually. One process covers a range of levels and is split in half only
while it has a point early enough to matter, so a weight of a million costs little more than a weight of 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from voltmart.llm.arrays import GOLDEN_GAMMA, owners, concat_ranges, mix64
from voltmart.llm.bags import Bags

_NO_POINT_SENTINEL = np.iinfo(np.uint64).max
# Salts for deriving independent random streams from one process's seed.
_LOWER_HALF, _UPPER_HALF, _COIN, _MARK = (np.uint64(salt) for salt in range(1, 5))
_POINTS_PER_BATCH = 2**16


class _Processes(NamedTuple):
    """Poisson processes over an element's levels ``low + 1`` to ``high``, each with its first arrival time."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, condition: np.ndarray) -> "_Processes":
        return _Processes(*(column[condition] for column in self))

    def halves(self) -> "_Processes":
        """Split each process in two. One half keeps the point; the other, being memoryless, restarts at that time."""
        mid = (self.low + self.high) // 2
        in_lower = mix64(self.seed ^ _COIN) & 1 == 0
        seed = mix64(np.concatenate([self.seed ^ _LOWER_HALF, self.seed ^ _UPPER_HALF]))
        low = np.concatenate([self.low, mid])
        high = np.concatenate([mid, self.high])
        time = np.tile(self.time, 2) + np.concatenate(
            [~in_lower, in_lower]
        ) * _sample_exponential(seed) / (high - low)
        return _Processes(
            np.tile(self.bag, 2), np.tile(self.weight, 2), low, high, seed, time
        )


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of ``size`` components per bag. Each component is the 32-bit hash of its earliest point."""
    bag_idx, element, weight = bags.weighted()
    earliest = np.full((len(bags.sizes), size), _NO_POINT_SENTINEL)
    # By this time most bags have a point in every component, so later points cannot change their signatures.
    horizon = size * (np.log(size) + 2) / bags.sizes
    while len(bag_idx):
        for row_idx, time, hashes in _generate_points(
            _find_active_levels(bag_idx, element, weight, horizon), horizon
        ):
            component = ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)
            # Positive floats sort like their bit patterns, so one minimum selects the earliest time and its hash.
            packed = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
                | hashes & 0xFFFFFFFF
            )
            np.minimum.at(earliest.reshape(-1), row_idx * size + component, packed)
        unfinished = (earliest == _NO_POINT_SENTINEL).any(axis=1)[bag_idx]
        bag_idx = bag_idx[unfinished]
        element = element[unfinished]
        weight = weight[unfinished]
        horizon = 2 * horizon
    return earliest.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, using a different seed per band."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row_idx in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row_idx])
    return keys.view(np.int64)


def _sample_exponential(seed: np.ndarray) -> np.ndarray:
    """Map each seed to an exponentially distributed sample with mean 1."""
    return -np.log(((seed >> 11).view(np.int64) + 1) * 2.0**-53)


def _find_active_levels(
    bag_idx: np.ndarray, element: np.ndarray, weight: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag index, seed and first arrival time of each level that has a point before the horizon.

    Levels run up to the element's weight. The initial ranges are 1, 2, 3-4, 5-8, etc., since nearly all weights are 1.
    """
    seed = mix64(element + GOLDEN_GAMMA)
    levels = [(bag_idx, seed, _sample_exponential(seed))]

    repeated_idx = np.flatnonzero(weight > 1)
    range_counts = np.frexp(weight[repeated_idx] - 1)[1]
    source_idx = repeated_idx[owners(range_counts)]
    low = 1 << concat_ranges(0, range_counts)
    seed = mix64(element[source_idx] + (2 * low).astype(np.uint64) * GOLDEN_GAMMA)
    processes = _Processes(
        bag_idx[source_idx],
        weight[source_idx],
        low,
        2 * low,
        seed,
        _sample_exponential(seed) / low,
    )
    while len(processes.bag):
        processes = processes.where(
            (processes.time <= horizon[processes.bag])
            & (processes.low < processes.weight)
        )
        is_leaf = processes.high - processes.low == 1
        levels.append(
            (processes.bag[is_leaf], processes.seed[is_leaf], processes.time[is_leaf])
        )
        processes = processes.where(~is_leaf).halves()
    return tuple(np.concatenate(column) for column in zip(*levels, strict=True))


def _generate_points(
    levels: tuple[np.ndarray, ...], horizon: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag index, arrival time and hash of all points before the horizon, in batches.

    The number of draws per level grows as fewer levels remain active.
    """
    bag_idx, seed, time = levels
    while len(active_idx := np.flatnonzero(time <= horizon[bag_idx])):
        bag_idx = bag_idx[active_idx]
        seed = seed[active_idx]
        time = time[active_idx]
        expected_points = int(np.mean(horizon[bag_idx] - time))
        draws = np.arange(
            1,
            max(min(_POINTS_PER_BATCH // len(bag_idx), expected_points), 1) + 1,
            dtype=np.uint64,
        )
        seeds = seed + (draws * GOLDEN_GAMMA)[:, None]
        times = np.vstack([time, _sample_exponential(mix64(seeds))])
        for draw in range(len(draws)):
            times[draw + 1] += times[draw]
        in_range = times[:-1] <= horizon[bag_idx]
        yield np.broadcast_to(bag_idx, seeds.shape)[in_range], times[:-1][
            in_range
        ], mix64(seeds[in_range] ^ _MARK)
        seed, time = seeds[-1], times[-1]
