"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array
Construction Algorithm" (2004).

Multikey quicksort orders the suffixes by their leading bytes, which resolves nearly all of them. Groups
still tied at that shallow depth have long common prefixes. Each is sorted with a blind trie, which
compares every suffix with only one other, regardless of the common prefix length.
"""

from typing import NamedTuple

import numpy as np

from voltmart.llm.arrays import (
    changes,
    sliding_uint64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs,
)

# Each sort key packs up to seven suffix bytes. The eighth byte stores how many of them are valid.
KEY_BYTES = 7
SHALLOW_DEPTH = 5 * KEY_BYTES
_HIGH_BYTE_MASKS = np.array(
    [((1 << 8 * count) - 1) << 8 * (8 - count) for count in range(KEY_BYTES + 1)],
    np.uint64,
)


class SuffixArray(NamedTuple):
    """Suffix ids in sorted ``order``, with a ``differs`` flag marking each suffix that differs from the previous one."""

    order: np.ndarray
    differs: np.ndarray


class _Suffixes:
    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data
        self.starts = starts
        self.ends = ends
        self._chunks = sliding_uint64(data)

    def keys(self, suffix_ids: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        ends = self.ends[suffix_ids]
        positions = np.minimum(self.starts[suffix_ids] + depth, ends)
        byte_counts = np.minimum(ends - positions, KEY_BYTES)
        return self._chunks[positions].byteswap() & _HIGH_BYTE_MASKS[
            byte_counts
        ] | byte_counts.view(np.uint64)


class _TrieNode(NamedTuple):
    """A blind trie node. Stores the byte offset at which its suffixes diverge, but not their common prefix."""

    depth: int
    children: dict


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> SuffixArray:
    """Sort the suffixes of ``data`` bounded by ``starts`` and ``ends`` within each run of equal ``buckets``."""
    suffixes = _Suffixes(data, starts, ends)
    result = SuffixArray(np.arange(len(starts)), changes(buckets))
    _multikey_quicksort(suffixes, result, shallow_depth)
    _sort_deep_groups(suffixes, result, shallow_depth)
    return result


def _multikey_quicksort(
    suffixes: _Suffixes, result: SuffixArray, shallow_depth: int
) -> None:
    """Three-way partition all unresolved groups in each pass, advancing suffixes equal to the pivot to their next key."""
    order, differs = result
    positions = np.arange(len(order))
    depths = np.zeros(len(order), np.int64)
    rng = np.random.default_rng(0)
    while len(positions):
        group_starts, sizes = runs(differs[positions])
        is_unresolved = (sizes > 1) & (depths[group_starts] < shallow_depth)
        remaining = np.repeat(is_unresolved, sizes)
        positions = positions[remaining]
        depths = depths[remaining]
        sizes = sizes[is_unresolved]

        suffix_ids = order[positions]
        group_ids = owners(sizes)
        keys = suffixes.keys(suffix_ids, depths)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], differs[positions] = suffix_ids[permutation], changes(
            partition_ids[permutation]
        )
        depths += KEY_BYTES * (keys == pivots)[permutation]


def _sort_deep_groups(
    suffixes: _Suffixes, result: SuffixArray, shallow_depth: int
) -> None:
    """Sort tied groups with a blind trie, inserting each run of equal suffixes once and skipping single-run groups."""
    order, differs = result
    run_starts, run_lengths = runs(
        _find_group_boundaries(suffixes, result, shallow_depth)
    )
    _, runs_in_group = runs(differs[run_starts])
    needs_trie = np.repeat(runs_in_group > 1, runs_in_group)
    run_starts = run_starts[needs_trie]
    run_lengths = run_lengths[needs_trie]
    run_heads = order[run_starts]
    text = suffixes.data.tobytes()
    starts = (suffixes.starts[run_heads] + shallow_depth).tolist()
    ends = suffixes.ends[run_heads].tolist()

    run_order, leaf_starts = [], []
    for size in runs_in_group[runs_in_group > 1].tolist():
        group = range(len(run_order), len(run_order) + size)
        for leaf in blind_trie_sort(
            {run: text[starts[run] : ends[run]] for run in group}
        ):
            leaf_starts.append(len(run_order))
            run_order += leaf
    positions = concat_ranges(run_starts, run_lengths)
    order[positions] = order[
        concat_ranges(run_starts[run_order], run_lengths[run_order])
    ]
    differs[positions[lengths_to_offsets(run_lengths[run_order])[leaf_starts]]] = True


def _find_group_boundaries(
    suffixes: _Suffixes, result: SuffixArray, depth: int
) -> np.ndarray:
    """Return a copy of ``result.differs`` that also flags suffixes differing from the previous one beyond ``depth``."""
    order = result.order
    is_boundary = result.differs.copy()
    positions = np.flatnonzero(~is_boundary)
    while len(positions):
        keys = suffixes.keys(order[positions], depth)
        is_boundary[positions] = keys != suffixes.keys(order[positions - 1], depth)
        positions = positions[(keys & 0xFF == KEY_BYTES) & ~is_boundary[positions]]
        depth = depth + KEY_BYTES
    return is_boundary


def blind_trie_sort(strings: dict[int, bytes]) -> list[list[int]]:
    """Return the ids in lexicographic order of their strings, grouping the ids of equal strings in one list."""
    root: dict = {}
    for string_id, string in strings.items():
        node = root.setdefault(b"", [])
        # Compare only the bytes where the trie branches. The leaf reached has the longest common prefix with the string.
        while type(node) is _TrieNode:
            node = node.children.get(string[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        if not node or (nearest := strings[node[0]]) == string:
            node.append(string_id)
            continue

        depth, children, edge = _common_prefix_length(string, nearest), root, b""
        while type(node := children[edge]) is _TrieNode and node.depth < depth:
            children, edge = node.children, string[node.depth : node.depth + 1]
        if type(node) is not _TrieNode or node.depth > depth:
            node = children[edge] = _TrieNode(depth, {nearest[depth : depth + 1]: node})
        node.children[string[depth : depth + 1]] = [string_id]

    leaves, stack = [], list(root.values())
    while stack:
        if type(node := stack.pop()) is _TrieNode:
            stack += [
                node.children[edge] for edge in sorted(node.children, reverse=True)
            ]
        else:
            leaves.append(node)
    return leaves


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )
