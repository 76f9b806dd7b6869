"""Tokenize a batch of texts into 64-bit hashes of words and word shingles.

A word is a lowercased sequence of letters, digits and combining marks. Chinese and Japanese are
written without spaces, so each of their characters is treated as a separate word.
"""

import unicodedata
from functools import cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltmart.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SEPARATOR, LETTER, WHOLE_WORD = 0, 1, 2
# Code point ranges for kana and Han ideographs.
_UNSPACED_SCRIPTS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x323B0))
_ASCII_KINDS = bytes(code < 0x80 and chr(code).isalnum() for code in range(256))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Flattened words of all ``texts``, with their byte spans. Text ``i`` has ``counts[i]`` words."""

    texts: Texts
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        texts = Texts.of(pc.utf8_lower(column))
        classes = classify_bytes(texts.data)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (
            (classes[1:] == WHOLE_WORD) & (texts.data[1:] >= 0xC0)
        )
        is_boundary[texts.offsets] = True
        in_word = classes != SEPARATOR
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        return cls(
            texts, counts, starts, lengths, _hash_spans(texts.data, starts, lengths)
        )

    def shingle_counts(self, size: int) -> np.ndarray:
        """Count the shingles per text. A text with fewer than ``size`` words forms a single shingle."""
        return np.maximum(self.counts - size + 1, 1)

    def shingles(self, size: int) -> np.ndarray:
        """Hash each shingle of ``size`` consecutive words. For a text with no words, hash its bytes instead."""
        hashes = mix64(self.fold(self.hashes, size, GOLDEN_GAMMA))
        shingle_offsets, (data, offsets) = (
            lengths_to_offsets(self.shingle_counts(size)),
            self.texts,
        )
        for row in np.flatnonzero(self.counts == 0):
            hashes[shingle_offsets[row]] = int.from_bytes(
                blake2b(data[offsets[row] : offsets[row + 1]], digest_size=8).digest()
            )
        return hashes

    def fold(self, values: np.ndarray, size: int, base: int = 1) -> np.ndarray:
        """Evaluate each shingle's per-word ``values`` as a polynomial in ``base``. The default gives their sum."""
        padded_offsets = lengths_to_offsets(self.counts + size)
        padded = np.zeros(padded_offsets[-1] + size, values.dtype)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = values
        acc = padded[: padded_offsets[-1]].copy()
        for shift in range(1, size):
            acc *= base
            acc += padded[shift : shift + len(acc)]
        return acc[concat_ranges(padded_offsets[:-1], self.shingle_counts(size))]


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of ``data``, which must be valid UTF-8."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    if len(non_ascii_idx):
        codes = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_idx] = np.repeat(
            _character_kinds()[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
    return classes


@cache
def _character_kinds() -> np.ndarray:
    classes = np.zeros(0x110000, np.uint8)
    code_limit = _UNSPACED_SCRIPTS[-1][1]
    classes[:code_limit] = [
        unicodedata.category(chr(code))[0] in "LMN" for code in range(code_limit)
    ]
    for start, end in _UNSPACED_SCRIPTS:
        classes[start:end] *= WHOLE_WORD
    return classes


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Most words fit in a single chunk."""
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return hashes
