"""A public tokenizer file, applied to batches of texts that are cut at safe boundaries.

A boundary is safe if no token spans it, so that the pieces' tokens, end to end, are the text's.
Such boundaries lie between a visible character and the white space after it. Cutting there keeps the
tokenizer's memory small for the longest texts, and lets it encode each distinct piece only once.
"""

import os
import re
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voltmart.llm.arrays import Texts, lengths_to_offsets
from voltmart.llm.tasks import to_list_array
from voltmart.llm.words import SEPARATOR, classify_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Limits for the per-worker token count cache: maximum entries and maximum piece length in bytes.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 500_000, 32

_TOKEN_ACROSS_WORDS = re.compile(r"[!-~][ Ġ▁]")
_TOKEN_ACROSS_LINES = re.compile(r"[!-~][\nĊ]")
_PROBE_TEXTS = [
    "It's 12  o'clock, Zoë.\nNext line\n\n  indented \n end ",
    " (a) b\t- c 日本 語  ",
]


def tokenizer_file(name: str = DEFAULT_FILE) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _JsonTokenizer:
    """Adapter for a Hugging Face tokenizers ``.json`` file."""

    adds_space = False

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def tokens(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def decode(self, sequences: list[list[int]]) -> list[str]:
        return self._tokenizer.decode_batch(sequences, skip_special_tokens=False)


class _SentencePieceTokenizer:
    """Adapter for a SentencePiece ``.model`` file. SentencePiece prepends a space to every text."""

    adds_space = True

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def tokens(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(token_id): token_id
            for token_id in range(len(self._processor))
        }

    def special_strings(self) -> list[str]:
        return []

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def decode(self, sequences: list[list[int]]) -> list[str]:
        return [
            self._processor.decode(token_ids) if token_ids else ""
            for token_ids in sequences
        ]


class Vocabulary:
    """Broadcastable wrapper around a tokenizer file's content. Each worker lazily loads the tokenizer once."""

    def __init__(self, path: str):
        tokenizer_classes = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}
        if Path(path).suffix not in tokenizer_classes:
            raise ValueError(f"expected a .json or .model tokenizer file, got {path}")
        self._kind = tokenizer_classes[Path(path).suffix]
        self._content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_kind": self._kind, "_content": self._content}

    @cached_property
    def tokenizer(self) -> _JsonTokenizer | _SentencePieceTokenizer:
        return self._kind(self._content)

    @cached_property
    def first_free_id(self) -> int:
        return max(self.tokenizer.tokens().values()) + 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, piece_offsets = self._cut(texts, self._safe_before)
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        cache = self._known_lengths
        token_counts = np.fromiter(
            map(cache.get, unique_pieces, repeat(-1)), np.int64, len(unique_pieces)
        )
        uncached_idx = np.flatnonzero(token_counts < 0)
        token_counts[uncached_idx] = [
            len(token_ids)
            for token_ids in self._encode_all(unique_pieces[uncached_idx])
        ]
        cacheable_idx = uncached_idx[
            pc.binary_length(pieces.dictionary).to_numpy()[uncached_idx]
            <= REMEMBERED_LENGTH
        ]
        cacheable_idx = cacheable_idx[: REMEMBERED_PIECES - len(cache)]
        cache.update(
            zip(
                unique_pieces[cacheable_idx],
                token_counts[cacheable_idx].tolist(),
                strict=True,
            )
        )
        return np.diff(
            lengths_to_offsets(token_counts[pieces.indices.to_numpy()])[piece_offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._encode_cut(texts, self._safe_before)

    @cached_property
    def _known_lengths(self) -> dict[str, int]:
        return {}

    @cached_property
    def _safe_before(self) -> bytes:
        """Whitespace bytes that are safe to split before with this tokenizer. If empty, texts are not split."""
        tokens = self.tokenizer.tokens()
        expected_ids = self.tokenizer.encode(_PROBE_TEXTS)
        return b"".join(
            delimiter
            for delimiter, pattern in (
                (b" ", _TOKEN_ACROSS_WORDS),
                (b"\n", _TOKEN_ACROSS_LINES),
            )
            if not any(map(pattern.search, tokens))
            and self._encode_cut(pa.array(_PROBE_TEXTS), delimiter).to_pylist()
            == expected_ids
        )

    def _encode_all(self, pieces: np.ndarray, batch_size: int = 4096) -> chain:
        starts = range(0, len(pieces), batch_size)
        return chain.from_iterable(
            self.tokenizer.encode(pieces[start : start + batch_size].tolist())
            for start in starts
        )

    def _encode_cut(self, texts: pa.Array, delimiters: bytes) -> pa.ListArray:
        pieces, piece_offsets = self._cut(texts, delimiters)
        encoded = list(
            self._encode_all(pieces.dictionary.to_numpy(zero_copy_only=False))
        )
        token_ids = pa.array(encoded, pa.list_(pa.int32())).take(pieces.indices)
        return to_list_array(
            token_ids.flatten(), np.diff(token_ids.offsets.to_numpy()[piece_offsets])
        )

    def _cut(
        self, texts: pa.Array, delimiters: bytes
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded pieces.

        Also returns offsets: the index of each text's first piece, followed by the total piece count.
        """
        data, offsets = Texts.of(texts)
        is_visible = (classify_bytes(data) != SEPARATOR) | (
            (data > 0x20) & (data < 0x7F)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiter in delimiters:
            is_boundary[1:-1] |= (data[1:] == delimiter) & is_visible[:-1]
        # Keep a text's trailing space with its word: prefix-space tokenizers emit no tokens for an empty piece.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        piece_offsets = np.searchsorted(bounds, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        if self.tokenizer.adds_space:
            pieces = pc.if_else(
                np.isin(bounds[:-1], offsets),
                pieces,
                pc.utf8_slice_codeunits(pieces, 1),
            )
        return pieces.dictionary_encode(), piece_offsets
