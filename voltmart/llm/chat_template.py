"""Encode chat turns as token ids with a loss mask, and decode them again.

Each text is tokenized separately, and the template's markers are inserted between texts as reserved ids above
the vocabulary's range. This prevents marker injection and ensures that no token spans a marker and a text.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltmart.llm.arrays import changes, lengths_to_offsets, concat_ranges
from voltmart.llm.tasks import to_list_array
from voltmart.llm.vocabulary import Vocabulary


class RoleMarkers(NamedTuple):
    role: str
    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit each role's turns. For an unlisted role, the role name follows the ``naming`` marker.

    The loss mask covers the text of ``learned_role`` turns, plus their closing markers if ``learn_closing`` is set.
    Markers must be at least two characters long and must not contain a backslash.
    """

    roles: tuple[RoleMarkers, ...] = (
        RoleMarkers("system", "<<SYS>>", "<</SYS>>"),
        RoleMarkers("user", "[INST]", "[/INST]"),
        RoleMarkers("assistant", "<s>", "</s>"),
    )
    naming: str = "[ROLE]"
    other: tuple[str, str] = ("[TEXT]", "[/TEXT]")
    learned_role: str = "assistant"
    learn_closing: bool = False

    def __post_init__(self):
        if len(set(self.markers)) < len(self.markers) or any(
            len(m) < 2 or "\\" in m for m in self.markers
        ):
            raise ValueError(
                "markers must be distinct, of two characters or more, and without a backslash"
            )

    @property
    def markers(self) -> list[str]:
        """All markers in reserved id order: each role's opening and closing, then ``other``, then ``naming``."""
        return [
            *(marker for role in self.roles for marker in role[1:]),
            *self.other,
            self.naming,
        ]


@dataclass
class ChatCodec:
    """Encoder and decoder for conversations, given a vocabulary and a chat template."""

    vocabulary: Vocabulary
    template: ChatTemplate

    def escape(self, text: str) -> str:
        """Double each backslash, and insert one after the first character of each marker or special token."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build ``input_ids`` and ``loss_mask`` for each conversation, a list of (``role``, ``text``) turns."""
        template = self.template
        turns = conversations.flatten()
        first_marker_id = self.vocabulary.first_free_id
        roles = turns.field("role")
        known_roles = pa.array([markers.role for markers in template.roles], roles.type)
        role_indices = (
            pc.index_in(roles, known_roles).fill_null(len(known_roles)).to_numpy()
        )
        is_custom_role = role_indices == len(known_roles)
        role_tokens = self._encode(pc.if_else(is_custom_role, roles, ""))
        text_tokens = self._encode(turns.field("text"))

        # Each turn has five segments. The first two (naming marker and role name) are empty for known roles.
        ones = np.ones(len(turns), np.int64)
        segments = [
            (
                is_custom_role.astype(np.int64),
                first_marker_id + len(template.markers) - 1,
            ),
            (role_tokens.value_lengths().to_numpy(), role_tokens.flatten().to_numpy()),
            (ones, first_marker_id + 2 * role_indices),
            (text_tokens.value_lengths().to_numpy(), text_tokens.flatten().to_numpy()),
            (ones, first_marker_id + 2 * role_indices + 1),
        ]
        offsets = lengths_to_offsets(
            np.column_stack([lengths for lengths, _ in segments]).reshape(-1)
        )
        starts = offsets[:-1].reshape(-1, len(segments))
        ids = np.empty(offsets[-1], np.int32)
        for segment_index, (lengths, values) in enumerate(segments):
            ids[concat_ranges(starts[:, segment_index], lengths)] = values

        loss_turn_starts = starts[
            pc.equal(roles, template.learned_role).to_numpy(zero_copy_only=False)
        ]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[loss_turn_starts[:, -2]] += 1
        mask_deltas[loss_turn_starts[:, -1] + template.learn_closing] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        sizes = np.diff(
            offsets[
                len(segments)
                * lengths_to_offsets(conversations.value_lengths().to_numpy())
            ]
        )
        return pa.StructArray.from_arrays(
            [to_list_array(ids, sizes), to_list_array(mask, sizes)],
            ["input_ids", "loss_mask"],
        )

    def read_back(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        """Decode one sequence into its ``formatted`` text, its ``turns`` and the ``loss_text`` its mask selects."""
        template = self.template
        first_marker_id = self.vocabulary.first_free_id
        is_marker = ids >= first_marker_id
        starts = np.flatnonzero(changes(is_marker, mask) | is_marker)
        segments = [segment.tolist() for segment in np.split(ids, starts[1:])]
        texts = iter(
            self.vocabulary.tokenizer.decode(
                [segment for segment in segments if segment[0] < first_marker_id]
            )
        )

        markers = template.markers
        formatted = []
        turns = []
        loss_texts = []
        role = ""
        buffer = ""
        for start, segment in zip(starts, segments, strict=True):
            if not is_marker[start]:
                formatted.append(next(texts))
                buffer += formatted[-1]
            else:
                formatted.append(markers[segment[0] - first_marker_id])
                role_index, is_closing = divmod(segment[0] - first_marker_id, 2)
                if is_closing:
                    turns.append({"role": role, "text": self.unescape(buffer)})
                else:
                    role = (
                        template.roles[role_index].role
                        if role_index < len(template.roles)
                        else self.unescape(buffer)
                    )
                buffer = ""
            if mask[start]:
                loss_texts.append(self.unescape(formatted[-1]))
        return {
            "formatted": "".join(formatted),
            "turns": turns,
            "loss_text": "".join(loss_texts),
        }

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        reserved = [
            *self.template.markers,
            *self.vocabulary.tokenizer.special_strings(),
        ]
        return re.compile(
            "|".join(
                [
                    r"\\",
                    *(
                        f"{re.escape(text[0])}(?={re.escape(text[1:])})"
                        for text in reserved
                    ),
                ]
            )
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        return self.vocabulary.encode(
            pa.array(map(self.escape, texts.to_pylist()), pa.large_string())
        )
