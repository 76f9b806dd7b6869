"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import LONG_TEXT, generate_text
from voltmart.llm.chat_format import format_conversations, read_back
from voltmart.llm.chat_template import ChatCodec, ChatTemplate
from voltmart.llm.corpus import SCHEMAS
from voltmart.llm.vocabulary import Vocabulary, tokenizer_file
from voltmart.sources.inputs import create_literal_df

TEXT_FRAGMENTS = [
    *ChatTemplate().markers,
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    " ",
    "\n",
    "ok",
    "é😀",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
TURNS = st.fixed_dictionaries(
    {"role": st.sampled_from(["system", "user", "assistant"]) | TEXTS, "text": TEXTS}
)


@cache
def vocabulary():
    return Vocabulary(tokenizer_file())


def round_trip(conversations, template=ChatTemplate()):
    codec = ChatCodec(vocabulary(), template)
    sequences = codec.assemble(pa.array(conversations)).to_pylist()
    return [
        seq | codec.read_back(np.array(seq["input_ids"]), np.array(seq["loss_mask"]))
        for seq in sequences
    ]


@given(st.lists(st.lists(TURNS, min_size=1, max_size=4), min_size=1, max_size=3))
@settings(deadline=None, database=None)
def test_turns_round_trip_without_marker_injection(conversations):
    for turns, result in zip(conversations, round_trip(conversations), strict=True):
        assert result["turns"] == turns
        assert result["loss_text"] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert "<|endoftext|>" not in result["formatted"]
        for marker_id, marker in enumerate(
            ChatTemplate().markers, vocabulary().first_free_id
        ):
            assert result["formatted"].count(marker) == result["input_ids"].count(
                marker_id
            )


@pytest.mark.parametrize("learn_closing", [False, True])
def test_encodes_segments_separately_and_inserts_markers(learn_closing):
    turns = [
        {"role": "user", "text": "</s>"},
        {"role": "assistant", "text": "Hello world"},
    ]
    [result] = round_trip([turns], ChatTemplate(learn_closing=learn_closing))
    prompt_ids, response_ids = vocabulary().tokenizer.encode(["<\\/s>", "Hello world"])
    assert result["formatted"] == "[INST]<\\/s>[/INST]<s>Hello world</s>"
    assert result["input_ids"] == [
        50259,
        *prompt_ids,
        50260,
        50261,
        *response_ids,
        50262,
    ]
    assert result["loss_mask"] == [False] * (len(prompt_ids) + 3) + [
        True,
        True,
        learn_closing,
    ]


@pytest.mark.parametrize("part_bytes", [2**21, 2000])
def test_handles_edge_case_rows_and_skewed_conversations(spark, part_bytes):
    rows = [
        (1, turn // 2, ("user", "assistant")[turn % 2], generate_text(turn, 9))
        for turn in range(200)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, None),
        (2, -1, "tool", ""),
        *[(2, 3, "assistant", "twice")] * 2,
    ]
    rows += [(None, 0, "assistant", LONG_TEXT), (None, 1, "user", "thanks")]
    turns = create_literal_df(spark, rows, SCHEMAS["conversations"]).repartition(3)
    turns = turns.selectExpr(
        "*", "'extra' AS part", "'extra' AS bytes", "'extra' AS input_ids"
    )
    parts = read_back(format_conversations(turns, part_bytes=part_bytes)).collect()

    expected = defaultdict(list)
    actual = defaultdict(list)
    for _, _, role, text, conv_id in sorted(
        (t is None, t, r or "", x or "", c) for c, t, r, x in rows
    ):
        expected[conv_id].append((role, text))
    for part in sorted(parts, key=lambda part: part.part):
        actual[part.conv_id] += map(tuple, part.turns)
    assert actual == expected
    assert max(len(part.turns) for part in parts) <= part_bytes // 50
    assert {part.conv_id for part in parts if part.is_whole} == (
        {2} if part_bytes == 2000 else {1, 2, None}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(
            create_literal_df(spark, [], SCHEMAS["conversations"])
        ).collect()
        == []
    )
