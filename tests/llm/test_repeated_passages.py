import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)
from voltmart.llm.deep_shallow import blind_trie_sort, sort_suffixes
from voltmart.llm.repeated_passages import SuffixSortSettings, remove_repeated_passages

BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abababababababab"]), max_size=25
).map(b"".join)


@given(BYTES, st.sampled_from([0, 3, 7, 35]), st.sampled_from([5, 50, 1000]))
@settings(deadline=None, database=None)
def test_deep_shallow_sort_produces_suffix_array(text, shallow_depth, max_length):
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + max_length, len(text))
    order, differs_from_previous = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        ends,
        np.zeros_like(starts),
        shallow_depth,
    )
    suffixes = [text[start : start + max_length] for start in order]
    assert sorted(order) == starts.tolist() and suffixes == sorted(suffixes)
    assert differs_from_previous.tolist() == [
        previous != current
        for previous, current in zip([None, *suffixes], suffixes, strict=False)
    ]


@given(st.lists(BYTES, max_size=20))
@settings(deadline=None, database=None)
def test_blind_trie_sorts_and_groups_strings(strings):
    expected = [
        [i for i, string in enumerate(strings) if string == key]
        for key in sorted(set(strings))
    ]
    assert blind_trie_sort(dict(enumerate(strings))) == expected


def corpus():
    rng = random.Random(3)
    passage = generate_text(20, 30)
    original = generate_text(21, 300)
    marker = "".join(rng.choices("ABCDEFGH", k=50))
    texts = [
        original,
        original,
        replace_words(original, 7, 150, 152),
        f"{generate_text(22, 20)} " * 3,
    ]
    texts += [
        f"1{marker}1",
        f"2{marker}2",
        f"3{marker[:49]}3",
        marker[:25],
        marker[25:],
        marker,
    ]
    texts += [
        "a" * 49,
        "a" * 500,
        "a" * 70,
        "ab" * 200,
        "ba" * 30,
        "\0" * 60,
        "\0" * 55,
        "é" * 40,
        "é" * 30 + "è",
    ]
    texts += [
        f"{generate_text(300 + n, n % 9)} {passage} {generate_text(400 + n, n % 7)}"
        for n in range(60)
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (999, LONG_TEXT[-3000:]),
        (906, generate_text(3, 70)),
        (1, generate_text(23, 50)),
    ]


def brute_force_repeated_passages(rows, min_length):
    rows, first_doc_ids, expected = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        Counter(),
    )
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                b
                for b, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            ),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("length", "layout", "longest"),
    [
        (50, SuffixSortSettings(), None),
        (50, SuffixSortSettings(bucket_suffixes=1000, passes=2, fan_out=3), 5000),
        (13, SuffixSortSettings(bucket_suffixes=3000, passes=1), 5000),
    ],
    ids=["default", "hot anchors and several hops", "short matches"],
)
def test_removes_exactly_the_spans_repeated_from_earlier_documents(
    spark, length, layout, longest
):
    rows = [(doc_id, text and text[:longest]) for doc_id, text in corpus()]
    actual = remove_repeated_passages(documents(spark, rows), length, layout).collect()
    assert Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in actual
    ) == brute_force_repeated_passages(rows, length)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no bytes"]
)
def test_handles_empty_input_and_empty_texts(spark, rows):
    actual = remove_repeated_passages(
        documents(spark, rows), settings=SuffixSortSettings(passes=1)
    ).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 0, [], b"") for doc_id, _ in rows]
