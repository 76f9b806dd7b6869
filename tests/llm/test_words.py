import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from voltmart.llm.arrays import slices_by_size
from voltmart.llm.words import Words


@given(st.lists(st.text("abÄäß9 _-\n’\u00a0", max_size=40), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    all_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_unspaced_scripts_split_into_characters_and_combining_marks_stay_attached():
    assert Words.of(pa.array(["日本語abc。", "हिन्दी भाषा"])).counts.tolist() == [4, 2]


def test_shingles_are_order_sensitive_and_do_not_span_documents():
    shingles = Words.of(pa.array(["a b c", "d e f", "b a c", "x A, b. c"])).shingles(3)
    assert len(shingles) == 5
    assert len(set(shingles)) == 4 and shingles[0] == shingles[4]


def test_batches_are_balanced_by_size():
    batches = slices_by_size(np.array([3, 3, 3, 50, 1, 9, 1]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
