from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, collect_row_counts, documents
from voltmart.llm.token_counts import with_token_counts
from voltmart.llm.vocabulary import DEFAULT_FILE, Vocabulary, tokenizer_file

TEXT_FRAGMENTS = [
    *"ab'sé日1.,▁Σ \n\t\r\u00a0\u2003\x1f\x85\u0301😀",
    " ",
    " ",
    "the",
    "'ll",
    "<|endoftext|>",
    "</s>",
]


@cache
def loaded(name):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        return Vocabulary(path), SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return (
        Vocabulary(path),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize(
    "name", [DEFAULT_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_splitting_at_safe_boundaries_preserves_tokens(name, texts):
    vocabulary, encode = loaded(name)
    expected = [encode(text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    assert vocabulary.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name", [DEFAULT_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_long_text_is_tokenized_in_short_chunks(name, monkeypatch):
    vocabulary, encode = loaded(name)
    chunks = []
    original_encode = vocabulary.tokenizer.encode
    monkeypatch.setattr(
        vocabulary.tokenizer,
        "encode",
        lambda texts: chunks.extend(texts) or original_encode(texts),
    )
    text = " ".join(f"w{i}" for i in range(5000))
    assert vocabulary.count(pa.array([text])).tolist() == [len(encode(text))]
    assert max(map(len, chunks)) < 100


def test_edge_case_rows_are_counted_without_truncation(spark):
    _, encode = loaded(DEFAULT_FILE)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    counts_df = with_token_counts(documents(spark, EDGE_CASE_ROWS), batch_bytes=500)
    assert collect_row_counts(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert with_token_counts(documents(spark, [])).count() == 0


def test_token_counting_does_not_shuffle(spark):
    plan = get_executed_plan(
        with_token_counts(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


def test_rejects_unsupported_tokenizer_file_format():
    with pytest.raises(ValueError, match="tokenizer file"):
        Vocabulary("ranks.txt")
