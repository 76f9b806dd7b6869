from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    replace_words,
    generate_text,
    count_shingles,
    similarity,
)
from voltmart.llm.decontamination import (
    MAX_WEIGHTED_WORD_LENGTH,
    BenchmarkIndex,
    DecontaminationSettings,
    drop_contaminated,
    with_benchmark_matches,
)
from voltmart.llm.simhash import HammingIndex, compute_fingerprints
from voltmart.sources.inputs import create_literal_df

BENCHMARK_ITEMS = {
    item_id: generate_text(50 + item_id, num_words)
    for item_id, num_words in enumerate([5, 14, 30, 30, 60, 120])
}


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, None), (3, 4), (11, 4), (19, 5), (19, 20), (19, None)]
)
def test_hamming_index_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    groups = rng.integers(3, size=300)
    noise = np.packbits(rng.random((300, 64)) < np.linspace(0, 0.4, 300)[:, None]).view(
        np.uint64
    )
    queries = fingerprints ^ noise
    expected = np.nonzero(
        (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
        & (groups[:, None] == groups)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, groups, radius, blocks).search(queries, groups),
        expected,
    )


def test_fingerprint_bits_follow_weighted_majority():
    hashes = np.array([0b0110, 0b0011, 0b1001, 0b1111, 0b1000], np.uint64)
    weights = np.array([2, 2, 3, 9, 1])
    assert compute_fingerprints(
        hashes, weights, np.array([0, 1, 4]), np.array([3, 3, 5])
    ).tolist() == [0b0011, 0b1001, 0b1000]


def compute_shingle_weights(words):
    weights = {
        word: min(len(word.encode()), MAX_WEIGHTED_WORD_LENGTH) for word in words
    }
    return Counter(
        {
            s: n * sum(map(weights.get, s))
            for s, n in count_shingles(" ".join(words)).items()
        }
    )


def test_benchmark_index_matches_brute_force_sliding_window():
    passages = [
        replace_words(item, position)
        for item in BENCHMARK_ITEMS.values()
        for position in (-1, 0, 1, 3, 12, 29, 58)
    ]
    texts = [
        f"{generate_text(n, n % 4 * 7)} {passage} {generate_text(-n, n % 3 * 9)}"
        for n, passage in enumerate(passages)
    ]
    index = BenchmarkIndex(
        pa.table(
            {"item_id": list(BENCHMARK_ITEMS), "text": list(BENCHMARK_ITEMS.values())}
        ),
        DecontaminationSettings(),
    )
    fuzzy_match_count = 0
    for text, matches in zip(
        texts, index.matches(pa.array(texts)).to_pylist(), strict=True
    ):
        words, expected = text.split(), {}
        for item_id, item in BENCHMARK_ITEMS.items():
            size, item_weights = len(item.split()), compute_shingle_weights(
                item.split()
            )
            scores = [
                similarity(
                    compute_shingle_weights(words[start : start + size]), item_weights
                )
                for start in range(len(words) - size + 1)
            ]
            if scores and max(scores) >= 0.8:
                expected[item_id] = (
                    item_id,
                    max(scores),
                    scores.index(max(scores)),
                    size,
                )
        assert {
            match["item_id"]: tuple(match.values()) for match in matches
        } == expected
        fuzzy_match_count += any(match["similarity"] < 1 for match in matches)
    assert fuzzy_match_count > 10


@pytest.mark.parametrize("index_bytes", [DecontaminationSettings.index_bytes, 1000])
def test_handles_edge_case_documents_and_benchmark_items(spark, index_bytes):
    items = [
        *BENCHMARK_ITEMS.items(),
        (1, BENCHMARK_ITEMS[1]),
        (7, BENCHMARK_ITEMS[1]),
        (8, None),
        (9, "?!"),
        (10, "One"),
        (None, generate_text(60, 9)),
    ]
    items += [
        (2, replace_words(BENCHMARK_ITEMS[2], position)) for position in (0, 1, 29)
    ]
    benchmark = create_literal_df(spark, items, "item_id bigint, text string")
    expected_matches = {
        (1, f"{LONG_TEXT} {BENCHMARK_ITEMS[2]}"): (2,),
        (2, BENCHMARK_ITEMS[3].upper().replace(" ", ",\n")): (3,),
        (
            3,
            f"{replace_words(BENCHMARK_ITEMS[4], 30)} and {BENCHMARK_ITEMS[5]} and {BENCHMARK_ITEMS[1]}",
        ): (1, 5, 7, 4),
        (4, generate_text(60, 12)): (None,),
        (5, " ".join(BENCHMARK_ITEMS[5].split()[:60])): (),
        (6, " ".join(BENCHMARK_ITEMS[5].split()[60:])): (),
        (905, "one"): (10,),
    }
    rows = [*expected_matches, *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    settings = DecontaminationSettings(index_bytes=index_bytes)
    actual = (
        with_benchmark_matches(docs, benchmark, settings)
        .select("doc_id", "benchmark_matches.item_id")
        .collect()
    )
    assert Counter((doc_id, tuple(item_ids)) for doc_id, item_ids in actual) == Counter(
        (row[0], expected_matches.get(row, ())) for row in rows
    )

    decontaminated_df = drop_contaminated(docs, benchmark, settings)
    assert decontaminated_df.columns == docs.columns
    assert collect_row_counts(decontaminated_df, "doc_id", "text") == Counter(
        row for row in rows if not expected_matches.get(row)
    )


def test_empty_benchmark_drops_no_rows(spark):
    benchmark = create_literal_df(spark, [], "item_id bigint, text string")
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    benchmark = create_literal_df(
        spark, list(BENCHMARK_ITEMS.items()), "item_id bigint, text string"
    )
    assert with_benchmark_matches(documents(spark, []), benchmark).collect() == []
