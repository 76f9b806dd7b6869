import random
from collections import Counter
from itertools import combinations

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
from voltmart.llm.arrays import lengths_to_offsets, mix64
from voltmart.llm.bag_minhash import compute_signatures
from voltmart.llm.bags import Bags, compute_paired_similarities
from voltmart.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_clusters,
)


def make_weighted_bags(*weights):
    elements = [
        np.sort(np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts))
        for counts in weights
    ]
    return Bags(
        np.concatenate(elements), lengths_to_offsets([len(bag) for bag in elements])
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3], [4]),
        ([700], [1000]),
        ([1, 10, 0], [10, 1, 5]),
        ([1] * 300 + [0] * 30, [0] * 30 + [1] * 300),
        ([1] * 50 + [5000], [1] * 50 + [37]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(one, other):
    num_hashes = 20_000
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    left_signature, right_signature = compute_signatures(
        make_weighted_bags(one, other), num_hashes
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard, abs=4 * (jaccard * (1 - jaccard) / num_hashes) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = [
        "",
        "one",
        "la " * 500,
        *(generate_text(seed, 7 * seed) for seed in range(60)),
    ]
    batch_signatures = compute_signatures(Bags.of_texts(pa.array(texts), 5), 125)
    individual_signatures = [
        compute_signatures(Bags.of_texts(pa.array([text]), 5), 125)[0] for text in texts
    ]
    assert np.array_equal(batch_signatures, individual_signatures)


def test_paired_similarity_counts_repeated_shingles():
    left_texts = ["la " * 14, generate_text(1, 50), "", "a b"]
    right_texts = ["la " * 44, replace_words(generate_text(1, 50), 20), "", "A, b!"]
    similarities = compute_paired_similarities(
        Bags.of_texts(pa.array(left_texts), 5), Bags.of_texts(pa.array(right_texts), 5)
    )
    assert similarities.tolist() == [10 / 40, 41 / 51, 1, 1]


def corpus():
    """Build rows with chained edits, variants of an omitted base text, and similar and dissimilar texts sharing a passage."""
    rng = random.Random(5)
    chain_base = generate_text(10, 100)
    variant_base = generate_text(11, 120)
    passage = generate_text(12, 100)
    texts = [
        replace_words(chain_base, *range(5, 5 + 6 * num_edits, 6))
        for num_edits in range(12)
    ]
    texts += [
        replace_words(
            variant_base, *rng.sample(range(120), rng.randint(1, 3)), word=f"w{n}"
        )
        for n in range(70)
    ]
    texts += [
        f"{passage} {generate_text(100 + n, rng.randint(5, 40))}" for n in range(70)
    ]
    texts += [generate_text(200 + n, 40) for n in range(20)] + [
        generate_text(13, 30)
    ] * 90
    texts += [
        "la " * 100,
        "la " * 110,
        "la " * 300,
        replace_words(LONG_TEXT, 70_000),
        LONG_TEXT[: len(LONG_TEXT) // 2],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_clusters(rows):
    bags = {text: count_shingles(text) for _, text in rows}
    sizes = {text: bag.total() for text, bag in bags.items()}
    clusters = {text: frozenset([text]) for text in bags}
    for left, right in combinations(bags, 2):
        if (
            0.5 < sizes[left] / sizes[right] < 2
            and similarity(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    expected = Counter()
    for texts in set(clusters.values()):
        ids = sorted(
            (doc_id for doc_id, text in rows if text in texts),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("block_shingles", [NearDuplicateSettings.block_shingles, 900])
def test_clusters_match_brute_force(spark, block_shingles):
    rows = corpus()
    clusters_df = find_near_duplicate_clusters(
        documents(spark, rows), NearDuplicateSettings(block_shingles=block_shingles)
    )
    assert collect_row_counts(
        clusters_df, "doc_id", "class_id", "class_size", "kept"
    ) == brute_force_clusters(rows)
