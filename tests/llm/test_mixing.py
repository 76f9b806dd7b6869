import math
from collections import Counter
from itertools import groupby

import pytest

from tests.comparison import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)
from voltmart.llm.mixing import REPEATS_PER_BLOCK, MixSettings, mix_sources

SOURCES = ["web"] * 600 + ["books"] * 150 + [None] * 60 + ["code"] * 20
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 20), source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = sum(
    (Counter({source: len(text.split())}) for _, text, source in ROWS), Counter()
)


def compute_source_weights(exponent):
    return {
        source: tokens**exponent / sum(t**exponent for t in TOKENS_BY_SOURCE.values())
        for source, tokens in TOKENS_BY_SOURCE.items()
    }


def collect_mixed_rows(spark, settings, partitions=3):
    return (
        mix_sources(documents(spark, ROWS, partitions), settings).drop("text").collect()
    )


def test_mix_meets_target_entropy_and_token_budgets(spark):
    mixed_rows = collect_mixed_rows(
        spark, MixSettings(target_entropy=0.9, max_epochs=10, budget=1.5)
    )
    weights = compute_source_weights(mixed_rows[0].exponent)
    assert -sum(
        weight * math.log(weight, 4) for weight in weights.values()
    ) == pytest.approx(0.9, abs=1e-6)
    for source, weight in weights.items():
        source_rows = sorted(
            (row for row in mixed_rows if row.source == source),
            key=lambda row: row.position,
        )
        budget = round(weight * 1.5 * TOKENS_BY_SOURCE.total())
        cumulative_tokens = 0
        for row in source_rows:
            assert row.position == pytest.approx(
                (cumulative_tokens + row.n_tokens / 2) / budget
            )
            assert (row.epoch, row.source_weight) == (
                cumulative_tokens // TOKENS_BY_SOURCE[source],
                pytest.approx(weight),
            )
            cumulative_tokens += row.n_tokens
        assert abs(cumulative_tokens - budget) <= 12
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_max_epochs_limits_upsampling(spark):
    mixed_rows = collect_mixed_rows(spark, MixSettings(target_entropy=1, max_epochs=3))
    assert compute_source_weights(mixed_rows[0].exponent)[
        "code"
    ] * TOKENS_BY_SOURCE.total() / TOKENS_BY_SOURCE["code"] == pytest.approx(
        3, abs=1e-5
    )
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 3


def test_mix_is_independent_of_partitioning(spark):
    settings = MixSettings(target_entropy=1, max_epochs=100, budget=0.3)
    single_partition, multi_partition = (
        {
            (r.doc_id, r.epoch, r.position)
            for r in collect_mixed_rows(spark, settings, n)
        }
        for n in (1, 5)
    )
    assert single_partition == multi_partition


def test_heavily_duplicated_row_is_interleaved_with_other_rows(spark):
    repeats = REPEATS_PER_BLOCK + 200
    rows = [
        *[(None, "the same row")] * repeats,
        *((doc_id, "any other row") for doc_id in range(2 * repeats)),
    ]
    single_partition, multi_partition = (
        sorted(
            collect_row_counts(
                mix_sources(documents(spark, rows, n)), "position", "doc_id"
            )
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    ordered_ids = [doc_id for _, doc_id in single_partition]
    assert Counter(ordered_ids) == Counter(doc_id for doc_id, _ in rows)
    assert max(len(list(run)) for _, run in groupby(ordered_ids)) < 20


def test_single_source_edge_case_rows_are_sampled_once_without_python_udfs(spark):
    mixed_df = mix_sources(documents(spark, EDGE_CASE_ROWS))
    non_blank_rows = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.strip()
    ]
    expected = Counter(
        (doc_id, text, len(text.encode().split()), 0) for doc_id, text in non_blank_rows
    )
    assert (
        collect_row_counts(mixed_df, "doc_id", "text", "n_tokens", "epoch") == expected
    )
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixSettings(max_epochs=2, budget=3)
