import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from voltmart.llm.attention import GatedAttention, Weights
from voltmart.llm.corpus import read_corpus_table
from voltmart.llm.passages import PASSAGE_BYTES, encode_passages
from voltmart.llm.quality import (
    TrainingSettings,
    train_quality_model,
    with_quality_scores,
)
from voltmart.llm.queries import quality_scores
from voltmart.sources.inputs import create_literal_df


def generate_noisy_text(seed, words_before, words_after):
    """Generate synthetic text containing one deliberately noisy span."""
    return f"{generate_text(seed, words_before)} {generate_text(-seed, 70).replace(' ', '$$$ ')} {generate_text(seed + 1000, words_after)}"


def make_training_examples(count):
    clean_texts = [generate_text(seed, 50 + 9 * seed) for seed in range(count)]
    noisy_texts = [
        generate_noisy_text(seed, seed * 7 % 400, seed * 11 % 400)
        for seed in range(count)
    ]
    return clean_texts + noisy_texts, [1] * count + [0] * count


def test_gradients_match_finite_differences():
    texts, labels = make_training_examples(3)
    bags, labels, rng = (
        encode_passages(pa.array(texts)),
        np.array(labels),
        np.random.default_rng(0),
    )
    model = GatedAttention.fit(bags, labels, steps=1, seed=0)
    weights = Weights(*(array.astype(float) for array in model.weights))

    def compute_loss(perturbed_weights):
        scores = (
            GatedAttention(perturbed_weights, model.centre, model.spread)
            .forward(bags)
            .scores
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    gradients = GatedAttention(weights, model.centre, model.spread).gradients(
        bags, labels
    )
    for name, array, gradient in zip(Weights._fields, weights, gradients, strict=True):
        step = 1e-6 * rng.normal(size=array.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: array + step})
        ) - compute_loss(weights._replace(**{name: array - step}))
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4), name


def test_attention_locates_noisy_passage_using_only_document_labels():
    texts, labels = make_training_examples(80)
    model = GatedAttention.fit(
        encode_passages(pa.array(texts)), np.array(labels), steps=300, seed=0
    )
    clean_output, noisy_output = (
        model.forward(encode_passages(pa.array([t])))
        for t in (generate_text(500, 1500), generate_noisy_text(500, 1500, 0))
    )
    assert clean_output.scores[0] > 0.9 and noisy_output.scores[0] < 0.3
    assert noisy_output.attention[-2:].sum() > 0.5


def test_passages_cover_every_byte():
    texts = ["", "x" * PASSAGE_BYTES, "é" * PASSAGE_BYTES + "x"]
    features, counts = encode_passages(pa.array(texts))
    assert counts.tolist() == [1, 1, 3]
    assert features[:, -1].sum() * PASSAGE_BYTES == 3 * PASSAGE_BYTES + 1


def test_held_out_documents_are_classified_correctly(spark, sample_dir):
    labels = dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    scored_rows = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored_rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            > 0.95
        )


def test_model_is_unaffected_by_edge_case_labels_and_partitioning(spark):
    texts, label_values = make_training_examples(20)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    labels = list(enumerate(label_values))
    edge_case_labels = [
        *labels,
        *labels[:5],
        (0, None),
        (None, 1),
        (777, 0),
        (905, 0),
        (905, 1),
        (904, 7),
    ]
    settings = TrainingSettings(max_documents=30, max_passages=100, steps=20)
    baseline_model, edge_case_model = (
        train_quality_model(
            documents(spark, rows, n),
            create_literal_df(spark, label_rows, "doc_id long, y int"),
            "y",
            settings,
        )
        for n, label_rows in ((2, labels), (5, edge_case_labels))
    )
    assert all(map(np.array_equal, baseline_model.weights, edge_case_model.weights))

    scores = (
        with_quality_scores(documents(spark, EDGE_CASE_ROWS), baseline_model)
        .select("text", "score")
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([1, 1], 1), ([0], 0)])
def test_score_is_constant_with_fewer_than_two_classes(labels, score):
    bags = encode_passages(pa.array(["some", "texts"]))
    model = GatedAttention.fit(
        bags.take(np.arange(len(labels))), np.array(labels), steps=5, seed=0
    )
    assert model.forward(bags).scores.tolist() == [score, score]
