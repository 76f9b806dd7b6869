"""Document quality classifier that learns passage-level attention from document-level labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.llm.attention import GatedAttention
from voltmart.llm.corpus import sanitise_text
from voltmart.llm.passages import FEATURES, PassageBags, encode_passages
from voltmart.llm.tasks import map_texts, apply_text_udf
from voltmart.operators.ranking import top_per_key
from voltmart.sources.scratch import materialize, scratch_scope

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting the model on the driver, using a random sample of complete labelled documents.

    The sample is capped at ``max_documents`` and ``max_passages``; each passage uses 0.8 kB.
    """

    max_documents: int = 5_000
    max_passages: int = 40_000
    steps: int = 600
    seed: int = 0


def is_held_out(n_folds: int = 4, holdout_fold: int = 2) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
        == holdout_fold,
        F.lit(False),
    )


@scratch_scope()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: TrainingSettings = TrainingSettings(),
) -> GatedAttention:
    """Train a model to predict the ``label`` column of ``labels`` (0 or 1 per ``doc_id``) from text alone.

    Null, orphaned and conflicting labels are dropped, and duplicate labels count once. If an id has
    multiple texts, only one is used. The model is independent of row order and partitioning.
    See :meth:`GatedAttention.fit` for the behaviour on empty or single-class input.
    """
    bags, targets = _collect_training_sample(
        _labelled_examples(docs, labels, label, settings), settings.max_passages
    )
    return GatedAttention.fit(bags, targets, settings.steps, settings.seed)


def with_quality_scores(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 given all passages of the text. Does not shuffle.

    Null and empty texts are scored as one empty passage. All rows are preserved, including duplicates,
    and empty input returns no rows. An existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _quality_score(docs.sparkSession, model))


def drop_low_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`with_quality_scores` score is at least ``threshold``."""
    return docs.where(_quality_score(docs.sparkSession, model) >= threshold)


def _quality_score(spark: SparkSession, model: GatedAttention) -> Column:
    return apply_text_udf(
        spark,
        lambda texts: pa.array(
            model.forward(encode_passages(texts)).scores.astype(float)
        ),
        "double",
    )


def _labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, settings: TrainingSettings
) -> DataFrame:
    label_value = F.col(label).cast("int")
    valid_labels = labels.where(label_value.isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_value).alias("label"), F.max(label_value).alias("most")
    )
    consistent_labels = label_ranges.where("label = most").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    candidates = consistent_labels.select(
        "doc_id", "label", F.xxhash64("doc_id", F.lit(settings.seed)).alias("draw")
    )
    sampled_labels = materialize(
        candidates.orderBy("draw", "doc_id").limit(settings.max_documents)
    )
    examples = docs.select("doc_id", sanitise_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return top_per_key(examples, ["doc_id"], [F.xxhash64("text")], 1, "place")


def _collect_training_sample(
    examples: DataFrame, max_passages: int
) -> tuple[PassageBags, np.ndarray]:
    """Collect float16 passage features and labels for the examples that fit in ``max_passages``, sorted by ``doc_id``."""
    encoded = materialize(_encode_examples(examples))
    # The unpartitioned window is safe: it sees at most max_documents rows, without their features.
    cumulative_passages = F.sum("passages").over(Window.orderBy("draw", "doc_id"))
    within_budget = encoded.select("doc_id", cumulative_passages.alias("so_far")).where(
        F.col("so_far") <= max_passages
    )
    sample = sorted(
        encoded.join(F.broadcast(within_budget), "doc_id", "semi").collect()
    )
    features = np.frombuffer(
        b"".join(row.features for row in sample), np.float16
    ).reshape(-1, FEATURES)
    counts, targets = (
        np.array([row[name] for row in sample], np.int64)
        for name in ("passages", "label")
    )
    return PassageBags(features, counts), targets


def _encode_examples(examples: DataFrame) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features, counts = encode_passages(batch["text"])
        packed_features = [
            doc_features.tobytes()
            for doc_features in np.split(
                features.astype(np.float16), np.cumsum(counts)[:-1]
            )
        ]
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "draw", "label")
        }
        yield pa.record_batch(
            {**passthrough_columns, "passages": counts, "features": packed_features}
        )

    inputs = examples.select(F.col("doc_id").cast("long"), "draw", "label", "text")
    return map_texts(
        inputs,
        encode_batch,
        "doc_id bigint, draw bigint, label int, passages bigint, features binary",
    )
