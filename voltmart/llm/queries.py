"""Predefined corpus jobs over a data directory's ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.attention import GatedAttention
from voltmart.llm.chat_format import format_conversations
from voltmart.llm.corpus import read_corpus_table
from voltmart.llm.decontamination import with_benchmark_matches
from voltmart.llm.exact_duplicates import find_exact_duplicate_groups
from voltmart.llm.mixing import MixSettings, mix_sources
from voltmart.llm.near_duplicates import find_near_duplicate_clusters
from voltmart.llm.pseudonyms import pseudonymise
from voltmart.llm.quality import (
    QUALITY_THRESHOLD,
    is_held_out,
    train_quality_model,
    with_quality_scores,
)
from voltmart.llm.repeated_passages import remove_repeated_passages
from voltmart.llm.secret_scan import EXAMPLE, LIVE, scan_for_secrets
from voltmart.llm.token_counts import with_token_counts

CONTEXT_TOKENS = 1024
TRAINING_MIX = MixSettings(target_entropy=0.98, max_epochs=2.0, budget=0.8)
PSEUDONYM_KEY_SETTING = "spark.voltmart.pseudonyms.secret"
TRIAL_KEY = "a public key, for trial runs only"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = with_token_counts(_read_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text, using the key in the Spark config ``spark.voltmart.pseudonyms.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymised = pseudonymise(_read_documents(spark, data_dir), key)
    n_replaced = F.size("pii_kinds").cast("long")
    kinds = F.array_join(F.array_distinct("pii_kinds"), ",")
    return pseudonymised.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_for_secrets(
        _read_documents(spark, data_dir), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(filter_secrets("certain", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
        F.array_join("secrets.verdict", ",").alias("verdicts"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is kept as the cluster's representative."""
    return find_near_duplicate_clusters(_read_documents(spark, data_dir)).drop(
        "row_key"
    )


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as token ids, with a mask marking the assistant tokens."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Train the quality classifier on the labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it is in the holdout fold."""
    scored = with_quality_scores(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    matched = with_benchmark_matches(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("benchmark_matches").cast("long")
    best_match = F.get("benchmark_matches", 0)
    match_columns = (
        best_match[name].alias(name)
        for name in ("item_id", "similarity", "first_word", "n_words")
    )
    return matched.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        *match_columns,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its epoch and position in training order."""
    return mix_sources(_read_documents(spark, data_dir), TRAINING_MIX).drop(
        "text", "lang", "n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one (50-byte substrings), and a hash of the rest."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), match_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, after whitespace normalisation."""
    return find_exact_duplicate_groups(_read_documents(spark, data_dir)).drop("row_key")
