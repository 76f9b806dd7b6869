"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last
only filter rows, preserving every column, including extra ones. Every stage processes the full text, treats
null text as empty, accepts nulls in any other column, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from voltmart.llm.cli import build_job_parser, run_job
from voltmart.llm.corpus import read_corpus_table
from voltmart.llm.decontamination import drop_contaminated
from voltmart.llm.exact_duplicates import drop_exact_duplicates
from voltmart.llm.mixing import mix_sources
from voltmart.llm.near_duplicates import drop_near_duplicates
from voltmart.llm.quality import drop_low_quality
from voltmart.llm.queries import TRAINING_MIX, quality_model
from voltmart.sources.scratch import build_and_materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Equal texts get the same prediction."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-blank documents, returning one row per draw. Mix columns overwrite input columns of the same name."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", draw_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return build_and_materialize(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    parser = build_job_parser("Turn raw documents into a training mix.")
    run_job(run, parser.parse_args())


if __name__ == "__main__":
    main()
