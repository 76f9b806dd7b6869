"""Read the corpus tables and join per-document decisions back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.operators.ranking import top_per_key
from voltmart.sources.filesystem import escape_glob
from voltmart.sources.inputs import repartition_if_small, table_path
from voltmart.sources.scratch import materialize_with_metric

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# A broadcast hash table of this many row key hashes takes about 60 MB.
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, repartitioning small document or conversation inputs to use all cores."""
    path = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(escape_glob(path))
    return (
        repartition_if_small(df, [path])
        if table_name in ("documents", "conversations")
        else df
    )


def sanitise_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit(""))).alias(col_name)


def row_key() -> Column:
    """Build a join key that tolerates duplicate or null ids. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE).alias("row_key")


def serialise_metadata(document: Column | None = None) -> Column:
    """Serialise the row or ``document`` struct to JSON, excluding ``text``, as a tiebreaker for rows sharing a key."""
    return F.to_json(
        (F.struct("*") if document is None else document).dropFields("text")
    ).alias("others")


def join_documents(
    docs: DataFrame, keyed_df: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Join ``keyed_df`` to ``docs`` on ``row_key``, adding the matching row as a ``document`` struct.

    Documents are deduplicated by key before the shuffle, keeping the first in metadata order. With at most
    ``max_broadcast_keys`` keys, a broadcast prefilter keeps unmatched documents out of the shuffle.
    """
    keyed_df, key_count = materialize_with_metric(keyed_df, F.count("*"))
    keyed_docs = _with_row_keys(docs)
    return keyed_df.join(
        _deduplicate_by_key(
            _prefilter_by_key_hash(keyed_docs, keyed_df, "semi")
            if key_count <= max_broadcast_keys
            else keyed_docs
        ),
        "row_key",
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the full rows of ``docs`` marked as ``kept`` in ``decisions``, which must have one row per input row.

    If at most ``max_broadcast_keys`` rows are dropped, only rows that may share a key with them are shuffled.
    """
    keyed_docs = _with_row_keys(docs)
    kept_keys = decisions.where("kept").select("row_key")
    dropped_keys, dropped_count = materialize_with_metric(
        decisions.where("NOT kept").select("row_key"), F.count("*")
    )
    if dropped_count > max_broadcast_keys:
        return kept_keys.join(_deduplicate_by_key(keyed_docs), "row_key").select(
            "document.*"
        )
    kept_candidates = _prefilter_by_key_hash(kept_keys, dropped_keys, "semi").join(
        _deduplicate_by_key(_prefilter_by_key_hash(keyed_docs, dropped_keys, "semi")),
        "row_key",
    )
    return (
        _prefilter_by_key_hash(keyed_docs, dropped_keys, "anti")
        .select("document")
        .union(kept_candidates.select("document"))
        .select("document.*")
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("document"), serialise_metadata())


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    return top_per_key(df, ["row_key"], [F.asc("others")], 1, "place").select(
        "row_key", "document"
    )


def _prefilter_by_key_hash(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a broadcast semi or anti join on the ``row_key`` hash. Collisions only add rows to the exact join."""
    hashes = F.broadcast(keys_df.select(F.xxhash64("row_key").alias("listed_hash")))
    return df.join(hashes, F.xxhash64("row_key") == F.col("listed_hash"), how)
