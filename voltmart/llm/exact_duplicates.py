"""Exact deduplication in three stages, so that large duplicate groups do not cause task skew.

Duplicates are merged within each batch, then by digest and salt, and finally the per-salt representatives
are merged by digest. Every stage compares the full text, so the digest only determines partitioning
and a hash collision cannot merge different texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.llm.arrays import changes, runs
from voltmart.llm.corpus import ROW_KEY_TYPE, serialise_metadata, row_key, sanitise_text
from voltmart.llm.tasks import to_list_array, map_texts
from voltmart.operators.ranking import top_per_key
from voltmart.sources.scratch import materialize

LOCAL_BATCH_BYTES = 2**24


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, the most common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    digest: Callable[[Column], Column] = F.xxhash64,
    salts: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for every row.

    Rows with identical normalised text form a group. Exactly one row per group is kept: the one with the
    smallest id, or a single copy if that row is duplicated. Null text is treated as empty, and null ids
    sort last. Other columns are ignored, and empty input produces no rows.
    """
    content = _content(docs, normalise, digest, salts)
    schema = f"digest bigint, salt int, text string, members array<{ROW_KEY_TYPE}>"
    # Sort so that a retried task produces the same groups regardless of input order.
    batch_groups = map_texts(
        content.sortWithinPartitions("digest", "row_key"),
        _deduplicate_batch,
        schema,
        LOCAL_BATCH_BYTES,
    )
    # Copies of the same row share a salt, so also spread large groups by partition id.
    salt_offset = F.when(F.size("members") >= salts, F.spark_partition_id()).otherwise(
        0
    )
    batch_groups = batch_groups.withColumn(
        "salt", F.pmod(F.col("salt") + salt_offset, F.lit(salts))
    )
    groups = batch_groups.join(
        _find_duplicate_digests(content, salts), ["digest", "salt"], "left"
    ).select(
        "digest",
        "salt",
        "members",
        F.sha2("text", 256).alias("text_sha256"),
        # Texts with a unique digest need no comparison, so keep them out of later shuffles.
        F.when(F.col("is_repeated"), F.col("text")).alias("text"),
        F.col("members")[0]["doc_id"].alias("keep_id"),
        F.size("members").alias("group_size"),
    )
    salted = _merge(groups, "salt").withColumnRenamed("kept", "won_salt")
    # Rows eliminated within their salt pass through the last stage without text, in separate window partitions.
    salted = salted.withColumns(
        {
            "variant": F.dense_rank().over(
                Window.partitionBy("digest", "salt").orderBy("text")
            ),
            "text": F.when(F.col("won_salt"), F.col("text")),
            "lost_in": F.when(~F.col("won_salt"), F.col("salt")),
        }
    )
    return _propagate_to_members(
        materialize(_merge(salted, "lost_in").drop("text", "lost_in"))
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    digest: Callable[[Column], Column] = F.xxhash64,
    salts: int = 256,
) -> DataFrame:
    """Return the row that :func:`find_exact_duplicate_groups` keeps for each group, with all columns unchanged.

    Full rows are carried through the stages, so the corpus is shuffled once and needs no join back to the input.
    """
    content = _content(
        docs,
        normalise,
        digest,
        salts,
        serialise_metadata(),
        F.struct("*").alias("document"),
    )
    batch_deduped = _deduplicate_within_batches(content)
    # Each duplicate digest takes only a few bytes, so use a shuffle hash join to avoid sorting the documents.
    duplicate_digests = materialize(_find_duplicate_digests(content, salts)).hint(
        "shuffle_hash"
    )

    comparison_cols = {
        "text": normalise(sanitise_text("document.text")),
        "others": serialise_metadata(F.col("document")),
    }
    candidates = batch_deduped.join(
        duplicate_digests, ["digest", "salt"], "semi"
    ).withColumns(comparison_cols)
    order = [
        F.asc_nulls_last("document.doc_id"),
        F.xxhash64("document.text"),
        F.asc("others"),
    ]
    for dedup_keys in (["digest", "salt", "text"], ["digest", "text"]):
        candidates = top_per_key(candidates, dedup_keys, order, 1, "place")
    unique_docs = batch_deduped.join(duplicate_digests, ["digest", "salt"], "anti")
    return (
        unique_docs.select("document")
        .union(candidates.select("document"))
        .select("document.*")
    )


def _content(
    docs: DataFrame,
    normalise: Callable[[Column], Column],
    digest: Callable[[Column], Column],
    salts: int,
    *extra_cols: Column,
) -> DataFrame:
    return docs.select(
        row_key(), normalise(sanitise_text()).alias("text"), *extra_cols
    ).withColumns(
        {
            "digest": digest(F.col("text")).cast("long"),
            "salt": F.pmod(F.hash("row_key"), F.lit(salts)),
        }
    )


def _group_equal_texts(
    batch: pa.RecordBatch, *tiebreakers: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sort indices that group equal texts, with the row to keep first, and each group's start and length."""
    keys = batch["row_key"]
    text_codes = batch["text"].dictionary_encode().indices
    columns = {
        "content": text_codes,
        "doc_id": keys.field("doc_id"),
        "text_hash": keys.field("text_hash"),
    }
    columns |= {name: batch[name] for name in tiebreakers}
    order = pc.sort_indices(
        pa.table(columns), [(name, "ascending") for name in columns]
    ).to_numpy()
    return order, *runs(changes(text_codes.to_numpy()[order]))


def _deduplicate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Reduce the batch to one row per distinct text, with the group's sorted row keys in ``members``."""
    order, group_starts, sizes = _group_equal_texts(batch)
    representatives = batch.select(["digest", "salt", "text"]).take(order[group_starts])
    yield representatives.append_column(
        "members", to_list_array(batch["row_key"].take(order), sizes)
    )


def _deduplicate_within_batches(content: DataFrame) -> DataFrame:
    """Keep one ``document`` per distinct text in each batch.

    Each row carries a single copy of its raw text. Texts that only match after normalisation are merged in later stages.
    """

    def keep_first_per_text(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        order, group_starts, _ = _group_equal_texts(batch, "others")
        yield batch.select(["digest", "salt", "text", "document"]).take(
            order[group_starts]
        )

    document = F.col("document")
    doc_text = F.col("document.text")
    # Move the text out of the struct, leaving a placeholder that distinguishes null from empty text.
    split_cols = {
        "text": F.coalesce(doc_text, F.lit("")),
        "document": document.withField("text", F.left(doc_text, F.lit(0))),
    }
    # Non-nullable keys stop Spark from adding null filters for joins, so several joins can reuse the same shuffle.
    schema = f"digest bigint not null, salt int not null, text string, {content.select(document).schema.toDDL()}"
    deduped = map_texts(
        content.withColumns(split_cols), keep_first_per_text, schema, LOCAL_BATCH_BYTES
    )
    return deduped.select(
        "digest",
        "salt",
        document.withField("text", F.concat(doc_text, "text")).alias("document"),
    )


def _find_duplicate_digests(content: DataFrame, salts: int) -> DataFrame:
    """Return the digests shared by multiple rows, paired with every salt those rows may be assigned."""
    counts = content.groupBy("digest").agg(
        F.count("*").alias("rows"), F.collect_set("salt").alias("salts")
    )
    possible_salts = F.when(
        F.col("rows") >= salts, F.sequence(F.lit(0), F.lit(salts - 1))
    ).otherwise(F.col("salts"))
    return counts.where("rows > 1").select(
        "digest",
        F.explode(possible_salts).alias("salt"),
        F.lit(True).alias("is_repeated"),
    )


def _merge(groups: DataFrame, partition_col: str) -> DataFrame:
    """Aggregate ``keep_id`` and ``group_size`` by digest, ``partition_col`` and text; mark the first group ``kept``."""
    order = F.asc_nulls_last("keep_id"), F.col("members")[0]["text_hash"]
    window = Window.partitionBy("digest", partition_col, "text").orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.withColumns(
        {
            "keep_id": F.min("keep_id").over(unbounded_window),
            "group_size": F.sum("group_size").over(unbounded_window),
            "kept": F.row_number().over(window) == 1,
        }
    )


def _propagate_to_members(merged: DataFrame) -> DataFrame:
    """Propagate each per-salt representative's result to its duplicate groups, then explode groups into rows."""
    join_keys = ["digest", "salt", "variant"]
    representatives = merged.where("won_salt")
    duplicates = (
        merged.where("NOT won_salt")
        .drop("keep_id", "group_size")
        .withColumn("kept", F.lit(False))
    )
    resolved = representatives.unionByName(
        duplicates.join(
            representatives.select(*join_keys, "keep_id", "group_size"), join_keys
        )
    )
    return resolved.select(
        "*", F.posexplode("members").alias("place", "row_key")
    ).select(
        "row_key.doc_id",
        "keep_id",
        "group_size",
        (F.col("kept") & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
        "row_key",
    )
