"""Near-duplicate clustering: BagMinHash LSH finds candidates, exact weighted Jaccard similarity verifies them.

The result is equivalent to verifying every pair of documents that share a band, without generating those pairs:

1. Collapse documents with identical shingle bags into one node.
2. In each LSH bucket, verify every node against one hub, the node with the largest total bucket size.
   This resolves nearly all of a near-duplicate group with one comparison per member.
3. Resolve buckets whose remaining members are not yet known to be connected by exact comparison, in
   bounded-size tiles that emit only spanning edges.

Only the last step can be superlinear in the input: its cost is the bucket size times the number of
members that neither match the hub nor can be pruned as unmatchable.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.llm.bag_minhash import compute_band_keys, compute_signatures
from voltmart.llm.bags import (
    Bags,
    jaccard,
    find_spanning_edges,
    compute_paired_similarities,
)
from voltmart.llm.corpus import (
    ROW_KEY_TYPE,
    join_documents,
    filter_kept_documents,
    row_key,
    sanitise_text,
)
from voltmart.llm.tasks import to_list_array, map_texts
from voltmart.operators.components import connected_components
from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import (
    materialize,
    build_and_materialize,
    materialize_with_metric,
)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingling, similarity and LSH settings for near-duplicate detection.

    The default bands miss a pair with probability 5e-5 at the threshold, and 2e-10 at similarity 0.9.
    ``block_shingles`` bounds the memory of a task that resolves a bucket, and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    block_shingles: int = 500_000


def find_near_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``row_key`` for every input row.

    Two documents share an edge if the weighted Jaccard similarity of their full-text shingles meets
    the threshold. Each connected component is a cluster, with its smallest ``doc_id`` as ``class_id``.
    Exactly one row with that id is kept per cluster, even with duplicate rows. Null ids sort last.

    Case and punctuation are ignored. A text shorter than a shingle matches only the same words, and
    a text without words only the same characters; null is treated as empty text. Other columns are
    ignored, and empty input returns no rows.
    """

    def build_clusters() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, settings))
        sort_key = F.struct(
            F.isnull("row_key.doc_id").alias("lacks_id"), "row_key", "node"
        )
        distinct_bags = sketches.groupBy("bag", "size").agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        nodes = materialize(distinct_bags.withColumn("node", F.col("first.node")))
        return _assign_classes(
            sketches,
            nodes,
            connected_components(_build_similarity_edges(docs, nodes, settings)),
        )

    return build_and_materialize(build_clusters)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the row that :func:`find_near_duplicate_clusters` keeps for each cluster, with all columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicate_clusters(docs, settings))


def _compute_sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bags = Bags.of_texts(batch["text"], settings.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, settings.bands * settings.band_rows),
            settings.bands,
        )
        bands = to_list_array(
            band_keys.reshape(-1), np.full(len(band_keys), settings.bands)
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "bag": bags.digests(),
                "size": bags.sizes,
                "bands": bands,
            }
        )

    schema = f"row_key {ROW_KEY_TYPE}, bag binary, size bigint, bands array<bigint>"
    sketches = map_texts(docs.select(row_key(), sanitise_text()), sketch_batch, schema)
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _build_similarity_edges(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within buckets would."""
    banded = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    members = lookup_join(
        banded, banded.groupBy("bucket").count().where("count > 1"), ["bucket"], "inner"
    )
    hub_priority = F.struct(
        F.sum("count").over(Window.partitionBy("node")).alias("neighbours"),
        "node",
        "size",
    )
    members = materialize(
        members.select("bucket", "node", "size", hub_priority.alias("standing"))
    )

    candidate_nodes = nodes.join(members, "node", "semi").select(
        "node", "first.row_key"
    )
    texts = join_documents(docs.select("doc_id", "text"), candidate_nodes).select(
        "node", "document.text"
    )
    texts = materialize(texts.select("node", sanitise_text()))

    hubs = members.groupBy("bucket").agg(F.max("standing").alias("hub"))
    spokes = lookup_join(members.drop("standing"), hubs, ["bucket"], "inner").where(
        "node != hub.node"
    )
    hub_matches = materialize(_verify_hub_matches(spokes, texts, settings))

    # Nodes that match the same hub are transitively connected, so label them with its node id.
    labels = hub_matches.groupBy("node").agg(F.max("hub")["node"].alias("label"))
    labelled = spokes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    labelled = labelled.select(
        "bucket", "node", "size", "label", F.expr("label != hub.node").alias("is_stray")
    )
    return (
        hub_matches.select("node", "hub.node")
        .toDF("one", "other")
        .union(_link_unmatched_nodes(labelled, texts, settings))
    )


def _verify_hub_matches(
    spokes: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bags = (
            Bags.of_texts(batch[name], settings.shingle_words)
            for name in ("text", "hub_text")
        )
        yield batch.select(["node", "hub"]).filter(
            compute_paired_similarities(*bags) >= settings.threshold
        )

    size_filter = (
        F.least("size", "hub.size") / F.greatest("size", "hub.size")
        >= settings.threshold
    )
    pairs = (
        spokes.where(size_filter)
        .groupBy("node")
        .agg(F.collect_set("hub").alias("hubs"))
    )
    pairs = pairs.join(texts, "node").select(
        "node", "text", F.explode("hubs").alias("hub")
    )
    # Salt the join to avoid skew on high-degree hubs: replicate the hub's text once per block of spokes.
    n_blocks = _blocks(
        F.col("hub.neighbours") / settings.bands * F.col("hub.size"), settings
    )
    pairs = pairs.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    hub_texts = (
        spokes.select("hub").distinct().join(texts, F.col("hub.node") == F.col("node"))
    )
    hub_texts = hub_texts.select(
        "hub",
        F.col("text").alias("hub_text"),
        F.explode(_index_range(n_blocks)).alias("block"),
    )
    text_pairs = pairs.join(hub_texts, ["hub", "block"]).drop("block")
    return map_texts(
        text_pairs,
        verify_batch,
        text_pairs.select("node", "hub").schema.toNullable().toDDL(),
    )


def _link_unmatched_nodes(
    labelled: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges between labels within each bucket.

    Every edge involves an unmatched member (``is_stray``), one that is not labelled with its bucket's hub.
    """
    members = materialize(labelled)
    buckets, max_blocks = materialize_with_metric(
        _multi_label_buckets(members, settings), F.max("blocks")
    )
    if max_blocks > 1:
        large_bucket_members = lookup_join(
            members, buckets.where("blocks > 1"), ["bucket"], "inner"
        )
        members = materialize(
            members.join(
                _unmatchable_members(large_bucket_members, texts, settings),
                ["node", "bucket"],
                "anti",
            )
        )
        buckets = _multi_label_buckets(members, settings)

    def get_tile_id(unmatched_block: Column, block: Column) -> Column:
        return unmatched_block * F.col("blocks") + block

    # A tile pairs one block of a bucket's unmatched members with one block of all its members.
    node_unmatched_block, node_block = (
        F.pmod(F.xxhash64("node"), F.col(name)) for name in ("stray_blocks", "blocks")
    )
    member_tiles = F.transform(
        _index_range(F.col("stray_blocks")),
        lambda unmatched_block: get_tile_id(unmatched_block, node_block),
    )
    unmatched_tiles = F.transform(
        _index_range(F.col("blocks")),
        lambda block: get_tile_id(node_unmatched_block, block),
    )
    tiles = F.when(
        F.col("is_stray"), F.array_union(member_tiles, unmatched_tiles)
    ).otherwise(member_tiles)
    tiled = lookup_join(members, buckets, ["bucket"], "inner").join(texts, "node")
    tiled = tiled.select(
        "bucket", F.explode(tiles).alias("tile"), "label", "is_stray", "text"
    )

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        bags = Bags.of_texts(rows["text"].combine_chunks(), settings.shingle_words)
        unmatched_indices = np.flatnonzero(rows["is_stray"].to_numpy())
        edges = np.array(
            find_spanning_edges(
                bags, rows["label"].to_numpy(), unmatched_indices, settings.threshold
            ),
            np.int64,
        )
        return pa.table(
            dict(zip(("one", "other"), edges.reshape(-1, 2).T, strict=True))
        )

    return tiled.groupBy("bucket", "tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def _multi_label_buckets(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return buckets that have multiple labels, with block counts for all members and for unmatched members."""
    buckets = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_mixed"),
        F.min("size").alias("smallest"),
        _blocks(F.sum("size"), settings).alias("blocks"),
        _blocks(F.sum(F.when(F.col("is_stray"), F.col("size"))), settings).alias(
            "stray_blocks"
        ),
    )
    return buckets.where("is_mixed").drop("is_mixed")


def _unmatchable_members(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return members of large buckets that share too few shingles with all other labels to match any of them.

    Boilerplate shared by many distinct documents produces large buckets. Aggregating labels per shingle
    rules these out as near duplicates in linear time, whereas tiled comparison would take quadratic time.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_indices, shingle_hashes, counts = Bags.of_texts(
            batch["text"], settings.shingle_words
        ).weighted()
        node_columns = {
            name: batch[name].take(row_indices) for name in ("node", "label")
        }
        yield pa.record_batch(
            {**node_columns, "shingle": shingle_hashes.view(np.int64), "count": counts}
        )

    labelled_texts = members.select("node", "label").distinct().join(texts, "node")
    schema = "node bigint, label bigint, shingle bigint, count bigint"
    shingles = materialize(map_texts(labelled_texts, explode_shingles, schema))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("is_common"))
        .where("is_common")
    )
    shared_counts = (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(F.sum("count").alias("shared"))
    )
    overlap = F.coalesce("shared", F.lit(0))
    similarity_upper_bound = jaccard(
        overlap, F.col("size"), F.greatest(overlap, "smallest")
    )
    return (
        members.join(shared_counts, "node", "left")
        .where(similarity_upper_bound < settings.threshold)
        .select("node", "bucket")
    )


def _blocks(n_shingles: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(n_shingles / settings.block_shingles)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _assign_classes(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each row to its cluster. Only multi-row clusters are joined; other rows default to singletons."""
    node_components = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = node_components.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters = clusters.where("class_size > 1").select(
        "component",
        F.col("first.row_key.doc_id").alias("class_id"),
        F.col("first.node").alias("keeper"),
        "class_size",
    )
    clusters_by_bag = lookup_join(
        node_components.select("bag", "component"), clusters, ["component"], "inner"
    ).drop("component")
    return lookup_join(sketches.drop("bands"), clusters_by_bag, ["bag"]).select(
        "row_key.doc_id",
        F.coalesce("class_id", "row_key.doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.coalesce("keeper", "node") == F.col("node")).alias("kept"),
        "row_key",
    )
