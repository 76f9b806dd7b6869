"""Connected components of a graph given as a DataFrame of edges.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
component's size rather than with its diameter, and the edge count never increases.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize, materialize_with_metric


def connected_components(edges: DataFrame, links_per_task: int = 200_000) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that smallest node itself.

    ``edges`` must have exactly two columns of the same type.
    """
    src_col, dst_col = edges.columns
    links = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    links, link_count = materialize_with_metric(links, F.count("*"))
    num_partitions = link_count // links_per_task + 1
    links = _contract_locally(links, num_partitions, links_per_task)
    while not _has_converged(links):
        links = _contract_locally(
            _small_star(materialize(_large_star(links))), num_partitions, links_per_task
        )
    return links.withColumnRenamed("parent", "component")


def _smallest_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents, ["parent"]).select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(links, _smallest_parents(links), ["node"])
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))


def _contract_locally(
    links: DataFrame, num_partitions: int, max_nodes: int
) -> DataFrame:
    """Run union-find within each partition, about ``max_nodes`` nodes at a time, to reduce the iteration count."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
            nodes = list(parents)
            return pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=schema
            )

        for batch in batches:
            for node, parent in zip(
                batch["node"].to_pylist(), batch["parent"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted((find_root(node), find_root(parent)))
                if min_root != max_root:
                    parents[max_root] = min_root
            if len(parents) >= max_nodes:
                yield build_star_edges(batch.schema)
                parents.clear()
        if parents:
            yield build_star_edges(batch.schema)

    distinct_links = links.where(F.col("node") != F.col("parent")).distinct()
    return materialize(
        distinct_links.coalesce(num_partitions).mapInArrow(
            contract_partition, links.schema
        )
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    children = links.select("node", F.lit(True).alias("is_child"))
    endpoints = children.union(links.select("parent", F.lit(False)))
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.where((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()
