"""Centres of adoption by k-means, started from the biggest counties so that the result is repeatable.

Spark's own k-means takes no starting centres through the DataFrame API, so the iterations are written out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.fields import is_valid_coordinate
from voltmart.functions.rules import is_in_state
from voltmart.sources.inputs import create_literal_df

NUM_CLUSTERS = 12
NUM_ITERATIONS = 10

Batches = Iterator[pa.RecordBatch]
Point = tuple[float, float]


def _get_valid_points(silver: DataFrame) -> DataFrame:
    """Return valid in-state coordinates, excluding (0, 0), which exports use for unknown locations."""
    lon, lat = F.col("lon"), F.col("lat")
    points = silver.where(is_in_state()).select("county", "vehicle_location.*")
    return points.where(is_valid_coordinate(lon, lat) & ((lon != 0) | (lat != 0)))


def _get_initial_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    by_county = points.where(F.col("county").isNotNull()).groupBy("county")
    means = by_county.agg(
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.count("*").alias("points"),
    )
    return [
        (row.lon, row.lat)
        for row in means.orderBy(F.desc("points"), "county").take(num_clusters)
    ]


def _pack_point_blocks(points: DataFrame) -> DataFrame:
    """Pack each Arrow batch of points into one row of raw doubles to avoid per-row overhead in each iteration."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            block = np.concatenate([batch["lon"].to_numpy(), batch["lat"].to_numpy()])
            yield pa.record_batch({"block": [block.tobytes()]})

    return points.select("lon", "lat").mapInArrow(pack_batches, "block binary")


def _compute_cluster_means(blocks: DataFrame, centroids: list[Point]) -> DataFrame:
    """Compute the mean and count of the points nearest each centroid. Ties go to the lowest centroid index."""
    centroid_lon, centroid_lat = np.array(centroids).T[:, :, np.newaxis]
    num_clusters = len(centroids)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((3, num_clusters))
        for batch in batches:
            for block in batch["block"]:
                lon, lat = np.frombuffer(block.as_buffer()).reshape(2, -1)
                cluster_ids = (
                    (lon - centroid_lon) ** 2 + (lat - centroid_lat) ** 2
                ).argmin(axis=0)
                sums += [
                    np.bincount(cluster_ids, weights, num_clusters)
                    for weights in (lon, lat, None)
                ]
        yield pa.record_batch(
            [np.arange(num_clusters), *sums], ["centre", "lon", "lat", "points"]
        )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "centre long, lon double, lat double, points double"
    )
    means = [(F.sum(name) / F.sum("points")).alias(name) for name in ("lon", "lat")]
    return (
        partial_sums.where(F.col("points") > 0)
        .groupBy("centre")
        .agg(*means, F.sum("points").cast("long").alias("points"))
    )


def find_hotspots(
    silver: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Run Lloyd's algorithm and return each centroid with its vehicle count from the final iteration.

    Each iteration scans the cached points once, then shuffles and collects ``num_clusters`` means.
    """
    points = _get_valid_points(silver)
    centroids, means = _get_initial_centroids(points, num_clusters), {}
    blocks = _pack_point_blocks(points).persist()
    try:
        for _ in range(num_iterations if centroids else 0):
            means = {
                row.centre: row
                for row in _compute_cluster_means(blocks, centroids).collect()
            }
            centroids = [
                (means[i].lon, means[i].lat) if i in means else centroid
                for i, centroid in enumerate(centroids)
            ]
    finally:
        blocks.unpersist()
    rows = [
        (i + 1, *centroid, means[i].points if i in means else 0)
        for i, centroid in enumerate(centroids)
    ]
    return create_literal_df(
        silver.sparkSession,
        rows,
        "cluster_no long, lon double, lat double, vehicle_count long",
    )
