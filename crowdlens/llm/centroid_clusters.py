"""k-means clusters of vectors by a tournament of bisecting planes.

The plane halfway between two centroids tells which one is nearer: an integer
normal and threshold for each pair are computed once per pass. A vector starts
with the first centroid as winner and takes k - 1 sign tests, each against the
next centroid; on the plane, the smaller number wins. Only the last winner's
distance is computed. All arithmetic is on integers, so results don't depend on
how the rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.durable import checkpointed
from crowdlens.llm.vectors import digest, floored_means, group_sums, scaled_vectors

SIZE, SCALE = 64, 64
CLUSTERS, PASSES = 16, 3


class Bisectors:
    """Planes between all pairs of ``centroids`` (k x size integers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """Number of the centroid nearest to each row of ``x``."""
        winner = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", x, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner


def first_centroids(vectors: DataFrame, k: int, seed: int, size: int, scale: int) -> np.ndarray:
    """The usable vectors with the ``k`` smallest hashes of seed and ``vec_id``."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_vectors(batch, size, scale)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"].take(pa.array(rows)),
                                              "x": pa.array(list(x), pa.list_(pa.int64()))})

    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(usable, "vec_id long, x array<long>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(order.asc_nulls_last(), "x").limit(k).collect()
    return np.array([r["x"] for r in rows], np.int64).reshape(len(rows), size)


def centroid_clusters(vectors: DataFrame, k: int = CLUSTERS, passes: int = PASSES, seed: int = 1,
                      size: int = SIZE, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors(vec_id, embedding)`` and the final centroids.

    The table has vec_id, cluster and distance (squared) for each vector of
    ``size`` finite components, each taken as floor(scale * x); other rows are
    left out. Each pass moves a centroid to the floored mean of its vectors; an
    empty one stays. With fewer than ``k`` vectors there are as many clusters as
    vectors, and none for an empty table. Repeated rows count as often as they occur.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    centroids = first_centroids(vectors, k, seed, size, scale)

    for _ in range(passes if len(centroids) else 0):
        planes = Bisectors(centroids)

        def sums(batches: Iterator[pa.RecordBatch], planes: Bisectors = planes) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(len(planes.centroids), np.int64), np.zeros_like(planes.centroids)
            for batch in batches:
                x = scaled_vectors(batch, size, scale)[1]
                more = group_sums(planes.nearest(x), x, len(n))
                n, total = n + more[0], total + more[1]
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"group_id": used, "n": n[used],
                                              "sums": pa.array(list(total[used]), pa.list_(pa.int64()))})

        partial = vectors.mapInArrow(sums, "group_id long, n long, sums array<long>")
        for number, mean in floored_means(partial, size).items():
            centroids[number] = mean

    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_vectors(batch, size, scale)
            cluster = planes.nearest(x)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(rows)), "cluster": cluster.astype(np.int32),
                "distance": ((x - planes.centroids[cluster]) ** 2).sum(axis=1) if len(x) else pa.array([], pa.int64())})

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance, inertia and centroid hash of every usable vector of ``embeddings``."""
    clusters, centroids = centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
    clusters = checkpointed(clusters)
    per_cluster = {r["cluster"]: r["d"] for r in clusters.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    facts = spark.createDataFrame(
        [(i, per_cluster.get(i, 0), sum(per_cluster.values()), digest(c)) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
