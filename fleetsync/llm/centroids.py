"""Clustering of vectors around centroids in exact integer arithmetic, with built-in functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.session import materialize

CLUSTERS = 8
ROUNDS = 10
SEED = 3
WIDTH = 64
SCALE = 1024  # steps of the integer grid for each unit of a component


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def on_grid(vector: Column | str, scale: int = SCALE) -> Column:
    """Every component as the integer floor(scale * x)."""
    return F.transform(F.col(vector) if isinstance(vector, str) else vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def squared_distance(point: Column, centroid: list[int]) -> Column:
    gaps = F.zip_with(point, F.lit(centroid).cast("array<long>"), lambda x, c: (x - c) * (x - c))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def nearest(point: Column | str, centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid; of equally near ones, the smaller number."""
    point = F.col(point) if isinstance(point, str) else point
    return F.array_min(F.array(*[F.struct(squared_distance(point, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of the points nearest to it, rounded down; where there are none, it stays.

    Sums are made in every task before the shuffle, so a cluster of any size reaches it as one row a task.
    """
    width = len(centroids[0])
    sums = points.groupBy(nearest("point", centroids)["cluster"].alias("cluster")).agg(
        F.count("*").alias("count"), *[F.sum(F.col("point")[i]).alias(f"sum_{i}") for i in range(width)]
    )
    found = {r["cluster"]: [r[f"sum_{i}"] // r["count"] for i in range(width)] for r in sums.collect()}
    return [found.get(i, c) for i, c in enumerate(centroids)]


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, width: int = WIDTH, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    Vectors are cut to the grid of ``on_grid``. Centroids start at the vectors whose ids come first
    by the SHA-256 of ``<seed>:<id>``, and move ``rounds`` times; then vectors are assigned once
    more. Distances are squared and exact. ``cluster_inertia`` and ``inertia`` are their sums over
    the cluster and over all vectors; ``centroid_sha256`` is the digest of the centroid's components, joined by commas.

    Vectors that are null, of another length than ``width``, or hold null or non-finite components
    are left out; without any other, the result is empty. With fewer vectors than ``clusters``,
    each starts a centroid. Rows of equal ids count one by one, and rows without an id are
    assigned but start no centroid while others are left. Components whose squared distance
    exceeds 64 bits fail the job. Only the centroids and one row of sums for each reach the driver.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where((F.size("vector") == width) & finite("vector"))
    points = materialize(usable.select("vec_id", on_grid("vector").alias("point")))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [r["point"] for r in points.orderBy(place.asc_nulls_last(), "point").limit(clusters).collect()]
    if not centroids:
        return points.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        centroids = moved(points, centroids)
    assigned = materialize(points.select("vec_id", nearest("point", centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance"))
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]).alias("centroid_sha256"),
    )
