"""Clusters of embedding vectors around centroids, computed in whole numbers on the JVM.

Vectors become whole numbers once, so every sum and distance is exact and the result
depends neither on the order of rows nor on how they are dealt out. The centroids are
few and stand in the expressions as literals: a pass over the vectors needs no join.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import stored
from candlelake.sources.tables import table_path

Centroids = list[list[int]]


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, v, square``: vectors as ``floor(scale * x)``, and the sum of their squares.

    Only vectors of ``size`` components stay that are all there and finite.
    """
    finite = F.forall("raw", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("raw"))
    rows = rows.where((F.size("raw") == size) & finite)
    rows = rows.select("vec_id", F.transform("raw", lambda x: F.floor(x * scale)).alias("v"))
    return rows.withColumn("square", F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x))


def first_centroids(vectors: DataFrame, count: int, seed: int) -> Centroids:
    """The vectors whose seeded id has the smallest digests; fewer if there are fewer vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.v for row in vectors.orderBy(digest, "v").limit(count).select("v").collect()]


def nearest(centroids: Centroids) -> Column:
    """``struct<distance, cluster>`` of the nearest centroid, the smaller number among equals.

    A squared distance is the vector's square plus the centroid's, less twice their product.
    """

    def distance(centroid: list[int]) -> Column:
        doubled = F.lit([2 * x for x in centroid]).cast("array<bigint>")
        products = F.zip_with("v", doubled, lambda x, y: x * y)
        return F.aggregate(products, F.col("square") + F.lit(sum(x * x for x in centroid)).cast("long"), lambda rest, p: rest - p)

    return F.array_min(F.array(*(
        F.struct(distance(c).alias("distance"), F.lit(number).alias("cluster")) for number, c in enumerate(centroids)
    )))


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays.

    Tasks add up the vectors of a cluster before they are shuffled, as one row a cluster.
    """
    size = len(centroids[0])
    parts = vectors.select(nearest(centroids)["cluster"].alias("cluster"), *(F.get("v", F.lit(i)).alias(f"v{i}") for i in range(size)))
    sums = parts.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), *(F.sum(f"v{i}").alias(f"v{i}") for i in range(size)))
    new = list(centroids)
    for row in sums.collect():  # at most one row a centroid
        new[row.cluster] = [row[f"v{i}"] // row.members for i in range(size)]
    return new


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, Centroids]:
    """``vec_id, cluster, distance`` for every usable vector, and the final centroids.

    Vectors with another number of components, or with one that is NULL, NaN or infinite,
    have no row. Repeated ids and vectors each count as rows of their own. Components must
    stay below 2**27 after scaling; larger ones end the job with an overflow error.
    """
    whole = stored(whole_vectors(vectors, size, scale, id_col, vector_col), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.col("square").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    placed = whole.select("vec_id", nearest(centroids).alias("best"))
    return placed.select("vec_id", "best.cluster", "best.distance"), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All usable embeddings with their cluster, its inertia and a digest of its centroid."""
    placed, centroids = cluster_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
    placed = stored(placed, "clusters")
    inertia = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    numbers = range(len(centroids))
    own = F.lit([inertia.get(i, 0) for i in numbers] or [0]).cast("array<bigint>")
    digests = F.lit([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids] or [""])
    return placed.select(
        "vec_id", "cluster", "distance", F.get(own, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(digests, "cluster").alias("centroid_sha256"),
    )
