import hashlib
import math
import random

from candlelake.llm.clusters import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int, square string"


def table(spark, vectors):
    """Vectors 0, 1, ... with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in enumerate(vectors)], SCHEMA)


def brute_force(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_clusters_match_brute_force_with_odd_vectors(spark):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(3)]
    vectors = [[x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for _ in range(60)]
    vectors += [vectors[0]] * 40  # one vector often, so that most first centroids may be equal
    vectors += [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0], [math.inf] * 4]
    df = table(spark, vectors)
    placed, centroids = cluster_vectors(df, clusters=5, rounds=3, size=4, scale=64)
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    assert (sorted(map(tuple, placed.collect())), centroids) == brute_force(rows, 5, 3, 4, 64)


def test_few_and_no_vectors(spark):
    placed, centroids = cluster_vectors(table(spark, [[1.0, 0.5], None, [-1.0, 0.25]]), clusters=4, size=2)
    assert len(centroids) == 2 and sorted((r.vec_id, r.distance) for r in placed.collect()) == [(0, 0), (2, 0)]
    placed, centroids = cluster_vectors(table(spark, [None]))
    assert placed.collect() == [] and centroids == []


def test_repeated_ids_keep_their_rows(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (1, [5.0, 5.0]), (None, [0.0, 1.0])], "vec_id long, embedding array<double>")
    placed, _ = cluster_vectors(df, clusters=2, size=2)
    assert sorted(str(r.vec_id) for r in placed.collect()) == ["1", "1", "1", "None"]


def test_embedding_report(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    expected, centroids = brute_force(rows, 16, 3, 64, 64)
    got = sorted(map(tuple, embedding_clusters(spark, sf_small).collect()))
    inertia = {k: sum(d for _, c, d in expected if c == k) for k in range(16)}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert got == [(i, k, d, inertia[k], sum(inertia.values()), digest(centroids[k])) for i, k, d in expected]
