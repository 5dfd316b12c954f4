"""Centroid groups against plain k-means, and the geometry behind the bounds."""

import hashlib
import math

import numpy as np
import pytest

from payline.llm import centroids
from payline.llm.queries import vector_clusters


def plain_clusters(vectors, k=16, rounds=3):
    """K-means in whole numbers, every vector against every centroid."""
    at = {i: [math.floor(64 * float(x)) for x in v] for i, v in vectors.items()
          if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(at, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    middle = [at[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        members = {}
        for v in at.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for j, group in members.items():
            middle[j] = [sum(x) // len(group) for x in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in at.items()}, middle


def test_a_sphere_never_gains_more_than_the_bound():
    rng = np.random.default_rng(3)
    below = 0
    for _ in range(400):
        center, old, new = rng.normal(size=(3, 5)) * [[1], [3], [3]]
        radius = rng.uniform(0, 2)
        points = rng.normal(size=(300, 5))
        points = center + points / np.linalg.norm(points, axis=1)[:, None] * radius * rng.uniform(0, 1, (300, 1)) ** 0.2
        gain = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = centroids.closer_by(center, radius, old, new)
        assert gain.max() <= bound + 1e-9
        below += bound < 0.9 * np.linalg.norm(new - old)
    assert below > 100


def test_few_vectors_are_compared_with_all_centroids():
    rng = np.random.default_rng(5)
    old = rng.integers(-500, 500, (8, 64))
    points = np.concatenate([c + rng.integers(-20, 20, (100, 64)) for c in old])
    group, distance, bound, compared = centroids.Round(old).assign(points)
    assert compared == len(points)
    new = old + rng.integers(-3, 4, old.shape)
    radius = np.array([np.sqrt(distance[group == g].max()) for g in range(8)])
    again = centroids.Round(new, centroids.loosening(old, new, radius)).assign(points, group, bound)
    assert again[3] == 0
    assert (again[0] == centroids.squared_distances(points, new).argmin(1)).all()


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_groups_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(11)
    middle = rng.normal(size=(6, 64))
    vectors = {i: [float(x) for x in np.float32(middle[i % 6] + spread * rng.normal(size=64))] for i in range(500)}
    # Made-up odd vectors: equal ones, null, short, long, not finite, huge.
    vectors |= {1000 + i: vectors[7] for i in range(60)}
    vectors |= {2000: None, 2001: [], 2002: vectors[1][:63], 2003: vectors[1] + [0.0], 2004: [float("nan")] * 64,
                2005: [None] + vectors[1][1:], 2006: [float("inf")] + vectors[1][1:], 2007: [1000.0] * 64}
    frame = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<float>, distance long")
    found, middles = centroids.cluster_vectors(frame.repartition(5))
    expected, plain_middles = plain_clusters(vectors)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert middles == plain_middles


def test_query_columns(spark, scratch):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in np.float32(rng.normal(size=64))] for i in range(200)}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    expected, middles = plain_clusters(vectors)
    total = sum(d for _, d in expected.values())
    rows = vector_clusters(spark, scratch).collect()
    assert len(rows) == 200
    for r in rows:
        assert (r.cluster, r.distance) == expected[r.vec_id] and r.inertia == total
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark, scratch):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (3, [-1.0] * 64)], schema)
    found, middles = centroids.cluster_vectors(few)
    assert len(middles) == 3 and {r.distance for r in found.collect()} == {0}
    assert found.where("vec_id < 3").select("cluster").distinct().count() == 1
    none = spark.createDataFrame([], schema)
    assert centroids.cluster_vectors(none)[0].count() == 0
    none.write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_clusters(spark, scratch).count() == 0
