"""Clusters against plain rounds over all vectors; bounds against vectors drawn inside spheres."""

import hashlib
from math import floor, isfinite

import numpy as np
import pytest

from clipsense.llm import centroids as cen

SCHEMA = "vec_id long, embedding array<double>, cluster int, components string"


def plain_clusters(vectors, clusters, rounds, length):
    """The same rounds with whole Python numbers, every vector compared with every centroid."""
    rows = [(i, [floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == length and all(x is not None and isfinite(x) for x in v)]
    rows.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in rows[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in rows]
        for k in set(of):
            mine = [v for (_, v), own in zip(rows, of) if own == k]
            places[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), places


def made_up_vectors(size=1.0):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(6, 4)) * 3
    rows = (middles[rng.integers(0, 6, 300)] + rng.normal(size=(300, 4)) * 0.4) * size
    odd = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [0.0] * 4, [0.0] * 4]
    return list(enumerate(rows.tolist() + odd)) + [(3, [9.0 * size] * 4), (3, rows[3].tolist())]


@pytest.mark.parametrize("size", [0.01, 1.0, 5e4])
def test_clusters_equal_plain_rounds(spark, size):
    vectors = made_up_vectors(size)
    table = spark.createDataFrame([(i, v, 9, "clash") for i, v in vectors], SCHEMA).repartition(5)
    found = cen.cluster_vectors(table, clusters=7, rounds=5, length=4)
    wanted, places = plain_clusters(vectors, 7, 5, 4)
    assert sorted(map(tuple, found.vectors.collect())) == wanted
    assert found.centroids.tolist() == places


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (None, [5.0, 5.0], 0, ""), (3, [1e9, 0.0], 0, "")], SCHEMA)
    found = cen.cluster_vectors(table, length=2)
    assert sorted(r.distance for r in found.vectors.collect()) == [0, 0] and len(found.centroids) == 2
    assert cen.cluster_vectors(table.where("false"), length=2).vectors.count() == 0


def test_loosening_covers_every_vector_of_a_sphere_and_is_less_than_full_drift():
    rng, less = np.random.default_rng(1), 0
    for _ in range(50):
        old = rng.normal(size=(5, 3)) * 10
        new = old + rng.normal(size=(5, 3)) * rng.uniform(0, 4)
        radii = rng.uniform(0, 8, 5)
        loose = cen.loosening(cen.Anchor(old, radii), new)
        for own in range(5):
            ways = rng.normal(size=(400, 3))
            inside = old[own] + ways / np.linalg.norm(ways, axis=1, keepdims=True) * radii[own] * rng.uniform(0, 1, (400, 1)) ** 0.2
            nearer = [np.linalg.norm(inside - old[k], axis=1) - np.linalg.norm(inside - new[k], axis=1) for k in range(5) if k != own]
            assert np.max(nearer) <= loose[own] + 1e-9
            less += loose[own] < 0.9 * max(np.linalg.norm(new[k] - old[k]) for k in range(5) if k != own)
    assert less > 50


def test_vectors_with_clear_bounds_are_not_scanned(monkeypatch):
    rows, places = np.array([[0, 1], [100, 3], [50, 0]]), np.array([[0, 0], [100, 0]])
    scanned = []
    monkeypatch.setattr(cen, "squared_distances", lambda r, c: scanned.append(len(r)) or ((r[:, None] - c) ** 2).sum(2))
    cluster, own = cen.follow(rows, np.array([0, 1, 1]), np.array([99.0, 99.0, 50.0]), np.array([5.0, 5.0]), places)
    assert scanned == [1] and cluster.tolist() == [0, 1, 0] and own.tolist() == [1, 9, 2500]
