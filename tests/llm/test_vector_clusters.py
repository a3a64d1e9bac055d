"""Clusters equal a plain k-means in exact integers, odd vectors and ids included."""

from __future__ import annotations

import hashlib
import math
import random

from basketry.llm import vector_clusters

SIZE = 6


def plain_clusters(rows, k, rounds):
    usable = lambda v: v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if usable(v)]
    draw = lambda i: (i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "")
    centroids = [v for _, v in sorted(points, key=lambda p: (draw(p[0]), p[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [(nearest(v)[1], v) for _, v in points]
        for i in range(len(centroids)):
            own = [v for c, v in members if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, *nearest(v), centroids[nearest(v)[1]]) for i, v in points]


def rows_of(found):
    return sorted((str(r.vec_id), r.distance, r.cluster, r.centroid) for r in found)


def test_equals_plain_clusters(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-1.5, 0.25, 0.0, draw.uniform(-1, 1)]) for _ in range(SIZE)]) for i in range(300)]
    rows += rows[:20] + [(7, rows[50][1]), (None, rows[3][1]), (None, [0.0] * SIZE)]
    odd = [None, [], [1.0] * (SIZE - 1), [1.0] * (SIZE + 1), [None] + [1.0] * (SIZE - 1)]
    odd += [[x] + [1.0] * (SIZE - 1) for x in (math.nan, math.inf, -math.inf)]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, cluster long")
    found = vector_clusters.cluster_vectors(table.repartition(3), n_clusters=9, rounds=4, dimensions=SIZE).collect()
    want = plain_clusters(rows, 9, 4)
    assert rows_of(found) == sorted((str(i), d, c, v) for i, d, c, v in want)
    assert {r.inertia for r in found} == {sum(d for _, d, _, _ in want)}
    for r in found:
        assert r.cluster_inertia == sum(d for _, d, c, _ in want if c == r.cluster)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1.0])], schema)).collect() == []
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [1e30, -1e30])], schema)
    found = vector_clusters.cluster_vectors(few, dimensions=2).collect()
    assert sorted(r.distance for r in found) == [0, 0, 0] and len({r.cluster for r in found}) == 3
    assert max(max(r.centroid) for r in found) == vector_clusters.BOUND
