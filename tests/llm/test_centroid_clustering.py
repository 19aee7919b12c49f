"""Clusters found through approximations against distances of every vector to every centroid."""

import hashlib
import math
import random

import numpy as np

from biblioflow.llm import centroid_clustering

WIDTH = 6


def _expected(rows, clusters, rounds):
    """Plain rounds over whole-number vectors."""
    kept = [(i, [math.floor(256 * np.float64(np.float32(x))) for x in v]) for i, v in rows]
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points)) for _, v in kept]

    for _ in range(rounds):
        placed = assign()
        for c in range(len(points)):
            own = [v for (_, v), (_, cluster) in zip(kept, placed) if cluster == c]
            if own:
                points[c] = [sum(column) // len(own) for column in zip(*own)]
    placed = assign()
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    inner = [sum(d for d, cluster in placed if cluster == c) for c in range(len(points))]
    return sorted((i, c, d, inner[c], sum(inner), digest[c]) for (i, _), (d, c) in zip(kept, placed))


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(7)
    middle = [[draw.uniform(-2, 2) for _ in range(WIDTH)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.4) for x in middle[i % 5]]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)] + [(500, [0.0] * WIDTH), (501, [1000.0] + [-1e-9] * (WIDTH - 1))]
    odd = [(600, None), (601, [1.0]), (602, [None] + [1.0] * (WIDTH - 1)), (603, [float("nan")] * WIDTH), (604, [float("inf")] * WIDTH)]
    schema = "vec_id long, embedding array<float>, cluster int, vector string"
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], schema).repartition(4)
    found = centroid_clustering.cluster_vectors(frame, clusters=9, rounds=3, width=WIDTH)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 9, 3)


def test_few_equal_or_no_vectors(spark):
    rows = [(i, [0.5] * WIDTH) for i in range(3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = centroid_clustering.cluster_vectors(frame, clusters=9, rounds=2, width=WIDTH)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 9, 2)
    assert centroid_clustering.cluster_vectors(frame.limit(0), width=WIDTH).count() == 0


def test_most_distances_need_no_full_vector():
    draw = np.random.default_rng(3)
    points = draw.integers(-500, 500, (8, WIDTH))
    vectors = points[draw.integers(0, 8, 1000)] + draw.integers(-20, 20, (1000, WIDTH))
    bounds = np.stack([np.linspace(v.min(), v.max() + 1, centroid_clustering.CELLS + 1).astype(np.int64) for v in vectors.T])
    cell = np.stack([np.searchsorted(b[1:-1], v, side="right") for b, v in zip(bounds, vectors.T)], axis=1)
    cells = (cell[:, ::2] << 4 | cell[:, 1::2]).astype(np.uint8)
    centroids = centroid_clustering.Centroids(points, bounds)
    exact = ((vectors[:, None] - points) ** 2).sum(axis=2)
    assert (centroids.nearest(cells, vectors) == exact.argmin(axis=1)).all()
    least, most = (sum(table[cells[:, d]] for d, table in enumerate(t)) for t in (centroids.least, centroids.most))
    assert (least <= exact).all() and (exact <= most).all()
    assert ((least <= most.min(axis=1)[:, None]).sum(axis=1) == 1).mean() > 0.5
