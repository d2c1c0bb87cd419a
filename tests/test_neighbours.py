"""Nearest neighbours over many blocks, equal points among them."""

import numpy as np

from courtline.operators import neighbours


def test_neighbours_across_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_BLOCK", 50)
    monkeypatch.setattr(neighbours, "VISITORS", 100)
    points = np.random.default_rng(3).normal(size=(600, 3)).round(2)
    points[:80] = points[0]
    points[80:200] = points[80:200].round()
    ids = [f"p{i}" for i in range(len(points))]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, points, strict=True)], "id string, a double, b double, c double")
    found: dict = {}
    for r in sorted(neighbours.k_nearest(df, "id", ["a", "b", "c"], 4).collect(), key=lambda r: r.place):
        found.setdefault(r.id, []).append((r.distance, r.neighbour))
    for i, point in enumerate(points):
        distances = np.sqrt((point[0] - points[:, 0]) ** 2 + (point[1] - points[:, 1]) ** 2 + (point[2] - points[:, 2]) ** 2)
        assert found[ids[i]] == sorted((d, other) for d, other in zip(distances, ids, strict=True) if other != ids[i])[:4]


def test_no_more_than_the_nearest_points_leave_a_block():
    crowd = np.zeros((500, 2))
    found = list(neighbours.nearest_in_block(crowd, crowd, np.full(500, np.inf), 6))
    assert sum(len(query) for query, _, _ in found) == 500 * 6
