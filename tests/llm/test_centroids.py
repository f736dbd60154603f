"""Clusters against plain k-means that measures every distance."""

import hashlib

import numpy as np
import pytest

from dwellkit.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, length, scale):
    """K-means as its definition reads; rows are (id, whole vector)."""
    kept = [(i, np.array([int(np.floor(scale * float(x))) for x in v])) for i, v in rows
            if v is not None and len(v) == length and None not in v and np.isfinite(v).all()]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centres = [v for _, v in first[:k]]

    def assign():
        found = []
        for i, v in kept:
            apart = [int(((v - c) ** 2).sum()) for c in centres]
            found.append((i, apart.index(min(apart)), min(apart)))
        return found
    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [v for (_, v), (_, near, _) in zip(kept, found) if near == c]
            if own:
                centres[c] = sum(own) // len(own)
    found = assign()
    total = {c: sum(d for _, near, d in found if near == c) for c in range(len(centres))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, total[c], sum(total.values()), digests[c]) for i, c, d in found)


@pytest.mark.parametrize("n, k", [(400, 16), (400, 1), (5, 16), (0, 16)])
def test_clusters_equal_plain_k_means(spark, n, k):
    rng = np.random.default_rng(n)
    x = (rng.normal(size=(9, 8))[rng.integers(0, 9, n)] + rng.normal(size=(n, 8)) * 0.3).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += rows[:3]  # repeated rows, and made-up odd ones
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [0.0] * 7), (904, [float("nan")] * 8),
             (905, [float("inf")] * 8)] + [(i, [0.5, 0.0] * 4) for i in range(910, 930)] * (n > 0)
    table = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS)
    found = centroids.cluster(table, k, rounds=3, length=8, scale=64)
    assert sorted(map(tuple, found.collect())) == plain(rows, k, 3, 8, 64)


def test_search_equals_measuring_every_centre():
    rng = np.random.default_rng(3)
    for spread in (3, 2000):
        centres, x = rng.integers(-spread, spread, (60, 6)), rng.integers(-spread, spread, (3000, 6))
        apart = ((x[:, None] - centres[None]) ** 2).sum(2)
        found, distance = centroids.Centres(centres).nearest(x)
        assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_components_too_large_for_whole_numbers(spark):
    table = spark.createDataFrame([(1, [1e30] * 4, "")], VECTORS)
    with pytest.raises(Exception, match="component beyond"):
        centroids.cluster(table, length=4).collect()
