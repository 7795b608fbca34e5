"""Nearest neighbours and clusters of vectors against plain computations over all rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from matchscope.llm import centroids, pivot_search

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, score string"

# Made up for the tests: rows that no vector search can use.
UNUSABLE = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf, *[1.0] * 7], [None, *[1.0] * 7]]


def _table(spark, vectors, extra=()):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in [*enumerate(vectors), *extra]]
    return spark.createDataFrame(rows, SCHEMA)


def _nearest(vectors, query, count):
    return sorted((math.dist(v, vectors[query]), i) for i, v in enumerate(vectors) if i != query)[:count]


def test_every_candidate_reranked_equals_all_pairs(spark, monkeypatch):
    """With whole shards reranked the search is exact, copies, ties and several shards included."""
    monkeypatch.setattr(pivot_search, "SHARD", 60)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(pivot_search, "PIVOTS", 16)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (300, 8)).astype(np.float32)
    vectors[(vectors == 0).all(1)] = 1
    vectors[100:200] = vectors[7]  # a third of all rows are copies
    table = _table(spark, vectors, [*((1000 + i, v) for i, v in enumerate(UNUSABLE)), (None, vectors[0]), (3, vectors[3]), (2000, [1.0] * 5)])
    found = {}
    for row in pivot_search.nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id is null"), 10).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["score"], row["vec_id"]))
    assert set(found) == set(range(0, 300, 10))  # the vector of length 5 has nothing to be compared with
    plain = vectors.astype(np.float64).tolist()
    for query, near in found.items():
        assert sorted(near) == [(i, d, v) for i, (d, v) in enumerate(_nearest(plain, query, 10), 1)]


def test_recall_on_evenly_spread_vectors(spark):
    """The hardest case: no direction is more frequent than another."""
    vectors = np.random.default_rng(4).standard_normal((6000, 32)).astype(np.float32)
    table = _table(spark, vectors)
    found = pivot_search.nearest_vectors(table, table.where("vec_id % 100 = 0"), 10).collect()
    got = {(r["query_id"], r["vec_id"]) for r in found}
    distance = ((vectors[::100, None].astype(np.float64) - vectors) ** 2).sum(2)
    distance[np.arange(60), np.arange(0, 6000, 100)] = np.inf
    want = {(100 * q, int(v)) for q, row in enumerate(distance) for v in np.argsort(row)[:10]}
    assert len(found) == 600 and len(got & want) >= 0.9 * len(want)


def test_fewer_candidates_than_asked_for(spark):
    table = _table(spark, [[1, 2], [2, 2], [5, 5]])
    found = pivot_search.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]
    assert pivot_search.nearest_vectors(table.limit(0), table).count() == pivot_search.nearest_vectors(table, table.limit(0)).count() == 0


def test_nearest_centroid_against_all_centroids():
    rng = np.random.default_rng(6)
    for size in (3, 40, 100_000_000):
        vectors, middles = rng.integers(-size, size, (500, 6)), rng.integers(-size, size, (20, 6))
        middles[5] = middles[3]
        number, distance = centroids.nearest_centroids(vectors, middles)
        every = ((vectors[:, None] - middles) ** 2).sum(2)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_by_the_definition(spark):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.standard_normal((200, 8)), 2).astype(np.float32)
    vectors[50:110] = vectors[50]
    extra = [*((1000 + i, v) for i, v in enumerate(UNUSABLE) if v != [0.0] * 8), (2000, [1.0] * 7), (2001, [1e9, *[0.0] * 7])]
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(_table(spark, vectors, extra), 5, 3, dims=8, scale=64, seed=1).collect()}
    whole = [[math.floor(64 * float(x)) for x in v] for v in vectors]
    middles = [whole[i] for i in sorted(range(200), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), k) for k, m in enumerate(middles)) for v in whole]

    for _ in range(3):
        groups = [[v for v, (_, k) in zip(whole, nearest(), strict=True) if k == c] for c in range(5)]
        middles = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else m for g, m in zip(groups, middles, strict=True)]
    last = nearest()
    assert set(found) == set(range(200))
    for i, (distance, k) in enumerate(last):
        digest = hashlib.sha256(",".join(map(str, middles[k])).encode()).hexdigest()
        inertia = sum(d for d, other in last if other == k)
        assert tuple(found[i])[1:] == (k, distance, inertia, sum(d for d, _ in last), digest)


def test_fewer_vectors_than_clusters(spark):
    table = _table(spark, [[1, 2], [2, 2]], [(None, [9, 9])])
    found = centroids.cluster_vectors(table, 5, dims=2).collect()
    assert len(found) == 3 and len({r["cluster"] for r in found}) == 2
    assert centroids.cluster_vectors(table.limit(0), dims=2).count() == 0
