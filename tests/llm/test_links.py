"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from matchscope.llm import simhash, vector_links
from matchscope.operators.components import components


def _smallest_reachable(pairs, count):
    group = list(range(count))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    pairs = [*chain, *((100, i) for i in range(101, 130)), (7, 7), (200, 199), (199, 200)]
    random.Random(1).shuffle(pairs)
    found = dict(components(spark.createDataFrame(pairs, "node bigint, other bigint")).collect())
    want = {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 130)} | {200: 199}
    assert found == want


def test_fingerprint_by_the_definition():
    text = "The quick\x0bBROWN fox\njumps  over É the quick brown fox"
    words = [w.lower() if w.isascii() else w for w in text.split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == want
    assert simhash.fingerprint("Two  words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_close_fingerprints_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "RUN_LIMIT", 16)  # so that buckets are split
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0}
    for seed in list(prints)[:40]:
        for _ in range(4):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            prints.add(seed)
    prints = sorted(prints)
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for plan in (None, [(list(range(32)), 1), (list(range(32, 64)), 1)]):
        if plan:
            monkeypatch.setattr(simhash, "plan_partitions", lambda *_, plan=plan: plan)
        at = {p: i for i, p in enumerate(signed)}
        found = [(at[a], at[b]) for a, b in simhash.close_fingerprints(nodes, 3).collect()]
        assert _smallest_reachable(found, len(prints)) == _smallest_reachable(pairs, len(prints))


def test_thresholds_cover_every_distance():
    for count in (10, 10**6, 10**9):
        both = np.full((64, 64), count / 4.0)
        np.fill_diagonal(both, count / 2)
        plan = simhash.plan_partitions(count, both, 3)
        skipped = 64 - sum(len(group) for group, _ in plan)
        assert sum(t + 1 for _, t in plan) == 4 and skipped >= 0


def test_near_duplicates_of_odd_rows(spark, odd_documents, no_documents):
    found = simhash.near_duplicate_groups(odd_documents).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == odd_documents.count()
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4
    assert {r["fingerprint"] for r in found if r["doc_id"] in (1, 2, 3)} == {"0" * 16}
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_near_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 40)
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((120, 8))
    rows = [*rows, *(rows[:60] + 0.15 * rng.standard_normal((60, 8))), *(2 * rows[:10]), rows[0], rows[0]]
    table = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(rows)]
    unusable = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7]]
    table += [(1000 + i, v) for i, v in enumerate(unusable)]
    found = {r["vec_id"]: r for r in vector_links.near_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>")).collect()}
    x = np.array([v for _, v in table[: len(rows)]], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    groups = _smallest_reachable(np.argwhere(close), len(rows))
    assert len(found) == len(table)
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (close[i].sum() - 1, groups[i], groups[i] == i)
    assert all((found[1000 + i]["n_links"], found[1000 + i]["component_id"]) == (0, 1000 + i) for i in range(len(unusable)))


def test_no_vectors(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
