"""Near-duplicate texts and vectors, nearest neighbours and components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import components, nearest, simhash, vector_links


def smallest_reachable(ids, near):
    label = list(ids)
    while True:
        new = [min(label[j] for j in np.flatnonzero(row)) for row in near]
        if new == label:
            return label
        label = new


def test_fingerprint_is_the_majority_of_the_hash_bits():
    for text in ("", "One", "a B  c\td A b c", "x " * 50):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.fingerprint(text.encode()) == want


def test_every_pair_within_three_bits_is_found(spark):
    rng = np.random.default_rng(1)
    fps = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 30)]
    for base in fps[:20]:
        for n in (1, 2, 3, 4):
            flipped = base & (2**64 - 1)
            for bit in rng.choice(64, n, replace=False):
                flipped ^= 1 << int(bit)
            fps.append(flipped - 2**64 if flipped >= 2**63 else flipped)
    rows = [(fp, i) for i, fp in enumerate(dict.fromkeys(fps))]
    got = {tuple(sorted(r)) for r in simhash.fingerprint_links(spark.createDataFrame(rows, "fp long, id long")).collect()}
    want = {(i, j) for a, i in rows for b, j in rows if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert got == want and len(want) >= 60


def test_links_are_searched_without_a_broadcast(spark, tmp_path):
    path = str(tmp_path / "distinct")
    spark.range(1000).selectExpr("xxhash64(id) AS fp", "id").write.parquet(path)
    links = simhash.fingerprint_links(spark.read.parquet(path))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_row_per_document_is_broadcast(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.range(40).selectExpr("id AS doc_id", "concat('some words and number ', id div 2) AS text").write.parquet(path)
    links = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for df in (simhash.drop_near_duplicates(spark.read.parquet(path)), components._large_star(links.toDF("node", "to")),
               components._small_star(links.toDF("node", "to"))):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(5, 5), (None, 3), (1, 2), (2, 1)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(20, 60))} | {1: 1, 2: 1}
    assert got == want


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 16))
    x[100:300] = x[0] + 0.02 * rng.normal(size=(200, 16))  # one large group
    x[300:330] = x[1]
    x[330:400] = x[330:400] * 3 + x[400:470]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0] * 3]
    return spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>"), x


def test_vector_links(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_links, "CHUNK", 64)
    monkeypatch.setattr(vector_links, "LEAF", 128)
    table, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    got = {r.vec_id: r for r in vector_links.vector_links(table.withColumn("copies", F.lit("clash"))).collect()}
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(1000, 1006))
    found = sum(got[i].n_links for i in range(len(x)))
    assert all(got[i].n_links <= n - 1 for i, n in enumerate(near.sum(axis=1)))
    assert found >= 0.98 * (near.sum() - len(x))
    want = smallest_reachable(range(len(x)), near)
    assert np.mean([got[i].component_id == want[i] for i in range(len(x))]) > 0.98
    assert vector_links.vector_links(table.limit(0)).count() == 0


def test_nearest_is_exact_with_factor_one(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 200)
    monkeypatch.setattr(nearest, "BLOCK", 20)
    monkeypatch.setattr(nearest, "LEAF", 16)
    table, x = vectors
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7, relax=1.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        order = np.lexsort((np.arange(len(x)), -np.round(scores, 9)))[:7]
        assert np.allclose(np.sort(scores[got[q]]), np.sort(scores[order]))
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_one_large_group_of_copies_hides_no_neighbours():
    """Most vectors are equal and the farthest from a tight cluster."""
    rng = np.random.default_rng(6)
    x = np.zeros((2000, 8))
    x[:1200, 1] = 1
    x[1200:, 0] = 1
    x[1200:, 2:] = 0.01 * rng.normal(size=(800, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.arange(len(x))
    for seed in range(3):
        order = np.random.default_rng(seed).permutation(len(x))
        _, scores = nearest.VantageTree(ids[order], x[order]).search(x[1200::20], 11, 1.0)
        for q, got in zip(ids[1200::20], scores):
            assert np.allclose(got, np.sort(x @ x[q])[::-1][:11], rtol=0, atol=1e-12)


def test_copies_tie_by_their_ids(spark):
    """Far more copies of one vector than a leaf of the tree holds."""
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[rng.permutation(3000)[:1500]] = x[0]
    copies = np.flatnonzero((x == x[0]).all(axis=1))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = [int(i) for i in copies[::100]]
    got = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id").isin(asked)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in copies.tolist() if i != q][:20] for q in asked}
