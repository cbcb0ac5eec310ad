"""The manifest, whitening and exact top-k search against plain Python and numpy versions."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest, max_score, whitening


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text) -> str:
    fields = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(leaves: list[str]):
    """Root and, for each leaf, its siblings level by level."""
    siblings, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    siblings[i].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        under = [[i for k in run for i in under[k]] for run in runs]
        nodes = [_hash("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def _proofs(rows, held_text) -> list[tuple]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, _leaf(row, row.text), _leaf(row, held_text(row))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([x[2] for x in sorted(sources[s])]) for s in names]
    root, above = _tree([subroot for subroot, _ in trees])
    out = []
    for s, (subroot, siblings), top in zip(names, trees, above):
        for (known, doc_id, leaf, folded), own in zip(sorted(sources[s]), siblings):
            path = own + top
            for left, right in path:
                folded = _hash("".join(left) + folded + "".join(right))
            proof = _hash("".join("".join(left + right) for left, right in path))
            out.append((doc_id if known else None, leaf, subroot, root, proof, folded, folded == root))
    return out


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r))


@pytest.mark.parametrize("size,held", [(1, {0}), (16, set(range(16))), (17, {16}), (5000, {0, 15, 16, 4999})])
def test_missing_nodes_are_enough_and_needed(size, held):
    leaves = [_hash(str(i)) for i in range(size)]
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[s : s + 16])) for s in range(0, len(below), 16)])
    asked = list(manifest.missing_nodes(size, held))
    assert len(asked) == len(set(asked))
    fetched = {(level, i): levels[level][i] for level, i in asked}
    assert manifest.PartialTree(size, {i: leaves[i] for i in held}, fetched).root == levels[-1][0]
    for node in asked:
        with pytest.raises(KeyError):
            manifest.PartialTree(size, {i: leaves[i] for i in held}, {k: v for k, v in fetched.items() if k != node})


def test_tampered_documents(spark, data_root):
    got = manifest.tampered_document_proofs(spark, f"{data_root}/odd").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    capitals = lambda text: any("A" <= c <= "Z" for c in text or "")
    assert len(got) == len(texts)
    assert {r.doc_id for r in got if not r.verified} == {i for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 == 0 and capitals(t)}


ODD_VECTORS = [(9001, None), (9002, [1.0, None, 2.0]), (9003, [float("nan")] * 4), (9004, [float("inf"), 0.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors of two lengths, many equal ones, zeros, and some that can't be used."""
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.3, (2500, 12)) @ np.diag(np.linspace(1, 3, 12))
    values[100:600] = values[7]
    rows = [(i, [float(x) for x in v[: 12 - (i % 50 == 3) * 4]]) for i, v in enumerate(values)]
    rows += [(3000, [0.0] * 12), (3001, []), (100, rows[100][1]), *ODD_VECTORS]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("row", F.lit("own")).repartition(7)


def _filled(vectors, add: int = 0):
    rows = [r for r in vectors.collect() if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)]
    full = np.zeros((len(rows), 12))
    for i, r in enumerate(rows):
        full[i, : len(r.embedding)] = np.floor(np.array(r.embedding) * 1024)
    return np.array([r.vec_id for r in rows]), full + add


def test_whitening_equals_numpy(vectors):
    ids, x = _filled(vectors, 100_000)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    e, u = np.linalg.eigh(covariance)
    want = (centred @ u[:, ::-1])[:, :8] / np.sqrt(e[::-1][:8])
    got = whitening.whiten(vectors).toPandas()
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviation = dict(zip(ids.tolist(), ((n * x - sums) ** 2).sum(axis=1).astype(int).tolist()))
    assert dict(zip(got["vec_id"], got["deviation"])) == deviation
    for c, rows in got.groupby("component"):
        own = dict(zip(ids.tolist(), want[:, c - 1]))
        theirs = rows["vec_id"].map(own)
        assert min(np.abs(rows["whitened"] - theirs).max(), np.abs(rows["whitened"] + theirs).max()) < 1e-8
        assert np.allclose(rows["explained"], e[::-1][c - 1] / e.sum())


def test_whitening_without_variance(spark, vectors):
    assert whitening.whiten(vectors.where("vec_id BETWEEN 100 AND 599 AND vec_id % 50 != 3")).count() == 0
    assert whitening.whiten(vectors.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i / 8, i / 4]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def _largest(ids, x, asks, k):
    scores = [x[ids == q][0] @ x.T for q in asks]
    return sorted(
        (int(q), rank, int(ids[i]), int(s[i]))
        for q, s in zip(asks, scores)
        for rank, i in enumerate([i for i in np.lexsort((ids, -s)) if ids[i] != q][:k], start=1)
    )


def test_largest_products_equal_brute_force(spark, vectors):
    ids, x = _filled(vectors)
    got = max_score.largest_products(vectors, F.col("vec_id") % 100 == 0, k=10)
    asks = [i for i in sorted(set(ids.tolist())) if i % 100 == 0]
    assert sorted(map(tuple, got.collect())) == _largest(ids, x, asks, 10)
    assert max_score.largest_products(vectors.where("vec_id > 9000"), F.lit(True)).count() == 0
    few = vectors.where("vec_id < 4")
    assert max_score.largest_products(few, F.lit(True)).groupBy("query_id").count().where("count = 3").count() == 4


def test_one_shard_prunes_exactly():
    rng = np.random.default_rng(2)
    ids = np.sort(rng.choice(10**6, 3000, replace=False))
    x = rng.integers(-500, 500, (3000, 40)).astype(float)
    x[50:400] = x[7]
    x[5] *= 2.0**50  # too large for double precision
    shard = max_score.Shard(ids, x)
    for query in (x[7], x[1000], x[5], np.zeros(40), x[9][:13], -x[7]):
        got_ids, got = shard.search(int(ids[9]), query, 10)
        exact = [(-sum(int(a) * int(b) for a, b in zip(v, query)), i) for v, i in zip(x, ids.tolist()) if i != ids[9]]
        assert [(-int(s), int(i)) for i, s in zip(got_ids, got)] == sorted(exact)[:10]


def test_stored_vectors(spark, data_root):
    found = max_score.largest_vector_products(spark, f"{data_root}/sf0.001")
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    ids, n = found.select("query_id").distinct().count(), spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").count()
    assert found.count() == 10 * ids and ids >= n // 100
    white = whitening.whitened_vectors(spark, f"{data_root}/sf0.001")
    assert white.dtypes == [tuple(x.split()) if "long" not in x else (x.split()[0], "bigint") for x in whitening.SCHEMA.split(", ")]
