"""Classifiers on held-out labels, and the mix against its targets. The insults are made-up words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import quality, toxicity

INSULTS = ["grumbelo", "snarvik", "blorthead"]


def test_toxicity_knows_expressions_of_ordinary_words(spark):
    """Made-up texts that are toxic where two ordinary words stand side by side."""
    rng, rows = random.Random(21), []
    for i in range(1500):
        words = [rng.choice("river stone letter garden window silver market winter music paper".split()) for _ in range(rng.randrange(20, 60))]
        pair = ["paper", "river"] if i % 2 else ["river", "paper"]
        clean = " ".join(words).replace("paper river", "paper stone").split()
        at = rng.randrange(1, len(clean) - 1)
        clean[at:at] = ["music", *pair, "music"]
        rows.append((i, " ".join(clean), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.where("doc_id % 5 != 0"))
    held = [r for r in scored.collect() if r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held) >= 0.95 * len(held)


def test_expression_weights_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(12))) for _ in range(80)] + ["", None]
    rows = [(i, t, i % 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    counts = toxicity.labelled_expressions(table)
    common = toxicity.common_expressions(counts)
    keys = np.sort(common.select("key").toArrow()["key"].to_numpy())
    found = {r.key: r.weight for r in toxicity.expression_weights(counts, common, toxicity.shared_counts(table, keys)).collect()}

    def grams(text, n):
        words = (text or "").split()
        return [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]

    want = {}
    for n in (1, 2, 3):
        holders = [{g: sum(g in grams(t, n) for _, t, y in rows if y == label) for _, t, _ in rows for g in grams(t, n)} for label in (1, 0)]
        known = {g for g in holders[0] if holders[0][g] + holders[1][g] >= toxicity.MIN_DOCUMENTS}
        others = sum(g not in known for t in texts for g in grams(t, n))
        everywhere = sum(holders[0][g] + holders[1][g] for g in known) + others
        for g in known:
            share = (holders[0][g] + holders[1][g]) / everywhere
            p = [
                (max(h[g] - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * sum(v > 0 for v in h.values()) * share) / sum(h.values())
                for h in holders
            ]
            words = pa.array(g.split())
            *_, (_, key) = list(toxicity.expressions(np.array([0, n]), np.arange(n), words))[:n]
            want[int(key[0])] = np.log(p[0] / p[1])
    assert found.keys() == want.keys() and len(want) > 50
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_tasks_send_as_many_counts_however_many_expressions_are_known(spark):
    texts = [(" ".join(f"w{(i * j) % 997}" for j in range(1, 60)),) for i in range(120)]
    table = spark.createDataFrame(texts, "text string").repartition(3)
    words = pa.array([f"w{i}" for i in range(997)])
    keys = np.sort(quality.word_hashes(words).view(np.int64))
    sent = toxicity.task_counts(table, keys)
    assert sent.count() <= 3 * (toxicity.PARTS + 1)
    found = toxicity.shared_counts(table, keys).where("key IS NOT NULL").groupBy().sum("shared").first()[0]
    assert found == sum(len(set(t.split())) for t, in texts)


def test_quality_knows_words_of_the_same_shape(spark, monkeypatch):
    """Made-up texts that differ only in which long words they use, in several blocks."""
    monkeypatch.setattr(quality, "BLOCK", 20_000)
    rng, rows = random.Random(8), []
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(5, 10)))
    plain, junk = ([word() for _ in range(150)] for _ in range(2))
    for i in range(1000):
        rows.append((i, " ".join(rng.choice(plain if i % 2 else junk) for _ in range(rng.randrange(20, 60))), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(table.select("doc_id", "text"), table.where("doc_id % 5 != 0"))
    held = [r for r in scored.collect() if r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in held) >= 0.95 * len(held)


def simple_targets(sizes):
    """Shares out what lies above a ceiling again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_ for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_word_vectors_sum_neighbours_over_all_blocks(spark):
    """Every word's vector points where the sum of its neighbours' index vectors does, whatever blocks
    their texts are in; made-up words show up once, a few hundred times, or next to themselves."""
    texts = [" ".join(f"w{(i * j) % 97 + (j % 7 == 0) * i}" for j in range(1, 60)) for i in range(300)]
    texts += ["", None, "alone", "the " * 400, "Large, large NUMBERS: numbers"]
    own = lambda word: quality.own_vectors(quality.word_hashes(pa.array([word])))[0]
    sums: dict = {}
    for text in texts:
        words = (text or "").split()
        for word in words:
            sums.setdefault(int(quality.word_hashes(pa.array([word]))[0]), np.zeros(quality.DIMENSIONS))
        for left, right in zip(words, words[1:]):
            sums[int(quality.word_hashes(pa.array([left]))[0])] += own(right)
            sums[int(quality.word_hashes(pa.array([right]))[0])] += np.roll(own(left), 1)
    rows = spark.createDataFrame([(i % 7, t) for i, t in enumerate(texts)], "block int, text string")
    packed = rows.mapInArrow(quality.pack_texts, "block int, text binary")
    seen = set()
    for row in quality.vocabulary_vectors(packed, 7).collect():
        hashes = quality.unpack_words(row.words)
        vectors = np.frombuffer(zlib.decompress(row.vectors), np.int8).reshape(-1, quality.DIMENSIONS)
        for word, vector in zip(hashes.tolist(), vectors):
            want = sums[word] / (np.linalg.norm(sums[word]) + 1e-9)
            assert np.abs(vector / quality.STEPS - want).max() <= 0.5 / quality.STEPS + 1e-6
            seen.add(word)
    assert seen == set(sums)


def test_packed_numbers_come_back():
    rows = np.random.default_rng(0).integers(-3, 4, (1001, quality.DIMENSIONS))
    rows[5] *= 10_000
    rows[7, 3] = -128
    for some in (rows, rows[:0]):
        assert (quality.unpack(quality.pack(some), len(some)) == some).all()
    words = np.sort(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000))
    for some in (words, words[:1], words[:0]):
        assert (quality.unpack_words(quality.pack_words(some)) == some).all()
