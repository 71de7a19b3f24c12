"""SimHash groups, components and top-k search against brute force; toxicity on held-out texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridlens.llm import simhash, top_scores, toxicity
from gridlens.llm.components import connected


def fingerprint(text, width=3):
    """Bit by bit, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(items, linked):
    """Smallest item reachable from each, by brute force."""
    root = {}
    for item in sorted(items):
        if item not in root:
            todo = [item]
            while todo:
                now = todo.pop()
                if now not in root:
                    root[now] = item
                    todo += [other for other in items if other not in root and linked(now, other)]
    return root


def test_near_duplicates(docs, rows, no_docs):
    marks = {(r[0], r[1]): fingerprint(r[1]) for r in rows}
    first = defaultdict(lambda: float("inf"))
    roots = grouped(set(marks.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    for (doc_id, _), mark in marks.items():
        if doc_id is not None:
            first[roots[mark]] = min(first[roots[mark]], doc_id)
    expected = Counter((r[0], marks[r[0], r[1]], first[roots[marks[r[0], r[1]]]]) for r in rows)
    found = simhash.near_duplicates(docs).collect()
    component = lambda row: float("inf") if row["component_id"] is None else row["component_id"]
    assert Counter((r["doc_id"], r["fingerprint"] % (1 << 64), component(r)) for r in found) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize(("distance", "bucket"), [(0, 4096), (1, 4096), (2, 4096), (2, 8), (3, 4096)])
def test_links_join_all_close_fingerprints(spark, monkeypatch, distance, bucket):
    """Chains and crowds of fingerprints, with part values divided early and late."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(distance)
    marks = set()
    for _ in range(12):
        mark = rng.getrandbits(64)
        for _ in range(rng.choice([2, 60])):
            marks.add(mark)
            mark ^= sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randint(1, 4))})
    expected = grouped(marks, lambda a, b: (a ^ b).bit_count() <= distance)
    frame = spark.createDataFrame([(simhash.signed(m),) for m in marks], "mark long")
    root = {r["node"]: r["root"] for r in connected(simhash.links(frame, distance)).collect()}
    groups = lambda of: {frozenset(m for m in marks if of(m) == r) for r in {of(m) for m in marks}}
    assert groups(lambda m: root.get(simhash.signed(m), simhash.signed(m))) == groups(expected.__getitem__)


def test_thresholds_follow_the_pigeonhole_principle():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for parts in (2, 3, 4):
        groups = simhash.grouped_bits(1000, both, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        _, chosen = simhash.thresholds(1000, both, groups, 2)
        assert sum(chosen) == 2 - parts + 1


def test_components_of_a_long_path(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 900), (1001, 1000), (1000, 1001)], "a long, b long"))
    assert {r["node"]: r["root"] for r in connected(links).collect()} == {i: 0 for i in range(1, 301)} | {1001: 1000}


def test_top_scores(spark, monkeypatch):
    """Clustered vectors, some unusable, some short, some equal, in many small blocks."""
    monkeypatch.setattr(top_scores, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + rng.normal(size=8) * 0.1).astype("float32").tolist()) for i in range(600)]
    vectors[7] = (7, vectors[13][1])
    vectors[8], vectors[9], vectors[40], vectors[11] = (8, None), (9, [None] + [1.0] * 7), (40, [float("nan")] * 8), (11, [1.0, 2.0])
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    usable = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors if i not in (8, 9, 40)}
    expected = []
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = top_scores.top_scores(frame, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = top_scores.top_scores(frame.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert few.count() == 2
    assert top_scores.top_scores(frame.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_cells_that_need_the_same_vectors_are_one_group(monkeypatch):
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", 10)
    size, asked = np.full(6, 100.0), np.full(6, 4)
    assert np.bincount(top_scores.joined_cells(np.ones((6, 6), bool), size, asked)).tolist() == [2, 2, 2]
    assert len(set(top_scores.joined_cells(np.eye(6, dtype=bool), size, asked))) == 6
    assert len(set(top_scores.joined_cells(np.ones((6, 6), bool), size, np.full(6, 99)))) == 6


@pytest.mark.parametrize("copies", [2, 9])
def test_repeated_ids_ask_once_and_are_found_once(spark, copies):
    """Repeated rows of queries and of others, and ids with two vectors."""
    rng = np.random.default_rng(copies)
    rows = [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in range(300)]
    rows += [row for row in rows if row[0] % 20 == 0 or row[0] % 7 == 0] * (copies - 1)
    rows += [(i, rng.integers(-9, 9, 4).astype(float).tolist()) for i in (20, 40, 41, 42)]
    expected = []
    for q in range(0, 300, 20):
        best = defaultdict(lambda: float("-inf"))
        for i, v in rows:
            for own in (own for j, own in rows if j == q != i):
                best[i] = max(best[i], int(np.dot(own, v)))
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted((-s, i) for i, s in best.items())[:10], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_scores.top_scores(frame, F.col("vec_id") % 20 == 0, k=10, scale=1).collect())) == sorted(expected)


def test_ordinal_model_orders_grades():
    """Grades drawn from a known position on the line are found again on rows not learnt from."""
    rng = np.random.default_rng(0)
    features = rng.poisson(0.5, (4000, 6)).astype(float)
    position = features @ np.array([1.5, 1.0, 0, 0, -1.0, 0.5])
    grades = np.searchsorted([0.5, 1.5, 3], position + rng.logistic(size=4000) * 0.2)
    weights, thresholds = toxicity.fit(features[:3000], grades[:3000], 4)
    assert (np.diff(thresholds) > 0).all()
    expected = toxicity.SeverityModel({}, thresholds).above(features[3000:] @ weights).sum(1)
    assert np.abs(expected - grades[3000:]).mean() < 0.35


def test_toxicity_on_held_out_texts(spark, no_docs):
    """Made-up insults stand for toxic language."""
    rng = random.Random(2)
    plain, rude = [f"word{i}" for i in range(80)], ["foulish", "vilely", "nastor"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(5, 60))
        for _ in range(rng.randint(1, 6) if i % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(rude) + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame([*rows, (None, None, None), (700, None, 1), (701, "", 0)], "doc_id long, text string, toxic int")
    labels = frame.where("doc_id < 400 or doc_id is null or doc_id >= 700").select("doc_id", "toxic")
    model = toxicity.train(frame.drop("toxic"), labels)
    found = {r["doc_id"]: r for r in toxicity.severity(frame, model).collect()}
    assert len(found) == 603 and not found[701]["toxic"] and not found[None]["toxic"]
    held_out = [found[i]["toxic"] == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert toxicity.severity(frame, toxicity.train(no_docs, labels)).where("toxic").count() == 0
