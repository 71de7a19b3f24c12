"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gridlens.llm import resampling


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(gram):
    return zlib.crc32(gram.encode()) % 10000


def expected(rows, target, percent):
    s, t = (Counter(bucket(g) for text in texts for g in grams(text)[1]) for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out, fit = [], []
    for doc_id, text in rows:
        words, found = grams(text)
        weight = sum(gain(bucket(g)) for g in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        fit += [(-score, doc_id is None, doc_id)] if len(words) >= 20 else []
        out.append((doc_id, len(found), weight, score))
    drawn = sorted(fit)[:percent * len(fit) // 100]
    return Counter(out), [(i, -score) for score, _, i in drawn]


TARGET = ["The river of stone", "tea and tea, and the Löwe", None, ""]


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_draw(spark, docs, rows, percent):
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, score int")
    found = resampling.resample(docs, target, percent).collect()
    every, drawn = expected([r[:2] for r in rows], TARGET, percent)
    assert Counter(map(lambda r: tuple(r[:4]), found)) == every
    ranked = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["rank"] is not None)
    assert ranked == [(i + 1, *d) for i, d in enumerate(drawn)]


def test_empty_tables(spark, docs, no_docs):
    assert resampling.resample(no_docs, docs).count() == 0
    assert resampling.resample(docs, no_docs).count() == docs.count()


def test_long_texts_in_pieces(monkeypatch):
    """Pieces of any size give the features of the whole text, words far longer than a piece included."""
    rng = random.Random(3)
    text = " ".join("ab€"[:rng.randint(1, 3)] * rng.choice([1, 2, 30, 3000]) for _ in range(400)) + " " + "x" * 300_000 + " end"
    want = Counter(map(bucket, grams(text)[1]))
    for size in (1, 50, 10_000):
        monkeypatch.setattr(resampling, "PIECE_BYTES", size)
        assert Counter(resampling.feature_buckets(list(resampling.pieces(text.encode())))[1].tolist()) == want


def test_many_ties_and_a_narrowed_bracket(spark, monkeypatch):
    """The last one drawn is found by repeated brackets, also among equal scores."""
    monkeypatch.setattr(resampling, "SORTED", 10)
    rng = np.random.default_rng(1)
    for scores in (rng.integers(0, 5, 4000), rng.normal(0, 1e6, 4000).astype(int), np.full(500, 7)):
        order = sorted((-int(s), i) for i, s in enumerate(scores))
        rows = spark.createDataFrame([(int(s), (-int(s), i)) for i, s in enumerate(scores)], "score long, place struct<score: long, id: long>")
        for wanted in (1, len(order) // 20, len(order)):
            last = resampling.last_drawn(rows, wanted, len(order))
            assert rows.where(rows["place"] <= last).count() == wanted
