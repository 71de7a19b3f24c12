"""Source divergences against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridlens.llm import divergence


def expected(rows, min_docs, best):
    """Rows are (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    rank = lambda items: [(item, value, i + 1) for i, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())))]
    for lang, in_docs in docs.items():
        kept = [w for w, n in in_docs.items() if n >= min_docs]
        of = {s: c for (known, s), c in counts.items() if known == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for w in kept}
        p = {s: share(c) for s, c in of.items()}
        all_p = share(sum(of.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in of:
            pairs = [(o, sum(f(p[s][w], p[o][w]) for w in kept)) for o in of if o != s]
            terms = [(w, f(p[s][w], all_p[w])) for w in kept if of[s][w] and p[s][w] > all_p[w]]
            out += [(lang, s, "pair", *r) for r in rank(pairs)] + [(lang, s, "term", *r) for r in rank(terms)[:best]]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of several languages and sources, with nulls, empty texts, repeats, and a language that keeps no word."""
    rng = random.Random(8)
    words = ["Tea", "tea", "river", "été", "Été", "it's", "x1y", "\x00", "Löwe", "z"] + [f"w{a}{b}" for a in "abcdefg" for b in "abcdefg"]
    rows = [(" ".join(rng.choices(words[:rng.randint(5, 59)], k=rng.randint(1, 60))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "ü", None, "c"]))
            for _ in range(300)]
    return [*rows, *rows[:40], (None, "en", "mute"), ("", None, None), ("12 --", "en", "signs"), ("lonely words", "fr", "a"), ("others", "fr", "b"), ("x", "it", "one")]


@pytest.mark.parametrize("cells,min_docs", [(1 << 20, 10), (40, 3)])
def test_divergences(spark, texts, monkeypatch, cells, min_docs):
    monkeypatch.setattr(divergence, "SHARD_CELLS", cells)
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "text string, lang string, source string, n int, value int").repartition(3)
    found = divergence.source_divergences(docs, min_docs)
    assert sorted(map(tuple, found.collect())) == expected(texts, min_docs, 10)


def test_counts_are_merged_and_handed_on_in_between(monkeypatch, texts):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pylist([{"lang": a or "", "source": b or "", "text": t or ""} for t, a, b in texts])
    whole = divergence.merged([pa.Table.from_batches(divergence.partial_counts([batch]))]).to_pylist()
    monkeypatch.setattr(divergence, "SPLIT_BYTES", 500)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 100)
    parts = list(divergence.partial_counts([batch, batch.slice(0, 0)]))
    assert len(parts) > 3
    key = lambda r: tuple(r.values())
    assert sorted(divergence.merged([pa.Table.from_batches(parts)]).to_pylist(), key=key) == sorted(whole, key=key)


def test_shares_of_large_counts():
    counts, total = np.array([0, 1, 5 * 10**12, 9 * 10**14], np.int64), 9 * 10**14
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]


def test_no_documents(spark):
    assert divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
