"""Domain-free operators against brute-force versions on random small inputs.

Inputs mix heavy keys, null keys, null times, exact ties and repeats, and are
fed in shuffled order over several partition counts.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridlens.functions.timeparts import utc_date
from gridlens.operators.dedup import keep_latest
from gridlens.operators.sequence import next_match_inline, previous_in_sequence

BASE = dt.datetime(2026, 1, 1)


def rand_time(rng, spread_h=48):
    if rng.random() < 0.05:
        return None
    return BASE + dt.timedelta(seconds=rng.randrange(spread_h * 3600), microseconds=rng.choice([0, 500000]))


def brute_next_match(lefts, rights, tol):
    out = {}
    for lid, lk, lt in lefts:
        best = None
        if lk is not None and lt is not None:
            for rid, rk, rt in rights:
                if rk == lk and rt is not None and rt >= lt:
                    gap = int(rt.timestamp() // 1) - int(lt.timestamp() // 1)
                    if gap <= tol and (best is None or (rt, rid) < best):
                        best = (rt, rid)
        out[lid] = best
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_next_match_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    lefts = [(f"L{i}", rng.choice(keys), rand_time(rng)) for i in range(300)]
    rights = [(f"R{i}", rng.choice(keys), rand_time(rng)) for i in range(200)]
    rights += [(f"R{i}x", k, t) for (i, (_, k, t)) in enumerate(lefts[:20])]
    tol = 3600
    df = spark.createDataFrame(lefts + rights, "id string, k string, t timestamp").repartition(rng.randint(1, 7))
    got = {r.id: (None if r.match_id is None else (r.match_ts, r.match_id))
           for r in next_match_inline(df, key="k", ts="t", row_id="id", is_left=F.col("id").startswith("L"),
                                      is_right=F.col("id").startswith("R"), tolerance_s=tol,
                                      buckets_per_tolerance=rng.choice([1, 2, 4])).collect() if r.id.startswith("L")}
    assert got == brute_next_match(lefts, rights, tol)


def brute_previous(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    out = {}
    for seq in by_key.values():
        seq.sort(key=lambda r: ((r[2] is not None, r[2] or BASE), r[0]))
        prev = None
        for r in seq:
            out[r[0]] = None if prev is None else (prev[3], prev[2])
            prev = r
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_previous_in_sequence_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 8 + ["m1", "m2", None]
    rows = [(f"X{i:04d}", rng.choice(keys), rand_time(rng, spread_h=24 * 5), float(rng.randint(0, 9)))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp, v double").repartition(5)
    got = previous_in_sequence(df, key="k", order=[F.col("t"), F.col("id")], bucket=utc_date(F.col("t")),
                               values=["v", "t"], prefix="p_")
    res = {r.id: (None if r.p_v is None and r.p_t is None else (r.p_v, r.p_t)) for r in got.collect()}
    assert res == brute_previous(rows)


def test_keep_latest_is_idempotent_and_order_free(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 3), rng.randint(0, 50), rng.random())
            for _ in range(300)]
    df = spark.createDataFrame(rows, "id string, p int, o int, x double")
    once = keep_latest(df, "id", ["p", "o", "x"])
    twice = keep_latest(once, "id", ["p", "o", "x"])
    shuffled = keep_latest(df.repartition(7).orderBy(F.rand(3)), "id", ["p", "o", "x"])
    a, b, c = (sorted(map(tuple, d.collect()), key=repr) for d in (once, twice, shuffled))
    assert a == b == c
    assert len(a) == len({r[0] for r in rows})
    best = {}
    for r in rows:
        if r[0] not in best or r[1:] > best[r[0]][1:]:
            best[r[0]] = r
    assert sorted(best.values(), key=repr) == a


@pytest.mark.parametrize("seed", [8, 9])
def test_inline_match_keeps_every_row_and_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", None]
    rows = [(f"Z{i:03d}", rng.choice(["start", "end", "other"]), rng.choice(keys), rand_time(rng))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id string, kind string, k string, t timestamp").repartition(3)
    got = next_match_inline(df, key="k", ts="t", row_id="id", is_left=F.col("kind") == "start",
                            is_right=F.col("kind") == "end", tolerance_s=3600,
                            buckets_per_tolerance=rng.choice([1, 3])).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    lefts = [(i, k, t) for i, kind, k, t in rows if kind == "start"]
    rights = [(i, k, t) for i, kind, k, t in rows if kind == "end"]
    expected = brute_next_match(lefts, rights, 3600)
    for r in got:
        want = expected.get(r.id) if r.kind == "start" else None
        assert (None if r.match_id is None else (r.match_ts, r.match_id)) == want


def test_meter_deltas_for_a_heavy_null_meter(spark):
    from gridlens.plans.readings import consumption_deltas
    rng = random.Random(11)
    rows = []
    for i in range(500):
        meter = None if i % 3 else rng.choice(["MED-1", "MED-2"])
        t = None if rng.random() < 0.1 else BASE + dt.timedelta(seconds=rng.randrange(3 * 3600))
        text = "" if t is None else t.strftime("%Y-%m-%dT%H:%M:%S+00:00")
        rows.append((f"{rng.choice('ABCDEF')}{i:05d}", meter, text, float(rng.randint(0, 20))))
    df = spark.createDataFrame(rows, "leitura_id string, medidor_id string, timestamp_leitura string, "
                                     "kwh_ativo double").repartition(4)
    got = {r.leitura_id: r.kwh_ativo_anterior for r in consumption_deltas(df).collect()}
    seq = {}
    for r in rows:
        seq.setdefault(r[1], []).append(r)
    want = {}
    for group in seq.values():
        group.sort(key=lambda r: (r[2] != "", r[2], r[0]))
        for prev, cur in zip([None] + group[:-1], group):
            want[cur[0]] = None if prev is None else prev[3]
    assert got == want
