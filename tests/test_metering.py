"""Metering, survival, nearest places and storms on made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from feedsamples import envelope, utc
from pyspark.sql import functions as F

from gridlens.operators.components import connected_groups
from gridlens.operators.places import nearest
from gridlens.plans import metering, readings, storms, survival
from gridlens.sources.feeds import decode_readings

START = utc(2026, 1, 5)


def latest(spark, sent):
    """Readings from (meter, minutes after the start, kwh) and further fields."""
    rows = [{"leitura_id": f"r{i:06d}", "medidor_id": meter, "kwh_ativo": kwh, "tipo_medidor": "RURAL", "alimentador_id": "A",
             "timestamp_leitura": (START + dt.timedelta(minutes=at)).isoformat() + "Z", **more} for i, (meter, at, kwh, more) in enumerate(sent)]
    return readings.keep_latest_readings(decode_readings(envelope(spark, rows, topic="meter.readings.v1")))


def test_gaps_are_listed_and_filled(spark):
    sent = [("m", 600, 1.0, {}), ("m", 645, 2.0, {}), ("m", 646, 0.5, {}), ("m", 660, None, {}), ("m", 600 + 15 * 101, 4.0, {}), ("one", 7.5, 1.0, {})]
    rows = latest(spark, sent)
    known = metering.known_intervals(rows)
    gaps = metering.missing_intervals(known, 96).orderBy("inicio").select("medidor_id", "inicio", "faltantes", "kwh_estimado").collect()
    assert [tuple(g) for g in gaps] == [("m", START + dt.timedelta(minutes=615), 2, 3.5), ("m", START + dt.timedelta(minutes=660), 97, None)]
    days = {(r["medidor_id"], r["dia"]): tuple(r[2:]) for r in metering.complete_energy(rows).collect()}
    day = dt.date(2026, 1, 5)
    assert days == {("m", day): (2, 2, 3.5, 3.5), ("m", day + dt.timedelta(1)): (1, 0, 4.0, 0.0), ("one", day - dt.timedelta(1)): (1, 0, 1.0, 0.0)}
    # The longer gap is filled where it may be.
    with_long = metering.missing_intervals(known, 97).where("faltantes = 97").first()
    assert with_long["kwh_estimado"] == pytest.approx((2.5 + 4.0) / 2 * 97)


def test_lasting_drops_are_found_where_they_begin(spark):
    rng = random.Random(2)
    fall = {f"falls{i}": rng.randint(300, 700) for i in range(8)}
    sent = []
    for meter in [*fall, *(f"steady{i}" for i in range(30))]:
        for k in range(1000):
            level = 0.4 if k >= fall.get(meter, 1000) else 1.0
            sent.append((meter, 15 * k, level * (1 + math.sin(k / 96 * 2 * math.pi) / 2) * rng.uniform(0.9, 1.1), {}))
    sent += [("flat", 15 * k, 0.0, {}) for k in range(50)] + [("single", 0, 1.0, {})]
    found = {r["medidor_id"]: r for r in metering.lasting_drops(latest(spark, sent)).collect()}
    assert set(fall) <= set(found) and not {"flat", "single"} & set(found)
    assert all(abs(found[m]["leituras_antes"] - at) <= 2 for m, at in fall.items())
    # One steady meter in a hundred is taken for a fall.
    assert len(found) <= len(fall) + 2
    assert all(r["consumo_relativo_depois"] < r["consumo_relativo_antes"] for r in found.values())


def test_percentiles_of_any_days(spark):
    rng = random.Random(6)
    sent = [(f"m{i}", rng.randint(0, 4 * 1440 - 1), 1.0, {"kw_demanda": rng.choice([None, rng.lognormvariate(0, 2)]), "tensao_v": rng.gauss(127, 9),
                                                       "alimentador_id": rng.choice(["A", "A", "A", None])}) for i in range(20_000)]
    summaries = metering.load_summaries(latest(spark, sent)).cache()
    for first, last in ((0, 3), (1, 2), (3, 3)):
        values = defaultdict(lambda: ([], []))
        for _, at, _, more in sent:
            if first <= at // 1440 <= last:
                demand, voltage = values[more["alimentador_id"], at % 1440 // 60]
                demand += [more["kw_demanda"]] if more["kw_demanda"] is not None else []
                voltage.append(100 * more["tensao_v"] / 127)
        found = metering.load_percentiles(summaries, (START + dt.timedelta(first)).date(), (START + dt.timedelta(last)).date()).collect()
        assert {(r["alimentador_id"], r["hora"]): r["leituras"] for r in found} == {k: len(v) for k, (_, v) in values.items()}
        for r in found:
            demand, voltage = values[r["alimentador_id"], r["hora"]]
            for group, p, value in ((demand, .5, r[3]), (demand, .95, r[4]), (voltage, .05, r[5]), (voltage, .95, r[6])):
                assert sum(v < value - 1e-9 for v in group) <= (p + 0.01) * len(group)
                assert sum(v <= value + 1e-9 for v in group) >= (p - 0.01) * len(group)


def test_survival_by_hand(spark):
    """Spells of 3, 5 (unfinished) and 8 days."""
    spells = spark.createDataFrame([("T", "new", 3, True), ("T", "new", 5, False), ("T", "new", 8, True), ("T", "old", 5, False)],
                                   "tipo string, faixa_idade string, dias int, falhou boolean")
    found = survival.survival_curves(spells).orderBy("faixa_idade", "dias").collect()
    assert [tuple(r[1:5]) for r in found] == [("new", 0, 3, 0), ("new", 3, 3, 1), ("new", 8, 1, 1), ("old", 0, 1, 0)]
    assert [r["sobrevivencia"] for r in found] == pytest.approx([1, 2 / 3, 0, 1])


def test_units_without_failure_run_until_the_watch_ends(spark):
    day = lambda n: START + dt.timedelta(days=n)
    events = spark.createDataFrame([("FALHA_EQUIPAMENTO", "u1", day(4)), ("OTHER", "u1", day(0)), ("OTHER", None, day(10.5)), ("FALHA_EQUIPAMENTO", "gone", day(2)),
                                    ("FALHA_EQUIPAMENTO", "u1", None)], "tipo_evento string, equipamento_id string, ts_evento timestamp")
    equipment = spark.createDataFrame([("u1", "T", 2020), ("u2", "T", 1990)], "id string, tipo string, ano_fabricacao int")
    found = sorted(tuple(r[1:]) for r in survival.equipment_spells(events, equipment).collect())
    assert found == [("0-15 anos", 4, True), ("0-15 anos", 6, False), ("31+ anos", 10, False)]
    assert survival.equipment_spells(events.where("false"), equipment).count() == 0


def km(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_over_poles_and_the_date_line(spark):
    rng = random.Random(9)
    spread = lambda n: [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)]
    town = [(-23 + rng.gauss(0, 0.02), -46 + rng.gauss(0, 0.02)) for _ in range(150)]
    targets = [*spread(60), *town, (89.9, 10.0), (0.0, 179.99), town[0]]
    points = [*spread(150), *town[50:], (89.9, -170.0), (0.0, -179.99), (-90.0, 0.0), (-23.01, -46.01)]
    found = nearest(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "n int, latitude double, longitude double"),
                    spark.createDataFrame([(f"t{i:03d}", *t) for i, t in enumerate(targets)], "id string, latitude double, longitude double"), "n", "id").collect()
    assert sorted(r["n"] for r in found) == list(range(len(points)))
    for r in found:
        away = [km(points[r["n"]], t) for t in targets]
        assert r["distancia_km"] == pytest.approx(min(away), abs=1e-6)
        assert away[int(r["id"][1:])] == pytest.approx(min(away), abs=1e-6)


def test_storms_equal_all_pairs(spark):
    rng = random.Random(12)
    places = [(-23 + rng.gauss(0, 1.2), -46 + rng.gauss(0, 1.2)) for _ in range(60)]
    rows = []
    for i in range(400):
        place = rng.choice(places) if rng.random() > 0.03 else (None, None)
        rows.append((f"e{i:03d}" if i % 50 else None, START + dt.timedelta(hours=rng.uniform(0, 24 * 14)), f"F{i % 9}", i, 60.0, *place))
    rows += [(f"x{i}", START, "F", 1, None, -10.0, -50.0) for i in range(40)]
    linked = lambda a, b: a[5] is not None and b[5] is not None and abs(a[1] - b[1]) <= dt.timedelta(hours=2) and km(a[5:], b[5:]) <= 50
    left, expected = set(range(len(rows))), []
    while left:
        todo = storm = {left.pop()}
        while todo:
            todo = {j for j in left if any(linked(rows[i], rows[j]) for i in todo)}
            left -= todo
            storm = storm | todo
        hit = [rows[i] for i in storm]
        expected.append((min((r[0] for r in hit if r[0]), default=None), min(r[1] for r in hit), max(r[1] for r in hit), len(hit), sum(r[3] for r in hit)))
    outages = spark.createDataFrame(rows, "evento_id string, ts_evento timestamp, alimentador_id string, clientes_afetados int, duracao_interrupcao_min double, latitude double, longitude double")
    found = storms.weather_storms(outages).select("tempestade_id", "inicio", "fim", "ocorrencias", "clientes_afetados").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert storms.weather_storms(outages.where("false")).count() == 0


def test_long_chains_become_one_group(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order, order[1:]), (300, 301), (5, 5)], "a int, b int")
    found = connected_groups(links).where("group != 0")
    assert {tuple(r) for r in found.collect()} == {(300, 300), (301, 300)}
