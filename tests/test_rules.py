"""Hand-worked cases for thresholds, nulls and the rules' known quirks.

Expected values follow from the published formulas; each test builds its own
small input.  Message ids, feeders and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedsamples import envelope, utc
from gridlens.plans import continuity, events, health, losses, readings
from gridlens.sources.feeds import decode_events, decode_readings

SUBSTATIONS_DDL = ("se_id string, se_nome string, se_regional string, se_municipio string, "
                   "se_latitude double, se_longitude double, se_tensao_kv int, "
                   "se_capacidade_mva double, se_ano_instalacao int")


def substations(spark, installed=1985):
    return spark.createDataFrame(
        [("SE01", "SE Um", "Regiao A", "Cidade A", -21.0, -43.0, 138, 40.0, installed)], SUBSTATIONS_DDL)


def event(eid, tipo, sev, ts, feeder="SE01-AL01", customers=0, est=0, rain=0.0, wind=0.0):
    return {"evento_id": eid, "tipo_evento": tipo, "severidade": sev, "subestacao_id": feeder[:4],
            "alimentador_id": feeder, "regional": "Regiao A", "municipio": "Cidade A",
            "clientes_afetados": customers, "duracao_estimada_min": est, "precipitacao_mm": rain,
            "velocidade_vento_kmh": wind, "timestamp_evento": ts, "corrente_a": 100.0}


def curated(spark, msgs, installed=1985):
    raw = decode_events(envelope(spark, msgs))
    return events.curate_events(raw, substations(spark, installed))


def by_id(df, col):
    return {r["evento_id"]: r[col] for r in df.select("evento_id", col).collect()}


def test_sample_event_scores(spark):
    df = curated(spark, [event("EVT-1", "FALHA_EQUIPAMENTO", "CRITICO", "2026-04-19T20:38:20+00:00",
                               customers=1450, est=45, rain=12.3)], installed=1985)
    r = df.collect()[0]
    assert r.is_evento_climatico is True
    assert r.classe_aneel == "CASO_FORTUITO"
    assert r.score_criticidade == 58.2
    assert r.faixa_criticidade == "ALTO"
    assert (r.hora_evento, r.dia_semana, r.periodo_dia) == (20, 1, "NOITE")
    assert r.se_idade_anos == 41


def test_weather_flag_is_three_valued(spark):
    cases = [(5.0, 60.0, False), (5.1, 0.0, True), (None, 61.0, True), (None, 10.0, None)]
    msgs = [event(f"EVT-{i}", "FALHA_EQUIPAMENTO", "ALTO", "2026-01-05T10:00:00+00:00", rain=r, wind=w)
            for i, (r, w, _) in enumerate(cases)]
    got = by_id(curated(spark, msgs), "is_evento_climatico")
    assert [got[f"EVT-{i}"] for i in range(4)] == [c[2] for c in cases]
    classes = by_id(curated(spark, msgs), "classe_aneel")
    assert classes["EVT-3"] == "NAO_PLANEJADA"


def test_null_terms_earn_their_caps(spark):
    m = event("EVT-1", "ANOMALIA_TENSAO", "BAIXO", "2026-01-05T10:00:00+00:00")
    m["clientes_afetados"] = None
    m["duracao_estimada_min"] = None
    m["subestacao_id"] = "SE99"
    r = curated(spark, [m]).collect()[0]
    assert r.se_idade_anos is None
    assert (r.score_criticidade, r.faixa_criticidade) == (65.0, "ALTO")


def test_voltage_classes_at_the_band_edges(spark):
    volts = [197.9, 198.0, 209.0, 231.0, 242.0, 242.1, None]
    expected = ["CRITICA", "PRECARIA", "ADEQUADA", "ADEQUADA", "PRECARIA", "CRITICA", "CRITICA"]
    msgs = [{"leitura_id": f"LTR-{i}", "tipo_medidor": "RESIDENCIAL", "tensao_v": v, "fator_potencia": 0.923,
             "timestamp_leitura": "2026-01-05T10:00:00+00:00"} for i, v in enumerate(volts)]
    q = readings.classify_quality(decode_readings(envelope(spark, msgs, topic="meter.readings.v1")))
    got = {r.leitura_id: r for r in q.collect()}
    assert [got[f"LTR-{i}"].classe_tensao_aneel for i in range(len(volts))] == expected
    assert got["LTR-0"].classe_fp == "BOM"


def test_sample_reading_quality(spark):
    msgs = [{"leitura_id": "LTR-1", "tipo_medidor": "RESIDENCIAL", "tensao_v": 218.5, "fator_potencia": 0.923,
             "timestamp_leitura": "2026-01-05T10:00:00+00:00"}]
    r = readings.classify_quality(decode_readings(envelope(spark, msgs, topic="meter.readings.v1"))).collect()[0]
    assert (r.classe_tensao_aneel, r.desvio_tensao_pct, r.classe_fp) == ("ADEQUADA", 0.68, "BOM")
    assert r.tensao_nominal_v == 220.0


def test_keep_latest_delivery(spark):
    t0 = utc(2026, 1, 5, 12)
    a0 = event("EVT-A", "FALHA_EQUIPAMENTO", "ALTO", "2026-01-05T10:00:00+00:00")
    a1 = dict(a0, status="RESOLVIDO")
    b0 = event("EVT-B", "FALHA_EQUIPAMENTO", "ALTO", "2026-01-05T10:00:00+00:00")
    b1 = dict(b0, status="EM_ANALISE")
    msgs = [(a0, 0, 10, t0), (a1, 0, 11, t0 + dt.timedelta(hours=1)),
            (b0, 1, 20, t0), (b1, 1, 21, t0),
            ("not json", 2, 1, t0), (None, 2, 2, t0)]
    latest = events.keep_latest_events(decode_events(envelope(spark, msgs)))
    rows = {r.evento_id: r for r in latest.collect()}
    assert len(rows) == 3
    assert rows["EVT-A"].status == "RESOLVIDO"
    assert rows["EVT-B"].status == "EM_ANALISE"
    assert rows[None]._kafka_offset == 2


def test_pairing_shares_ends_and_takes_the_earliest(spark):
    msgs = [event("S1", "INTERRUPCAO_INICIO", "CRITICO", "2026-01-05T10:00:00+00:00", est=45),
            event("S2", "INTERRUPCAO_INICIO", "CRITICO", "2026-01-05T10:10:00+00:00", est=45),
            event("E1", "INTERRUPCAO_FIM", "BAIXO", "2026-01-05T09:00:00+00:00"),
            event("E2", "INTERRUPCAO_FIM", "BAIXO", "2026-01-05T10:30:00+00:00"),
            event("E3", "INTERRUPCAO_FIM", "BAIXO", "2026-01-05T11:00:00+00:00")]
    got = by_id(curated(spark, msgs), "duracao_interrupcao_min")
    assert (got["S1"], got["S2"]) == (30.0, 20.0)


@pytest.mark.parametrize("end_ts,feeder,expected", [
    ("2026-01-05T10:00:00+00:00", "SE01-AL01", 0.0),
    ("2026-01-05T16:00:00+00:00", "SE01-AL01", 360.0),
    ("2026-01-05T16:00:01+00:00", "SE01-AL01", 45.0),
    ("2026-01-05T10:30:00+00:00", "SE01-AL02", 45.0),
])
def test_pairing_tolerance_and_fallback(spark, end_ts, feeder, expected):
    msgs = [event("S1", "INTERRUPCAO_INICIO", "CRITICO", "2026-01-05T10:00:00+00:00", est=45),
            event("E1", "INTERRUPCAO_FIM", "BAIXO", end_ts, feeder=feeder)]
    assert by_id(curated(spark, msgs), "duracao_interrupcao_min")["S1"] == expected


def test_meter_deltas_peer_scores_and_fraud(spark):
    msgs = [{"leitura_id": f"LTR-{i}", "medidor_id": "MED-1", "cliente_id": "CLI-1",
             "tipo_medidor": "RESIDENCIAL", "alimentador_id": "SE01-AL01", "kwh_ativo": k,
             "timestamp_leitura": f"2026-01-05T10:{15 * i:02d}:00+00:00"}
            for i, k in enumerate([10.0, 12.0, 11.0, 15.0])]
    raw = decode_readings(envelope(spark, msgs, topic="meter.readings.v1"))
    df = readings.curate_readings(raw).orderBy("ts_leitura").collect()
    assert [r.delta_kwh for r in df] == [10.0, 2.0, -1.0, 4.0]
    assert [r.delta_kwh_ajustado for r in df] == [10.0, 2.0, 0.0, 4.0]
    assert [r.score_anomalia for r in df] == [46.3, 15.3, 31.0, 0.0]
    assert [r.score_fraude for r in df] == [0, 0, 70, 0]
    assert [r.intervalo_real_min for r in df] == [None, 15.0, 15.0, 15.0]
    z = readings.peer_scores(readings.consumption_deltas(readings.keep_latest_readings(raw)))
    assert [r.z_score_consumo for r in z.orderBy("ts_leitura").collect()] == [1.39, 0.46, 0.93, 0.0]


def two_failures(spark):
    msgs = [event("F1", "FALHA_EQUIPAMENTO", "CRITICO", "2026-01-05T00:00:00+00:00", customers=200, est=90),
            event("F2", "FALHA_EQUIPAMENTO", "CRITICO", "2026-01-05T12:00:00+00:00", customers=100, est=30)]
    return curated(spark, msgs)


def metered_customers(spark, n, feeder="SE01-AL01"):
    msgs = [{"leitura_id": f"LTR-{i}", "medidor_id": f"MED-{i}", "cliente_id": f"CLI-{i}",
             "tipo_medidor": "RESIDENCIAL", "alimentador_id": feeder, "subestacao_id": "SE01",
             "kwh_ativo": 1.0, "tensao_v": 220.0, "timestamp_leitura": "2026-01-05T10:00:00+00:00"}
            for i in range(n)]
    return readings.curate_readings(decode_readings(envelope(spark, msgs, topic="meter.readings.v1")))


def test_continuity_indices_example(spark):
    kpi = continuity.build_continuity(two_failures(spark), metered_customers(spark, 100)).collect()
    assert len(kpi) == 1
    r = kpi[0]
    assert (r.tipo_area, r.total_clientes_conjunto) == ("URBANA", 100)
    assert (r.dec_horas, r.dec_minutos, r.fec_vezes) == (3.5, 210.0, 3.0)
    assert (r.pct_limite_dec, r.pct_limite_fec) == (43.8, 50.0)
    assert (r.semaforo_dec, r.semaforo_fec) == ("VERDE", "VERDE")


def test_default_customer_base_without_readings(spark):
    empty = metered_customers(spark, 1, feeder="SE02-AL01")
    r = continuity.build_continuity(two_failures(spark), empty).collect()[0]
    assert (r.total_clientes_conjunto, r.dec_horas, r.fec_vezes) == (1000, 0.35, 0.3)


def test_asset_health_example(spark):
    r = health.build_health(two_failures(spark)).collect()[0]
    parts = (r.score_frequencia, r.score_mttr, r.score_criticos, r.score_mtbf, r.score_impacto)
    assert parts == (28.8, 18.8, 18.0, 7.5, 9.9)
    assert (r.indice_saude, r.classificacao_saude, r.prazo_intervencao_dias) == (83.0, "NORMAL", 90)
    assert r.mtbf_horas == 12.0


def test_energy_not_supplied_example(spark):
    r = losses.energy_not_supplied(two_failures(spark)).collect()[0]
    assert (r.enf_kwh, r.enf_receita_perdida_rs, r.duracao_media_min) == (175.0, 113.75, 60.0)


@pytest.mark.parametrize("dec,light,violation", [
    (6.4, "AMARELO", False), (8.0, "VERMELHO", False), (8.0001, "VERMELHO", True)])
def test_limit_light_and_violation(spark, dec, light, violation):
    totals = spark.createDataFrame(
        [("SE01-AL01", "SE01", "Regiao A", "Cidade A", 2026, 1, dec * 1000, 10, 1, 1.0, 1.0, 0, 50.0)],
        "alimentador_id string, subestacao_id string, regional string, municipio string, ano int, mes int, "
        "soma_client_horas double, soma_clientes bigint, num_interrupcoes bigint, "
        "duracao_media_horas double, duracao_max_horas double, interrupcoes_climaticas bigint, "
        "score_criticidade_medio double")
    customers = spark.createDataFrame([], "alimentador_id string, total_clientes_conjunto bigint")
    r = continuity.continuity_kpis(totals, customers).collect()[0]
    assert (r.semaforo_dec, r.violacao_dec) == (light, violation)


def test_fraud_loss_factors(spark):
    df = spark.createDataFrame(
        [("SE01-AL01", "SE01", "R", "C", "MED-1", "RESIDENCIAL", 10.0, True, 70)],
        "alimentador_id string, subestacao_id string, regional string, municipio string, "
        "medidor_id string, tipo_medidor string, delta_kwh_ajustado double, is_suspeita_fraude boolean, "
        "score_fraude int")
    r = losses.fraud_losses(df).collect()[0]
    assert (r.kwh_estimado_desviado, r.receita_perdida_fraude_rs, r.leituras_suspeitas) == (15.0, 3.75, 1)


def test_losses_keep_feeders_with_readings_only(spark):
    fraud = losses.fraud_losses(metered_customers(spark, 3, feeder="SE02-AL01"))
    enf = losses.energy_not_supplied(two_failures(spark))
    rows = losses.commercial_losses(fraud, enf).collect()
    assert [r.alimentador_id for r in rows] == ["SE02-AL01"]
    r = rows[0]
    assert (r.num_interrupcoes, r.enf_kwh, r.enf_receita_perdida_rs, r.duracao_media_min) == (0, 0.0, 0.0, None)


def test_decode_damaged_messages(spark):
    good = event("EVT-1", "FALHA_EQUIPAMENTO", "ALTO", "2026-01-05T10:00:00+00:00", customers=5)
    # Damaged wire values made up for the test: not JSON, a number sent as text,
    # an unknown field, and an object encoded a second time as a JSON string.
    text_number = '{"evento_id": "EVT-2", "clientes_afetados": "12", "tensao_kv": 13}'
    extra = dict(good, evento_id="EVT-3", observacao="texto livre")
    import json
    twice = json.dumps(json.dumps(good))
    msgs = ["{not json", text_number, extra, twice, None, '{"evento_id": "EVT-4", "clientes_afetados": 1.5}']
    rows = decode_events(envelope(spark, msgs)).collect()
    assert rows[0].evento_id is None and rows[0].tipo_evento is None
    assert (rows[1].evento_id, rows[1].clientes_afetados, rows[1].tensao_kv) == ("EVT-2", None, 13.0)
    assert (rows[2].evento_id, rows[2].clientes_afetados) == ("EVT-3", 5)
    assert rows[3].evento_id is None
    assert rows[4].evento_id is None and rows[4]._kafka_offset == 4
    assert (rows[5].evento_id, rows[5].clientes_afetados) == ("EVT-4", None)


def test_time_forms(spark):
    forms = ["2026-01-05T10:00:00.123456+00:00", "2026-01-05T10:00:00Z", "2026-01-05T07:00:00-03:00",
             "05/01/2026 10:00:00", ""]
    msgs = [event(f"EVT-{i}", "ANOMALIA_TENSAO", "MEDIO", f) for i, f in enumerate(forms)]
    got = by_id(curated(spark, msgs), "ts_evento")
    assert got["EVT-0"] == utc(2026, 1, 5, 10, 0, 0, 123456)
    assert got["EVT-1"] == got["EVT-2"] == utc(2026, 1, 5, 10)
    assert got["EVT-3"] is None and got["EVT-4"] is None


def test_empty_feeds_give_empty_tables(spark):
    from gridlens.plans import quality
    from gridlens.schemas import ENVELOPE_SCHEMA
    empty = spark.createDataFrame([], ENVELOPE_SCHEMA)
    ev = events.curate_events(decode_events(empty), substations(spark))
    rd = readings.curate_readings(decode_readings(empty))
    assert ev.count() == 0 and rd.count() == 0
    assert continuity.build_continuity(ev, rd).count() == 0
    assert health.build_health(ev).count() == 0
    assert losses.build_losses(rd, ev).count() == 0
    profile = quality.reading_profile(decode_readings(empty)).collect()[0]
    assert (profile.leituras, profile.pct_anomalias, profile.kwh_medio) == (0, None, None)
    audit = {r.table_name: r for r in quality.duplicate_audit(decode_events(empty), decode_readings(empty)).collect()}
    assert audit["grid_events"].rows_before == 0 and audit["grid_events"].pct_removed is None
