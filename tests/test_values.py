"""Values arrive as they were sent: strict JSON, ISO times of all forms, huge measurements."""

from __future__ import annotations

import pytest
from feedsamples import envelope, utc
from pyspark.sql import functions as F

from gridlens.config import Rules
from gridlens.functions.numeric import exact_mean, exact_sum
from gridlens.functions.timeparts import parse_iso_utc
from gridlens.plans import health, quality, readings
from gridlens.sources.feeds import decode_readings, message_shape


def test_only_standard_json_is_decoded(spark):
    """Made-up messages, some deliberately malformed."""
    sent = ['{"leitura_id":"a","kwh_ativo":1.5}', '{"leitura_id":"b","kwh_ativo":NaN}', "{'leitura_id':'c'}", '{"leitura_id":"d","kwh_ativo":"NaN"}',
            '{"leitura_id":"e","kwh_ativo":"Infinity"}', "[1]", '"text"', None]
    feed = envelope(spark, sent)
    found = {r["_kafka_offset"]: (r["leitura_id"], r["kwh_ativo"]) for r in decode_readings(feed).collect()}
    assert found[0] == ("a", 1.5) and found[2] == (None, None)
    assert all(found[i][1] is None for i in range(1, 8))
    shapes = [r[0] for r in feed.orderBy("offset").select(message_shape(F.col("value"))).collect()]
    assert shapes == ["object", "not_an_object", "not_an_object", "object", "object", "not_an_object", "not_an_object", "null_value"]


@pytest.mark.parametrize(("text", "expected"), [
    ("2026-01-05T10:00:00Z", utc(2026, 1, 5, 10)),
    ("2026-01-05T10:00Z", utc(2026, 1, 5, 10)),
    ("2026-01-05T10:00:00.123456789+00:00", utc(2026, 1, 5, 10, 0, 0, 123456)),
    ("2026-01-05T10:00:00.5-03", utc(2026, 1, 5, 13, 0, 0, 500000)),
    ("2026-01-05T10:00:00-0330", utc(2026, 1, 5, 13, 30)),
    ("2026-01-05T10:00:00", None), ("2026-01-05", None), ("", None), (None, None),
])
def test_iso_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_iso_utc(F.col("t")).cast("timestamp_ntz")).first()
    assert row[0] == expected


@pytest.mark.parametrize(("values", "total"), [([0.1, 0.2, None], 0.3), ([1e25, 1.0], 1e25), ([1e-10, 3e-10], 4e-10), ([None], None)])
def test_sums_take_any_measurement(spark, values, total):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    found, mean = frame.agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()
    n = sum(v is not None for v in values)
    assert found == (total if total is None else pytest.approx(total, rel=1e-15))
    assert mean == (None if not n else pytest.approx(total / n, rel=1e-15))


def test_interval_energy_is_its_own_delta(spark):
    rows = [(f"L{i}", "M", f"2026-01-05T12:{15 * i:02d}:00Z", kwh) for i, kwh in enumerate([10.0, 12.0, 11.0])]
    frame = spark.createDataFrame(rows, "leitura_id string, medidor_id string, timestamp_leitura string, kwh_ativo double")
    deltas = lambda **rules: [r["delta_kwh"] for r in readings.consumption_deltas(frame, Rules(**rules)).orderBy("leitura_id").collect()]
    assert deltas() == [10.0, 2.0, -1.0]
    assert deltas(register="interval") == [10.0, 12.0, 11.0]


def test_a_quiet_month_is_no_bad_month(spark):
    """Failures on January 1 and 3 and March 3, and an alarm in February alone."""
    rows = [("FALHA_EQUIPAMENTO", utc(2026, 1, 1)), ("FALHA_EQUIPAMENTO", utc(2026, 1, 3)), ("ALARME_TEMPERATURA", utc(2026, 2, 9)),
            ("FALHA_EQUIPAMENTO", utc(2026, 3, 3)), ("FALHA_EQUIPAMENTO", None)]
    frame = spark.createDataFrame(rows, "tipo_evento string, ts_evento timestamp").selectExpr(
        "*", "'F' alimentador_id", "'S' subestacao_id", "'R' regional", "'T' municipio", "'BAIXO' severidade",
        "0D duracao_interrupcao_min", "0 clientes_afetados")
    trend = health.health_trend_monthly(frame).orderBy("mes").collect()
    assert [(r["mes"], r["mtbf_horas"]) for r in trend] == [(None, 0.0), (1, 48.0), (2, 57 * 24.0), (3, 59 * 24.0)]


def test_small_customer_counts_are_exact(spark):
    """An empty id is a customer like any other; a null one is none."""
    frame = spark.range(99).selectExpr("cast(id as string) cliente_id").union(spark.sql("select '' union all select null")).selectExpr(
        "*", "'F' alimentador_id", "timestamp'2026-01-05 12:00:00' ts_leitura")
    row = quality.approx_customers_per_feeder(frame.union(frame)).first()
    assert (row["clientes_aprox"], row["leituras"]) == (100, 202)
