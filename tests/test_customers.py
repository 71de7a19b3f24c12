"""Bills, individual continuity, outage episodes, the live board, names in SQL and the failure forecast."""

from __future__ import annotations

import datetime as dt

from feedsamples import envelope, utc
from pyspark.sql import functions as F

from gridlens.plans import continuity, customers, forecast
from gridlens.plans.lake import GridLake
from gridlens.plans.quality import describe_tables
from gridlens.plans.readings import keep_latest_readings
from gridlens.sources.feeds import decode_events, decode_readings
from gridlens.streaming import live


def readings(spark, *messages):
    return keep_latest_readings(decode_readings(envelope(spark, list(messages), topic="meter.readings.v1")))


def tariffs(spark):
    day = dt.date
    return spark.createDataFrame([
        (1, "RURAL", day(2026, 1, 1), 0.5), (2, "RURAL", day(2026, 2, 1), 1.0), (3, "RURAL", day(2026, 2, 1), 2.0),
        (4, "MEDIA", day(2026, 2, 1), 3.0)], "id long, tipo_medidor string, valida_de date, tarifa_rs_kwh double")


def test_bills_follow_the_local_date_and_the_tariff_in_force(spark):
    def use(i, time, kind="RURAL", **more):
        return {"leitura_id": f"L{i}", "medidor_id": "M", "tipo_medidor": kind, "kwh_ativo": 10.0, "timestamp_leitura": time} | more
    bills = customers.monthly_meter_bills(readings(
        spark,
        use(1, "2026-02-01T02:00:00Z"),  # still January in Sao Paulo
        use(2, "2026-02-01T03:00:00Z", is_leitura_estimada=True),  # the corrected tariff
        use(3, "2026-02-02T03:00:00Z", "PODER_PUBLICO"),  # no tariff of its own: the average one
        use(4, "2026-01-02T03:00:00Z", None),  # none at all: the default
        use(5, "2026-02-02T03:00:00Z", kwh_ativo=None),
        use(6, ""), use(7, "2026-02-02T03:00:00Z", medidor_id=None)), tariffs(spark))
    assert sorted(map(tuple, bills.collect())) == [
        ("M", 2026, 1, 2, 0, 20.0, 0.0, 10 * 0.5 + 10 * 0.65), ("M", 2026, 2, 3, 1, 20.0, 10.0, 10 * 2.0 + 10 * 3.0)]


def test_interruptions_add_up_over_a_customers_meters(spark):
    def seen(i, meter, minutes, times):
        return {"leitura_id": f"L{i}", "medidor_id": meter, "cliente_id": "C", "timestamp_leitura": "2026-01-05T12:00:00Z",
                "duracao_interrupcao_min": minutes, "num_interrupcoes": times}
    rows = readings(spark, seen(1, "A", 30, 1), seen(2, "B", 60, 2), seen(3, "B", None, None), seen(2, "B", 60, 2))
    assert [tuple(r) for r in customers.customer_interruptions_monthly(rows).collect()] == [("C", 2026, 1, 3, 1.5, 3)]


def outages(spark, *rows):
    return spark.createDataFrame([("F", "INTERRUPCAO_INICIO", "NAO_PLANEJADA", *row) for row in rows],
                                 "alimentador_id string, tipo_evento string, classe_aneel string, ts_evento timestamp, "
                                 "duracao_interrupcao_min double, clientes_afetados int")


def test_overlapping_outages_are_one_episode(spark):
    found = continuity.outage_episodes(outages(
        spark, (utc(2026, 1, 1, 10), 60.0, 100), (utc(2026, 1, 1, 10, 30), 60.0, 40),
        (utc(2026, 1, 1, 11, 31), None, None),
        # Over midnight, one long outage holds two short ones that don't touch.
        (utc(2026, 1, 2, 23), 600.0, 5), (utc(2026, 1, 3, 1), 10.0, 7), (utc(2026, 1, 3, 5), -3.0, 6),
        # Touching counts as one.
        (utc(2026, 1, 3, 9), 1.0, 1)))
    assert [tuple(r)[1:] for r in found.orderBy("inicio").collect()] == [
        (utc(2026, 1, 1, 10), utc(2026, 1, 1, 11, 30), 90.0, 2, 100, 150.0),
        (utc(2026, 1, 1, 11, 31), utc(2026, 1, 1, 11, 31), 0.0, 1, None, None),
        (utc(2026, 1, 2, 23), utc(2026, 1, 3, 9, 1), 601.0, 4, 7, 7 * 601 / 60)]


def test_live_board_shows_the_latest_start_without_an_end(spark):
    def event(feeder, kind, hour, n=None):
        return {"alimentador_id": feeder, "tipo_evento": f"INTERRUPCAO_{kind}", "timestamp_evento": f"2026-01-01T{hour:02}:00:00Z", "clientes_afetados": n}
    decoded = decode_events(envelope(spark, [
        event("off", "INICIO", 9, 50), event("off", "FIM", 8), event("off", "INICIO", 9, 70), event("off", "INICIO", 7, 90),
        event("on", "INICIO", 9, 50), event("on", "FIM", 9), event("ended", "FIM", 3)]))
    board = live.feeder_status(live.feeder_status_state(decoded)).orderBy("alimentador_id").collect()
    nine = utc(2026, 1, 1, 9)
    assert [tuple(r) for r in board] == [("ended", False, None, utc(2026, 1, 1, 3), None), ("off", True, nine, utc(2026, 1, 1, 8), 70),
                                         ("on", False, nine, nine, None)]


def test_tables_are_read_by_name_without_a_rebuild(spark, sample_dir, tmp_path):
    lake = GridLake(spark, sample_dir, root=str(tmp_path / "named"))
    names = lake.name_tables()
    assert lake.name_tables() == names and len(lake.store._versions("gold", "feeder_asset_health")) == 1
    described = {(r.table_name, r.column_name): r for r in describe_tables(spark, names).collect()}
    health = spark.sql("SELECT count(*) AS n, count_if(mtbf_horas IS NULL) AS missing FROM feeder_asset_health").first()
    row = described["feeder_asset_health", "mtbf_horas"]
    assert (row.column_type, row.rows, row.nulls) == ("double", health.n, health.missing)


def test_forecast_tells_failing_feeders_from_others(spark):
    start, days = utc(2026, 1, 1), 84
    rows = [(f"F{i}", "FALHA_EQUIPAMENTO", start + dt.timedelta(days=d, minutes=i)) for i in range(8) for d in range(0, days + 1, 1 + 3 * i)]
    events = spark.createDataFrame(rows, "alimentador_id string, tipo_evento string, ts_evento timestamp")
    feeders = spark.createDataFrame([(f"F{i}",) for i in range(9)], "id string")
    found = forecast.forecast_failures(events, feeders)
    by_id = {r.alimentador_id: r for r in found.collect()}
    assert len(by_id) == 9 and by_id["F8"].falhas_reais == 0 and by_id["F0"].falhas_reais == 28
    assert by_id["F0"].falhas_estimadas > 20 > by_id["F7"].falhas_estimadas >= 0
    error = forecast.forecast_error(found).first()
    assert error.error < 0.1 * error.constant_error
    none = forecast.forecast_failures(events.limit(0), feeders).agg(F.sum("falhas_previstas"), F.count("*")).first()
    assert tuple(none) == (0.0, 9)
