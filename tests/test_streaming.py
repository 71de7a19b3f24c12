"""Stream ingest, restart, retried batches, live totals and the alarm stream."""

from __future__ import annotations

import dataclasses
import json
import os

import pytest
from feedsamples import envelope, utc
from pyspark.sql import functions as F

from gridlens.plans.lake import EVENT_FEED, READING_FEED, GridLake
from gridlens.streaming import live
from gridlens.sources.feeds import decode_events
from gridlens import jobs
from gridlens.config import DEFAULT_RULES
from gridlens.schemas import ENVELOPE_SCHEMA, RAW_PARTITIONS
from gridlens.streaming.ingest import IDS_PER_SHARE, ingest_stream, landing_path

# Small batch caps, so that the smallest sample spans several micro-batches.
SMALL_BATCHES = dataclasses.replace(DEFAULT_RULES, max_events_per_batch=40, max_readings_per_batch=100)


def fresh_lake(spark, sample_dir, tmp_path, name):
    return GridLake(spark, sample_dir, root=str(tmp_path / name), rules=SMALL_BATCHES)


def offsets(df, part="_kafka_partition", off="_kafka_offset"):
    return sorted((r[0], r[1]) for r in df.select(part, off).collect())


def test_drain_lands_every_delivery_once(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "drain")
    run = lake.ingest(READING_FEED)
    feed = lake.feed_snapshot(READING_FEED)
    assert run.rows_written == feed.count()
    assert offsets(lake.raw(READING_FEED)) == offsets(feed, "partition", "offset")
    assert len(run.batches) > 1
    assert max(n for _, n in run.batches) <= 100


def test_restart_adds_nothing(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "restart")
    lake.ingest(EVENT_FEED)
    before = lake.raw(EVENT_FEED).count()
    again = lake.ingest(EVENT_FEED)
    assert again.batches == []
    assert lake.raw(EVENT_FEED).count() == before


def test_stop_and_resume_equals_one_run(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "resume")
    first = lake.ingest(EVENT_FEED, stop_after_batches=1)
    assert first.rows_written < lake.feed_snapshot(EVENT_FEED).count()
    lake.ingest(EVENT_FEED)
    assert offsets(lake.raw(EVENT_FEED)) == offsets(lake.feed_snapshot(EVENT_FEED), "partition", "offset")


def test_retried_batch_leaves_its_rows_once(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "retry")
    lake.ingest(EVENT_FEED)
    rows = lake.raw(EVENT_FEED).count()
    commits = os.path.join(lake.store.checkpoint("ingest_grid_events"), "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # Drop the last commit marker, as if the batch's write landed but its commit did not.
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    retry = lake.ingest(EVENT_FEED)
    assert [b for b, _ in retry.batches] == [int(last)]
    assert lake.raw(EVENT_FEED).count() == rows


def test_live_totals_do_not_recount_on_restart(spark, sample_dir):
    first = jobs.live_grid_totals(spark, sample_dir).collect()
    second = jobs.live_grid_totals(spark, sample_dir).collect()
    assert first == second
    assert first[0].events > 0


def test_encoded_messages_decode_back_exactly(spark, odd_dir, tmp_path):
    from gridlens.sources.feeds import (decode_readings, encode_events, encode_readings, publish,
                                        read_feed_snapshot)
    from gridlens.schemas import GRID_EVENT_FIELDS, METER_READING_FIELDS, names
    for feed, encode, decode, fields, topic in [
            ("grid_event_feed", encode_events, decode_events, GRID_EVENT_FIELDS, "grid.events.v1"),
            ("meter_reading_feed", encode_readings, decode_readings, METER_READING_FIELDS, "meter.readings.v1")]:
        decoded = decode(read_feed_snapshot(spark, f"{odd_dir}/{feed}.parquet")).select(*names(fields))
        target = str(tmp_path / feed)
        publish(encode(decoded), target, topic)
        published = spark.read.parquet(target)
        assert published.select("topic").distinct().collect()[0][0] == topic
        back = decode(published.withColumns({"partition": F.lit(0), "offset": F.lit(0).cast("long"),
                                             "timestamp": F.current_timestamp()}))
        cols = names(fields)
        assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
            sorted(map(tuple, decoded.collect()), key=repr)


def test_a_time_limit_is_an_error_and_the_next_run_goes_on(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "limit")
    with pytest.raises(TimeoutError):
        ingest_stream(lake.feed_stream(READING_FEED), READING_FEED.decode, lake.raw_path(READING_FEED),
                      lake.store.checkpoint("ingest_meter_readings"), RAW_PARTITIONS, READING_FEED.columns, timeout_s=1)
    lake.ingest(READING_FEED)
    assert offsets(lake.raw(READING_FEED)) == offsets(lake.feed_snapshot(READING_FEED), "partition", "offset")


def test_later_messages_and_replays_land(spark, tmp_path):
    """A feed that grows by new offsets and by a replay of an old one."""
    source = tmp_path / "growing"
    path = str(source / "grid_event_feed.parquet")
    old = envelope(spark, [{"evento_id": f"EVT-{i}", "subestacao_id": "" if i % 2 else "007"} for i in range(5)])
    old.write.parquet(path)
    lake = GridLake(spark, str(source), root=str(tmp_path / "growing-lake"), rules=SMALL_BATCHES)
    lake.ingest(EVENT_FEED)
    new = envelope(spark, [({"evento_id": f"EVT-{i}"}, 0, i, utc(2026, 1, 6)) for i in range(5, 8)])
    new.union(old.filter("offset = 2")).write.mode("append").parquet(path)
    assert lake.ingest(EVENT_FEED).rows_written == 4
    assert offsets(lake.raw(EVENT_FEED)) == offsets(lake.feed_snapshot(EVENT_FEED), "partition", "offset")
    assert lake.ingest(EVENT_FEED).rows_written == 0
    sent = {r["subestacao_id"] for r in lake.raw(EVENT_FEED).collect()}
    assert sent == {"", "007", None}


def test_tables_give_back_labels_and_types(spark, tmp_path):
    store = GridLake(spark, str(tmp_path), root=str(tmp_path / "typed")).store
    rows = [("007", "", 1), ("", None, 2), (None, "x", 3)]
    frame = spark.createDataFrame(rows, "code string, label string, n int")
    table = store.replace(frame, "gold", "typed", ["code", "label"])
    assert table.schema == frame.schema and sorted(map(tuple, table.collect()), key=lambda r: r[2]) == rows


def test_gold_tables_are_rebuilt_only_for_new_messages(spark, sample_dir, tmp_path):
    source = tmp_path / "reported"
    spark.read.parquet(f"{sample_dir}/substations.parquet").write.parquet(str(source / "substations.parquet"))

    def failures(first, last):
        return envelope(spark, [({"evento_id": f"EVT-{i}", "alimentador_id": "SE01-AL01", "tipo_evento": "FALHA_EQUIPAMENTO",
                                  "timestamp_evento": "2026-01-05T12:00:00Z"}, 0, i, utc(2026, 1, 6)) for i in range(first, last)])

    feed = str(source / "grid_event_feed.parquet")
    failures(0, 3).write.parquet(feed)
    lake = GridLake(spark, str(source), root=str(tmp_path / "reported-lake"))
    total = lambda: lake.up_to_date("feeder_asset_health").agg(F.sum("total_falhas")).first()[0]
    versions = lambda: lake.store._versions("gold", "feeder_asset_health")
    assert (total(), total(), versions()) == (3, 3, [1])
    failures(3, 5).write.mode("append").parquet(feed)
    assert (total(), total(), versions()) == (5, 5, [1, 2])


def test_a_changed_substation_shows_at_once(spark, sample_dir, tmp_path):
    """The year of installation is corrected; no message arrives."""
    source = tmp_path / "corrected"
    substations = spark.read.parquet(f"{sample_dir}/substations.parquet").cache()
    substations.write.parquet(str(source / "substations.parquet"))
    envelope(spark, [{"evento_id": "EVT-1", "alimentador_id": "SE01-AL01", "subestacao_id": "SE01", "tipo_evento": "FALHA_EQUIPAMENTO",
                      "timestamp_evento": "2026-01-05T12:00:00Z"}]).write.parquet(str(source / "grid_event_feed.parquet"))
    lake = GridLake(spark, str(source), root=str(tmp_path / "corrected-lake"))
    age = lambda: lake.up_to_date("feeder_asset_health").first()["se_idade_anos"]
    before = age()
    changed = substations.withColumn("se_ano_instalacao", F.col("se_ano_instalacao") - F.when(F.col("se_id") == "SE01", 7).otherwise(0))
    changed.write.mode("overwrite").parquet(str(source / "substations.parquet"))
    assert age() == before + 7
    assert lake.store._versions("gold", "feeder_asset_health") == [1, 2]


def test_a_panel_is_replaced_as_a_whole(spark, sample_dir, tmp_path):
    """A reader that opened the panel before an update still reads it to its end."""
    lake = fresh_lake(spark, sample_dir, tmp_path, "panel")
    opened, counts = [], []

    def finish(state):
        if lake.store.exists("gold", "panel"):
            opened.append(lake.store.read("gold", "panel"))
            counts.extend(table.count() for table in opened[-2:])
        return state

    stream = decode_events(lake.feed_stream(EVENT_FEED))
    panel = live.run_live_totals(stream, live.grid_totals_state, finish, lake.store, "panel")
    assert len(opened) > 2 and set(counts) == {1} and panel.count() == 1
    assert len(lake.store._versions("gold", "panel")) == live.KEPT_VERSIONS


def test_feeds_come_from_kafka_where_the_session_names_brokers(spark, sample_dir, tmp_path, monkeypatch):
    """No broker runs here: the reader's calls are noted, and an empty feed stands for the topic."""
    from pyspark.sql.streaming.readwriter import DataStreamReader
    asked = {}
    monkeypatch.setattr(DataStreamReader, "format", lambda self, source: asked.update(format=source) or self)
    monkeypatch.setattr(DataStreamReader, "options", lambda self, **options: asked.update(options) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: spark.createDataFrame([], ENVELOPE_SCHEMA))
    settings = {"subscribe": "grid.events.v1", "kafka.bootstrap.servers": "broker:9092"}
    lake = fresh_lake(spark, sample_dir, tmp_path, "kafka")
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.gridlens.grid_event_feed.{name}", value)
        lake.feed_stream(EVENT_FEED)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.gridlens.grid_event_feed.{name}")
    assert asked == {"format": "kafka", "startingOffsets": "earliest", "failOnDataLoss": "false",
                     "maxOffsetsPerTrigger": "40", **settings}
    assert not lake.store.fs.exists(lake.store.root)


def test_upsert_job_lands_and_merges_what_is_new(spark, sample_dir, tmp_path):
    lake = fresh_lake(spark, sample_dir, tmp_path, "upsert")
    lake.ingest(EVENT_FEED, stop_after_batches=1)
    first = lake.build_curated_events().count()
    rows = lambda table: sorted((tuple(r) for r in table.drop("silver_processado_em").collect()), key=repr)
    merged = rows(jobs.merge_new_events_into_curated(spark, sample_dir, lake))
    assert len(merged) > first
    assert rows(jobs.merge_new_events_into_curated(spark, sample_dir, lake)) == merged
    assert lake.store._versions("curated", "grid_events") == [1, 2]
    assert rows(lake.build_curated_events()) == merged


def test_a_backlog_is_landed_by_several_streams(spark, sample_dir, tmp_path):
    rules = dataclasses.replace(DEFAULT_RULES, max_events_per_batch=5)
    lake = GridLake(spark, sample_dir, root=str(tmp_path / "shared"), rules=rules)
    lake.ingest(EVENT_FEED, stop_after_batches=1)
    lake.build_curated_events()
    run = lake.ingest(EVENT_FEED)
    assert len({b // IDS_PER_SHARE for b, _ in run.batches}) > 2 and max(n for _, n in run.batches) <= 5
    assert offsets(lake.raw(EVENT_FEED)) == offsets(lake.feed_snapshot(EVENT_FEED), "partition", "offset")
    assert lake.ingest(EVENT_FEED).batches == []
    rows = lambda table: sorted((tuple(r) for r in table.drop("silver_processado_em").collect()), key=repr)
    assert rows(lake.merge_curated_events()) == rows(lake.build_curated_events())


def test_files_of_a_raw_table_do_not_grow_with_its_batches(spark, sample_dir, tmp_path):
    files = {}
    for cap in (60, 1000):
        rules = dataclasses.replace(DEFAULT_RULES, max_readings_per_batch=cap)
        lake = GridLake(spark, sample_dir, root=str(tmp_path / f"cap-{cap}"), rules=rules)
        batches = len(lake.ingest(READING_FEED).batches)
        files[batches] = sum(name.endswith(".parquet") for _, _, found in os.walk(lake.raw_path(READING_FEED)) for name in found)
        assert lake.raw(READING_FEED).select("_batch_id").distinct().count() == batches
        assert lake.store.fs.list_dirs(landing_path(lake.raw_path(READING_FEED))) == []
    # Two tasks write the few rows, and may share one folder.
    assert max(files) > 5 * min(files) and abs(files[max(files)] - files[min(files)]) <= 1


def test_a_table_with_a_folder_for_each_batch_is_carried_on(spark, tmp_path):
    path = str(tmp_path / "older" / "grid_event_feed.parquet")
    events = lambda first, last: envelope(spark, [({"evento_id": f"EVT-{i}", "subestacao_id": ""}, 0, i, utc(2026, 1, 6)) for i in range(first, last)])
    events(0, 4).write.parquet(path)
    lake = GridLake(spark, str(tmp_path / "older"), root=str(tmp_path / "older-lake"))
    lake.ingest(EVENT_FEED)
    table = lake.raw_path(EVENT_FEED)
    os.rename(f"{table}/_loads/_load=1", f"{table}/_batch_id=0")
    os.rename(f"{table}/_loads/_load=1.json", f"{table}/_unused.json")
    assert lake.landed_batches(EVENT_FEED) == [0] and lake.ingest(EVENT_FEED).batches == []
    events(4, 6).write.mode("append").parquet(path)
    assert lake.ingest(EVENT_FEED).rows_written == 2
    assert sorted(map(tuple, lake.raw(EVENT_FEED).select("_kafka_offset", "_batch_id", "subestacao_id").collect())) == \
        [(i, i // 4, "") for i in range(6)]
