"""Streams with state: alarms published once, outages followed until they end or are escalated.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from feedsamples import envelope, utc
from pyspark.sql import functions as F
from gridlens.schemas import ENVELOPE_SCHEMA
from gridlens.sources.feeds import stage_feed_files
from gridlens.streaming import  once
from gridlens.streaming.drain import FILE_MANAGER, PLAIN_FILE_MANAGER, quick_checkpoints, session_settings

START = utc(2026, 1, 5, 12)


def hours(n):
    return START + dt.timedelta(hours=n)


def event(name, kind, at, feeder="SE01-AL01", **more):
    return {"evento_id": name, "tipo_evento": kind, "alimentador_id": feeder, "timestamp_evento": hours(at).isoformat() + "+00:00", **more}


def run_in_parts(spark, tmp_path, sent, drain, parts):
    """Land ``sent`` (message, hour of delivery) in several goes, and drain the stream after each from the same checkpoint."""
    rows = [(m, i % 3, i, hours(at)) for i, (m, at) in enumerate(sent)]
    size = -(-len(rows) // parts)
    folder = str(tmp_path / f"feed{parts}")
    for at in range(0, len(rows), size):
        envelope(spark, rows[at:at + size]).coalesce(1).write.mode("append").parquet(folder)
        drain(spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder))


def test_staged_files_are_read_in_broker_order(spark, tmp_path):
    rows = [({"n": i}, i % 2, i, hours(i % 7)) for i in range(60)]
    folder = str(tmp_path / "feed")
    stage_feed_files(envelope(spark, rows).repartition(5), folder, 4)
    stage_feed_files(envelope(spark, [*rows, ({"n": 60}, 0, 60, hours(9))]), folder, 4)
    seen = []
    query = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder).writeStream
             .foreachBatch(lambda batch, _: seen.append([r["timestamp"] for r in batch.select("timestamp").collect()]))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    times = [t for batch in seen for t in sorted(batch)]
    assert len(times) == 61 and times == sorted(times)


def test_held_keys_share_rows_of_state(spark, tmp_path):
    feed, keys = str(tmp_path / "feed"), 1_000
    held = F.col("timestamp") + F.expr("interval 7 days")
    # Every key comes twice within its hold.
    rows = spark.range(2 * keys).select((F.col("id") % keys).cast("string").alias("id"), F.lit(START).alias("timestamp"), F.col("id").cast("int").alias("place"))
    rows.coalesce(1).write.parquet(feed)
    stream = spark.readStream.schema("id string, timestamp timestamp, place int").parquet(feed).withWatermark("timestamp", "1 day")
    with once.keyed_state(spark):
        query = (once.first_deliveries(stream, F.col("id"), "timestamp", ["place"], held).writeStream.format("parquet")
                 .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert sorted(r["place"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(keys))
    stored = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert 0 < stored <= once.GROUPS


def test_quick_checkpoints_leave_the_session_as_it_was(spark, tmp_path):
    assert spark.conf.get(FILE_MANAGER, None) is None
    with quick_checkpoints(spark, str(tmp_path / "checkpoint")):
        assert spark.conf.get(FILE_MANAGER) == PLAIN_FILE_MANAGER
    assert spark.conf.get(FILE_MANAGER, None) is None
    with session_settings(spark, {FILE_MANAGER: "chosen.by.Session"}), quick_checkpoints(spark, str(tmp_path / "checkpoint")):
        assert spark.conf.get(FILE_MANAGER) == "chosen.by.Session"
