"""Upserts equal a full rebuild, and merging the same rows twice changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens.plans import events, readings
from gridlens.plans.merge import merge_events, merge_readings
from gridlens.sources.feeds import decode_events, decode_readings, read_feed_snapshot, read_table

FIXED_OUT = ["_ingest_timestamp", "_batch_id", "silver_processado_em"]


def rows(df):
    cols = [c for c in df.columns if c not in FIXED_OUT]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def split(decoded, share=0.6):
    """Earlier deliveries landed first, the rest later (by broker time)."""
    cut = decoded.approxQuantile("_off_rank", [share], 0.0)[0]
    return decoded.filter(F.col("_off_rank") <= cut).drop("_off_rank"), \
        decoded.filter(F.col("_off_rank") > cut).drop("_off_rank")


def ranked(decoded):
    return decoded.withColumn("_off_rank", F.unix_micros("_kafka_timestamp").cast("double"))


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_event_upsert_equals_rebuild(spark, odd_dir, share):
    decoded = decode_events(read_feed_snapshot(spark, f"{odd_dir}/grid_event_feed.parquet")).checkpoint()
    subs = read_table(spark, odd_dir, "substations")
    old, new = split(ranked(decoded), share)
    curated = events.curate_events(old, subs).checkpoint()
    merged = merge_events(curated, new, subs).checkpoint()
    assert rows(merged) == rows(events.curate_events(decoded, subs))
    assert rows(merge_events(merged, new, subs)) == rows(merged)


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_reading_upsert_equals_rebuild(spark, odd_dir, share):
    decoded = decode_readings(read_feed_snapshot(spark, f"{odd_dir}/meter_reading_feed.parquet")).checkpoint()
    old, new = split(ranked(decoded), share)
    curated = readings.curate_readings(old).checkpoint()
    merged = merge_readings(curated, new).checkpoint()
    assert rows(merged) == rows(readings.curate_readings(decoded))
    assert rows(merge_readings(merged, new)) == rows(merged)
