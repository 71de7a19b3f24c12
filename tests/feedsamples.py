"""Where the sample tables lie, and feeds of made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import os

from gridlens.schemas import ENVELOPE_SCHEMA

DATA_DIR = os.environ["TEST_DATA_DIR"]


def utc(*args) -> dt.datetime:
    return dt.datetime(*args)


def envelope(spark, messages, topic="grid.events.v1", start=None):
    """Envelope rows for message dicts (or raw text, or None), one per broker offset.

    A dict is sent as compact JSON; a string is sent as it is.  Each item may
    also be a (message, partition, offset, broker_time) tuple.
    """
    start = start or utc(2026, 1, 5, 12, 0, 0)
    rows = []
    for i, m in enumerate(messages):
        part, off, ts = 0, i, start + dt.timedelta(seconds=i)
        if isinstance(m, tuple):
            m, part, off, ts = m
        if m is None:
            value = None
        elif isinstance(m, str):
            value = bytearray(m.encode("utf-8"))
        else:
            value = bytearray(json.dumps(m, ensure_ascii=False).encode("utf-8"))
        key = None
        if isinstance(m, dict):
            k = m.get("subestacao_id") if topic.startswith("grid") else m.get("alimentador_id")
            key = bytearray(k.encode("utf-8")) if k else None
        rows.append((key, value, topic, part, off, ts))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
