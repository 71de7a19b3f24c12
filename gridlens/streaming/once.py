"""Let the first delivery of each key through, and hold back its repeats for a while.

State is one time per key, kept until the broker's clock passes its day, so it doesn't grow with the feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from gridlens.streaming.drain import session_settings, state_per_core

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Keys share their state's rows in this many groups. A stream's checkpoint relies on the number.
GROUPS = 64
#: Microseconds.
DAY = 86_400_000_000


def keyed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams with state and timers of their own need the RocksDB state store; those started inside get it."""
    return session_settings(spark, {STATE_STORE: ROCKSDB, **state_per_core(spark)})


class FirstDelivery(StatefulProcessor):
    """Of a key's rows in delivery order, those that come when the hold of the last one let through has run out.

    One call handles all keys of a group, as each access to the state costs far more than a row. The keys held are
    stored by the day on which their hold ends: a batch rewrites one or two days, and past days are dropped whole.
    """

    def __init__(self, columns: list[str], order: list[str]):
        self.columns, self.order = columns, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getMapState("held_by_day", "day long", "keys array<string>, until array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Spark renames columns that start with an underscore on their way here.
        new = pd.concat(list(rows)).set_axis([*self.columns, "_group", "_key", "_at", "_until"], axis=1).sort_values(["_at", *self.order])
        days = {day: (list(keys), list(until)) for (day,), (keys, until) in self.held.iterator()}
        held = {}
        for day in sorted(days):
            held.update(zip(*days[day]))
        through, changed = [], set()
        for i, (name, at, hold) in enumerate(zip(new["_key"], new["_at"], new["_until"])):
            if name not in held or at >= held[name]:
                through.append(i)
                held[name] = int(hold)
                day = held[name] // DAY
                keys, until = days.setdefault(day, ([], []))
                keys.append(name)
                until.append(held[name])
                changed.add(day)
        past = timerValues.getCurrentWatermarkInMs() * 1000 // DAY
        for day, entries in days.items():
            if day < past:
                self.held.removeKey((day,))
            elif day in changed:
                self.held.updateValue((day,), entries)
        if through:
            yield new[self.columns].iloc[through]

    def close(self) -> None:
        pass


def first_deliveries(stream: DataFrame, key: Column, at: str, order: list[str], until: Column) -> DataFrame:
    """Rows of ``stream`` without those that repeat a ``key`` before the time ``until`` of the one let through last.

    ``key`` is a text, never null. ``at`` is the column of the broker's time, on which the stream needs a watermark; ties go by the columns
    ``order``. The result doesn't depend on how the stream is split into batches, as long as no delivery
    is later than the watermark allows. Times that are passed on go through pandas; numbers are safer
    where the session's time zone has summer time.
    """
    keyed = stream.withColumns({"_group": F.pmod(F.xxhash64(key), F.lit(GROUPS)), "_key": key, "_at": F.unix_micros(at), "_until": F.unix_micros(until)})
    return keyed.groupBy("_group").transformWithStateInPandas(
        FirstDelivery(stream.columns, order), stream.schema, "Append", "EventTime", eventTimeColumnName=at)
