"""Raw ingest: land a feed stream in a partitioned append table, every delivery kept.

Each micro-batch is decoded, stamped with its processing time, and landed as one small folder,
``_landing/_batch_id=N``.  Once a backlog is drained, its batches are added to the table together, as
one load with broker-day and substation folders: a small batch holds rows of many such folders, so
that writing them batch by batch would cost far more than all other work.

A retried batch id (the stream replays the offsets of a batch whose commit did not land) replaces exactly its
own folder, or is left alone where the table holds it, so its rows are in the table once; a restart
resumes after the last committed batch from the checkpoint.

A backlog of files can be dealt out to several streams, as small batches leave most of a cluster idle.
Each stream has a checkpoint and a range of batch ids of its own.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Callable, Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.timeparts import utc_day, utc_month, utc_year
from gridlens.sources.tables import FileSystem, mark_empty_labels, restore_empty_labels
from gridlens.streaming.drain import wait_until_drained


#: Least rows of a load for each of its writing tasks.
ROWS_PER_TASK = 200
#: Loads of at least this many rows are divided by their size in bytes.
LARGE_LOAD = 1_000_000
#: Batch ids of the stream with share n begin at n times this.
IDS_PER_SHARE = 1 << 40


def landing_path(table_path: str) -> str:
    return f"{table_path}/_landing"


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/_batch_id={batch_id}"


def landed_batches(files: FileSystem, folder: str) -> list[int]:
    """Ids of the micro-batches that a folder holds in full."""
    found = [int(d.partition("=")[2]) for d in files.list_dirs(folder) if d.startswith("_batch_id=")]
    return sorted(b for b in found if files.exists(f"{batch_path(folder, b)}/_SUCCESS"))


def last_of_each_share(batch_ids: Iterable[int]) -> list[int]:
    """The last batch id of each stream that landed any."""
    return sorted({b // IDS_PER_SHARE: b for b in sorted(batch_ids)}.values())


def up_to(last_ids: Sequence[int]) -> Column:
    """Whether a row's batch was landed by the time that ``last_ids`` were the last of their streams."""
    return reduce(or_, (F.col("_batch_id").between(b // IDS_PER_SHARE * IDS_PER_SHARE, b) for b in last_ids), F.lit(False))


# ------------------------------------------------------------------- loads

def _load_path(table_path: str, number: int) -> str:
    return f"{table_path}/_loads/_load={number}"


def _begun_loads(files: FileSystem, table_path: str) -> list[int]:
    return sorted(int(d.partition("=")[2]) for d in files.list_dirs(f"{table_path}/_loads"))


def _loads(files: FileSystem, table_path: str) -> list[int]:
    """Numbers of the loads that a raw table holds in full."""
    return [n for n in _begun_loads(files, table_path) if files.exists(f"{_load_path(table_path, n)}/_SUCCESS")]


def loaded_upto(files: FileSystem, table_path: str) -> list[int]:
    """The last batch id of each stream that a raw table holds."""
    if loads := _loads(files, table_path):
        return json.loads(files.read_text(f"{_load_path(table_path, loads[-1])}.json"))
    return last_of_each_share(landed_batches(files, table_path))


def _holds(upto: Sequence[int], batch_id: int) -> bool:
    return any(b // IDS_PER_SHARE == batch_id // IDS_PER_SHARE and batch_id <= b for b in upto)


def _read_batches(spark: SparkSession, folder: str, batch_ids: Sequence[int], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", folder).parquet(*[batch_path(folder, b) for b in batch_ids])


def add_landed(spark: SparkSession, table_path: str, schema: T.StructType, partition_by: Sequence[str],
               own: Iterable[int] = ()) -> None:
    """Add every landed batch that the raw table lacks, all at once or not at all.

    Afterwards the landed folders of the batches in ``own``, which the caller landed itself, are removed.
    """
    files, landing = FileSystem(spark), landing_path(table_path)
    upto = loaded_upto(files, table_path)
    waiting = [b for b in landed_batches(files, landing) if not _holds(upto, b)]
    if waiting:
        rows = _read_batches(spark, landing, waiting, schema)
        n, cores = rows.count(), spark.sparkContext.defaultParallelism
        # A number of its own keeps adaptive execution from giving a small load, with its many folders, to one task.
        tasks = max(1, min(2 * cores, n // ROWS_PER_TASK))
        path = _load_path(table_path, max(_begun_loads(files, table_path), default=0) + 1)
        files.write_text(f"{path}.json", json.dumps(last_of_each_share([*upto, *waiting])))
        if n < LARGE_LOAD:
            rows = rows.repartitionByRange(tasks, *partition_by, "_kafka_offset")
        else:
            # Ranges need a sample, for which Spark reads all rows once more.
            rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
        rows.write.partitionBy(*partition_by).parquet(path)
    for batch_id in own:
        files.remove(batch_path(landing, batch_id))


def read_raw(spark: SparkSession, table_path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """All rows of a raw table, with the declared types."""
    files = FileSystem(spark)
    parts = []
    if loads := _loads(files, table_path):
        parts.append(spark.read.schema(schema).option("basePath", f"{table_path}/_loads").parquet(*[_load_path(table_path, n) for n in loads]))
    # Older tables hold their first batches in a folder each.
    if batches := landed_batches(files, table_path):
        parts.append(_read_batches(spark, table_path, batches, schema))
    if not parts:
        return spark.createDataFrame([], schema)
    return restore_empty_labels(reduce(DataFrame.unionByName, [p.select(*schema.names) for p in parts]), partition_by)


# ----------------------------------------------------------------- streams

def processing_time() -> Column:
    """The time at which a batch is processed, for its rows.

    As a plain constant the time would make Spark compile the plan anew for every batch; taken from an array, at a
    place that only the rows tell, it is data.
    """
    return F.element_at(F.array(F.current_timestamp()), F.when(F.col("_kafka_timestamp").isNull(), 1).otherwise(-1))


@dataclass
class IngestRun:
    """What one drain of a feed did."""
    batches: list = field(default_factory=list)   # (batch_id, rows) of non-empty batches
    stopped_early: bool = False

    @property
    def rows_written(self) -> int:
        return sum(n for _, n in self.batches)


def ingest_stream(stream: DataFrame, decode: Callable[[DataFrame], DataFrame], table_path: str,
                  checkpoint: str, partition_by: Sequence[str], columns: Sequence[str],
                  stop_after_batches: Optional[int] = None, timeout_s: Optional[float] = None,
                  share: int = 0) -> IngestRun:
    """Drain ``stream`` into the landing folder of the raw table at ``table_path`` and stop; ``add_landed`` follows.

    ``decode`` turns envelope rows into message columns plus lineage.  With
    ``stop_after_batches`` the stream is stopped once that many non-empty
    batches have been written, to be resumed later from ``checkpoint``.  Reaching ``timeout_s``, if given, is an error.
    Streams that fill one table at the same time need different ``share`` numbers.
    """
    run = IngestRun()
    first_id = share * IDS_PER_SHARE
    files, landing = FileSystem(stream.sparkSession), landing_path(table_path)
    upto = loaded_upto(files, table_path)
    ts = F.col("_kafka_timestamp")
    dated = decode(stream).withColumns({"_ano": utc_year(ts), "_mes": utc_month(ts), "_dia": utc_day(ts)})
    decoded = mark_empty_labels(dated, partition_by)
    stored = [processing_time().alias(c) if c == "_ingest_timestamp" else F.col(c) for c in columns if c != "_batch_id"]

    def write_batch(batch: DataFrame, number: int) -> None:
        batch_id = first_id + number
        if _holds(upto, batch_id):
            n = batch.count()
        else:
            path, seen = batch_path(landing, batch_id), Observation()
            batch.select(*stored).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
            n = seen.get["rows"]
            if not n:
                files.remove(path)
        if n:
            run.batches.append((batch_id, n))

    query = (decoded.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        wait_until_drained(query, "ingest stream", timeout_s)
    else:
        # Progress is reported once a batch's commit is logged, so stopping after
        # the wanted number of reported non-empty batches leaves them committed.
        deadline = None if timeout_s is None else time.monotonic() + timeout_s
        while query.isActive:
            if deadline is not None and time.monotonic() > deadline:
                query.stop()
                raise TimeoutError(f"ingest stream committed too few batches in {timeout_s} s")
            committed = {p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0}
            if len(committed) >= stop_after_batches:
                break
            time.sleep(0.05)
        if query.isActive:
            run.stopped_early = True
            query.stop()
        kept = {p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0}
        run.batches = [b for b in run.batches if b[0] - first_id in kept]
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"ingest stream failed: {err}")
    return run
