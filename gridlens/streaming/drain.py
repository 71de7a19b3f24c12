"""Wait for a stream that reads what is there and then ends."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Optional

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlens.sources.tables import FileSystem

FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Streams started inside run with ``settings``; the session gets its own back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def quick_checkpoints(spark: SparkSession, checkpoint: str) -> AbstractContextManager[None]:
    """Streams that start and end inside note their progress faster where ``checkpoint`` is a folder of a plain file system.

    There Spark's usual way runs several shell commands for each small file, and a micro-batch writes many of them.
    A manager that the session names itself stays.
    """
    plain = spark.conf.get(FILE_MANAGER, None) is None and FileSystem(spark).scheme(checkpoint) == "file"
    return session_settings(spark, {FILE_MANAGER: PLAIN_FILE_MANAGER} if plain else {})


def state_per_core(spark: SparkSession) -> dict[str, str]:
    """Settings that split a stream's state into one part per core at most.

    Every part costs each micro-batch a task and a commit, even if no row is for it.
    """
    name = "spark.sql.shuffle.partitions"
    return {name: str(min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism))}


def wait_until_drained(query: StreamingQuery, name: str, timeout_s: Optional[float] = None) -> None:
    """Block until ``query`` has processed its backlog, however long that takes.

    A caller's limit is an error when it is reached: what was committed stays, and
    the next run goes on from there, but nobody takes a part for the whole.
    """
    ended = query.awaitTermination() if timeout_s is None else query.awaitTermination(timeout_s)
    if ended is False:
        query.stop()
        raise TimeoutError(f"{name} still had a backlog after {timeout_s} s; run it again to go on")
    if query.exception() is not None:
        raise RuntimeError(f"{name} failed: {query.exception()}")
