"""Where intermediate tables go: a folder that the driver and all executors share.

Jobs that need a result more than once write it as a table instead of caching it,
so that a lost executor costs no recomputation of what came before.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The path of ``name`` below ``spark.checkpoint.dir``, the same in every run.

    Where that setting is absent, as in a local session, a new temporary folder takes its place.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="corpus-")
    return f"{base.rstrip('/')}/{name}"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` in the shared folder."""
    return lasting_folder(spark, f"{name}-{uuid.uuid4().hex}")


@contextmanager
def tables_written() -> Iterator[list[str]]:
    """Lists the paths of the tables that ``stored`` writes inside, in order, so that they can be removed after use."""
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield paths
    finally:
        _written.reset(token)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, which cuts its lineage."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    if (paths := _written.get()) is not None:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
