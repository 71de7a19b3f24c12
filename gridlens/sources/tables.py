"""Layered table storage: raw, curated and gold tables under one root folder.

Tables are Parquet folders laid out by their partition columns.  A replaced
table is written as a new committed version next to the old ones, so readers
never see a half-written table and a job may read the table it replaces.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "curated", "gold")
_VERSION = re.compile(r"^v(\d{6})$")


class FileSystem:
    """Existence checks and listings through Hadoop's file system, for any storage URI."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def scheme(self, path: str) -> str:
        """The kind of storage that a path is on, such as file or hdfs."""
        return self._fs(path)[0].getUri().getScheme()

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def file_times(self, path: str) -> dict[str, int]:
        """Names of the files in a folder with their times of change, in milliseconds."""
        fs, p = self._fs(path)
        return {st.getPath().getName(): st.getModificationTime() for st in fs.listStatus(p) if st.isFile()} if fs.exists(p) else {}

    def set_time(self, path: str, millis: int) -> None:
        fs, p = self._fs(path)
        fs.setTimes(p, millis, -1)

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        source = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def remove(self, path: str) -> None:
        """Delete a file or folder that the caller made itself."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def workspace_root(spark: SparkSession, sub: str = "gridlens") -> str:
    """Shared folder for tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, which is then also set
    as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="gridlens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    root = str(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, sub)


class Staged:
    """An intermediate result as a table in the shared folder, which cuts its lineage and survives lost executors.

    Unlike a checkpoint it also forgets how large Spark thought the result might become, which in a loop of
    joins soon rules out every small join.
    """

    def __init__(self, df: DataFrame, name: str):
        spark = df.sparkSession
        self._files, self._path = FileSystem(spark), os.path.join(workspace_root(spark), "_staged", f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(self._path)
        self.table = spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Remove the table, once nothing reads it any more."""
        self._files.remove(self._path)


#: Stands for an empty text in a partition folder's name, which Spark would read back as null.
EMPTY_LABEL = "__EMPTY__"


def _string_labels(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    return [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]


def mark_empty_labels(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Make empty partition labels last through a write; ``restore_empty_labels`` undoes it."""
    return df.withColumns({c: F.when(F.col(c) == "", EMPTY_LABEL).otherwise(F.col(c)) for c in _string_labels(df, partition_by)})


def restore_empty_labels(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) == EMPTY_LABEL, "").otherwise(F.col(c)) for c in _string_labels(df, partition_by)})


class TableStore:
    """Tables of the raw, curated and gold layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fs = FileSystem(spark)

    def ensure_layers(self) -> list[str]:
        """Create the three layer folders if missing and list them."""
        for layer in LAYERS:
            self.fs.mkdirs(os.path.join(self.root, layer))
        return sorted(d for d in self.fs.list_dirs(self.root) if d in LAYERS)

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)

    # ------------------------------------------------------ versioned tables

    def _versions(self, layer: str, name: str) -> list[int]:
        base = self.path(layer, name)
        out = []
        for d in self.fs.list_dirs(base):
            m = _VERSION.match(d)
            if m and self.fs.exists(os.path.join(base, d, "_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._versions(layer, name))

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] = (), notes: Optional[dict] = None) -> DataFrame:
        """Write ``df`` as the new version of a table, schema included, and read it back.

        ``notes`` are kept with the version, to say for instance what it was built from.

        Rows are rebalanced by the partition columns, so each task writes few
        folders while adaptive execution still splits a heavy folder over
        several tasks.  Unlike a split into ranges this needs no sample, for
        which Spark would compute every row once more.
        """
        base = self.path(layer, name)
        taken = [int(m.group(1)) for d in self.fs.list_dirs(base) if (m := _VERSION.match(d))]
        target = os.path.join(base, f"v{(max(taken) + 1 if taken else 1):06d}")
        # The declared schema is written first, so every committed version has one.
        declared = json.dumps({"schema": df.schema.jsonValue(), "partition_by": list(partition_by), "notes": notes or {}})
        self.fs.write_text(os.path.join(base, "_schemas", f"{os.path.basename(target)}.json"), declared)
        writer = mark_empty_labels(df, partition_by)
        if partition_by:
            writer = writer.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = writer.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.read(layer, name)

    def _declared(self, layer: str, name: str) -> tuple[str, dict]:
        versions = self._versions(layer, name)
        if not versions:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version")
        base, version = self.path(layer, name), f"v{versions[-1]:06d}"
        return os.path.join(base, version), json.loads(self.fs.read_text(os.path.join(base, "_schemas", f"{version}.json")))

    def notes(self, layer: str, name: str) -> Optional[dict]:
        """What was noted with the latest version of a table; None where there is no table."""
        return self._declared(layer, name)[1]["notes"] if self.exists(layer, name) else None

    def version(self, layer: str, name: str) -> Optional[int]:
        return max(self._versions(layer, name), default=None)

    def drop_version(self, layer: str, name: str, version: int) -> None:
        """Remove a superseded version that the caller wrote itself."""
        self.fs.remove(os.path.join(self.path(layer, name), f"v{version:06d}"))

    def read(self, layer: str, name: str) -> DataFrame:
        """Latest committed version of a table with the columns, order and types it was written with."""
        path, declared = self._declared(layer, name)
        schema = T.StructType.fromJson(declared["schema"])
        table = self.spark.read.schema(schema).parquet(path)
        return restore_empty_labels(table, declared["partition_by"]).select(*schema.names)
