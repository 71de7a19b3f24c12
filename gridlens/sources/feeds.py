"""Broker feeds: bounded reads, streaming reads and message decoding.

A feed is a topic of JSON messages in the broker envelope (key, value, topic,
partition, offset, timestamp).  In production it is read from Kafka; offline it
is a Parquet table with the same envelope, or a directory of such files for a
stream.
"""

from __future__ import annotations

import math
import os
from typing import Mapping, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.tables import FileSystem
from gridlens.schemas import (ENVELOPE_SCHEMA, GRID_EVENT_SCHEMA, METER_READING_SCHEMA,
                              names, GRID_EVENT_FIELDS, METER_READING_FIELDS)

GRID_EVENT_FEED = "grid_event_feed"
METER_READING_FEED = "meter_reading_feed"

#: Options that hold Spark's JSON parser to the standard: no bare NaN, no single quotes.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full scan of one table of the source folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def read_feed_snapshot(spark: SparkSession, path: str, fmt: str = "parquet",
                       options: Optional[Mapping[str, str]] = None) -> DataFrame:
    """Bounded read of a feed, earliest to latest, in the envelope schema.

    With ``fmt="kafka"`` the options name the brokers and the topic; the read
    is bounded by ``startingOffsets=earliest`` and ``endingOffsets=latest``.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest",
                "failOnDataLoss": "false", **(options or {})}
        df = spark.read.format("kafka").options(**opts).load()
        return df.select(*names_of_envelope())
    return spark.read.schema(ENVELOPE_SCHEMA).format(fmt).options(**(options or {})).load(path)


def read_feed_stream(spark: SparkSession, path: str, max_messages: int, fmt: str = "parquet",
                     options: Optional[Mapping[str, str]] = None) -> DataFrame:
    """Streaming read of a feed from its earliest message.

    Kafka caps a micro-batch at ``max_messages`` offsets and tolerates offsets
    lost to retention.  A file feed is a directory of envelope files, each
    holding at most ``max_messages`` messages (see ``stage_feed_files``), read
    one file per micro-batch.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "false",
                "maxOffsetsPerTrigger": str(max_messages), **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load().select(*names_of_envelope())
    return (spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
            .option("maxFilesPerTrigger", 1).options(**(options or {})).load(path))


def broker_options(spark: SparkSession, feed: str) -> dict[str, str]:
    """Kafka options that the session sets for a feed, as ``spark.gridlens.<feed>.<option>``.

    A feed without any is read from the source folder.
    """
    prefix = f"spark.gridlens.{feed}."
    return {name[len(prefix):]: value for name, value in spark.conf.getAll.items() if name.startswith(prefix)}


def feed_snapshot(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Bounded read of a feed, from Kafka where the session names its brokers, else from ``<feed>.parquet``."""
    options = broker_options(spark, feed)
    return read_feed_snapshot(spark, os.path.join(source_dir, f"{feed}.parquet"), "kafka" if options else "parquet", options)


def names_of_envelope() -> list[str]:
    return [f.name for f in ENVELOPE_SCHEMA.fields]


#: Full files' worth of messages in a range of a staged feed; the half leaves room for uneven ranges.
FILES_PER_RANGE = 3.5
#: Ranges are numbered by the five digits in their files' names.
MOST_RANGES = 100_000


def stage_feed_files(snapshot: DataFrame, target_dir: str, max_messages: int) -> str:
    """Export a bounded feed snapshot as a file feed of at most ``max_messages`` per file.

    Messages keep broker order (time, partition, offset) across files, so a
    stream over the directory sees them as the broker delivered them.  Where the
    directory already holds an export, only deliveries that it lacks are added.
    Every few files are a range of their own (see ``feed_shares``).
    """
    spark = snapshot.sparkSession
    new, files = snapshot, FileSystem(spark)
    before = files.file_times(target_dir)
    if "_SUCCESS" in before:
        new = _not_yet_staged(snapshot, spark.read.schema(ENVELOPE_SCHEMA).parquet(target_dir))
        if new.isEmpty():
            return target_dir
    ranges = min(MOST_RANGES, max(1, math.ceil(new.count() / (FILES_PER_RANGE * max_messages))))
    (new.repartitionByRange(ranges, "timestamp", "partition", "offset")
     .sortWithinPartitions("timestamp", "partition", "offset")
     .write.mode("append").option("maxRecordsPerFile", max_messages).parquet(target_dir))
    # Tasks finish in any order, and a stream reads files by their time of change.
    added = {n: t for n, t in files.file_times(target_dir).items() if n.startswith("part-") and n not in before}
    first = max([*added.values(), *(t + 1 for n, t in before.items() if n.startswith("part-"))], default=0)
    for i, name in enumerate(sorted(added)):
        files.set_time(os.path.join(target_dir, name), first + i)
    return target_dir


def feed_shares(spark: SparkSession, staged_dir: str) -> dict[int, str]:
    """Patterns of file names that deal the ranges of a staged feed out to ten streams at most, by share."""
    digits = {"0"} | {name[9] for name in FileSystem(spark).file_times(staged_dir) if name.startswith("part-")}
    return {int(d): f"part-????{d}-*" for d in sorted(digits)}


def _not_yet_staged(snapshot: DataFrame, staged: DataFrame) -> DataFrame:
    """Deliveries of ``snapshot`` that ``staged`` lacks, replayed copies included.

    A delivery is named by topic, partition and offset, and its copies are identical,
    so counts tell how many are missing.  Single deliveries are counted only in topic
    partitions that have more of them than were staged.
    """
    key = ["topic", "partition", "offset"]
    counted = lambda df, name: df.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias(name))
    grown = (counted(snapshot, "sent").join(counted(staged, "staged"), ["topic", "partition"], "left")
             .filter(F.col("sent") > F.coalesce("staged", F.lit(0))).select("topic", "partition").collect())
    # One row per topic partition.
    lacking = F.lit(False)
    for topic, partition in grown:
        lacking |= (F.col("topic") == topic) & (F.col("partition") == partition)
    snapshot, staged = snapshot.filter(lacking), staged.filter(lacking)
    there = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("_staged"))
    missing = (snapshot.groupBy(*key).agg(F.count(F.lit(1)).alias("_sent")).join(there, key, "left")
               .withColumn("_missing", F.col("_sent") - F.coalesce("_staged", F.lit(0)))
               .filter(F.col("_missing") > 0).select(*key, "_missing"))
    rest = [F.first(c).alias(c) for c in names_of_envelope() if c not in key]
    return (snapshot.join(missing, key).groupBy(*key, "_missing").agg(*rest)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_missing").cast("int"))))
            .select(*names_of_envelope()))


# ------------------------------------------------------------------ decoding

def _decode(envelope: DataFrame, schema: T.StructType, fields) -> DataFrame:
    msg = F.from_json(F.col("value").cast("string"), schema, STRICT_JSON)
    return envelope.select(
        msg.alias("_msg"),
        F.col("key").cast("string").alias("_kafka_key"),
        F.col("partition").cast("int").alias("_kafka_partition"),
        F.col("offset").cast("long").alias("_kafka_offset"),
        F.col("timestamp").alias("_kafka_timestamp"),
        F.col("topic").alias("_kafka_topic"),
    ).select(*[F.col("_msg")[n].alias(n) for n in names(fields)],
             "_kafka_key", "_kafka_partition", "_kafka_offset", "_kafka_timestamp", "_kafka_topic")


def decode_events(envelope: DataFrame) -> DataFrame:
    """Grid-event messages to their 27 typed fields plus the five lineage columns.

    A field that is absent, null or of the wrong kind is null; a value that is
    null, not JSON or not a JSON object gives all fields null.  Rows are kept.
    """
    return _decode(envelope, GRID_EVENT_SCHEMA, GRID_EVENT_FIELDS)


def decode_readings(envelope: DataFrame) -> DataFrame:
    """Meter-reading messages to their 28 typed fields plus the five lineage columns."""
    return _decode(envelope, METER_READING_SCHEMA, METER_READING_FIELDS)


def message_shape(value: Column) -> Column:
    """'null_value', 'not_an_object' or 'object' for a binary message value."""
    text = value.cast("string")
    return (F.when(value.isNull(), "null_value")
            .when(F.from_json(text, "map<string,string>", STRICT_JSON).isNull(), "not_an_object")
            .otherwise("object"))


def encode_messages(df: DataFrame, key: str, columns) -> DataFrame:
    """Broker messages from rows: ``key`` as UTF-8 bytes, the ``columns`` as one UTF-8
    JSON object with null fields written out."""
    body = F.struct(*[F.col(c) for c in columns])
    return df.select(F.col(key).cast("binary").alias("key"),
                     F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"))


def encode_events(events: DataFrame) -> DataFrame:
    """Grid events as messages keyed by substation, in the 27-field wire layout."""
    return encode_messages(events, "subestacao_id", names(GRID_EVENT_FIELDS))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Meter readings as messages keyed by feeder, in the 28-field wire layout."""
    return encode_messages(readings, "alimentador_id", names(METER_READING_FIELDS))


def publish(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
            options: Optional[Mapping[str, str]] = None) -> None:
    """Append key/value messages to a Kafka topic (``fmt="kafka"``, brokers in
    ``options``) or to a file feed at ``target`` with the envelope's topic column."""
    if fmt == "kafka":
        messages.write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    (messages.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt)
     .options(**(options or {})).save(target))
