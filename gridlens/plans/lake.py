"""The layered grid lake: raw tables fed by streams, curated tables and gold tables.

``GridLake`` knows where each table lives and how it is built from the one
before it.  ``refresh_all`` runs the whole flow in dependency order: drain
both feeds into the raw tables, rebuild the curated tables from them, then the
three gold tables, each written with its partition layout.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable, Iterable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.plans import continuity, events, health, losses, merge, readings
from gridlens.schemas import (CURATED_EVENT_PARTITIONS, CURATED_READING_PARTITIONS, RAW_EVENT_COLUMNS,
                              RAW_EVENT_SCHEMA, RAW_PARTITIONS, RAW_READING_COLUMNS,
                              RAW_READING_SCHEMA)
from gridlens.sources.feeds import (GRID_EVENT_FEED, METER_READING_FEED, broker_options, decode_events,
                                    decode_readings, feed_shares, feed_snapshot, read_feed_stream, read_table, stage_feed_files)
from gridlens.sources.tables import TableStore, workspace_root
from gridlens.streaming.drain import quick_checkpoints
from gridlens.streaming.ingest import IngestRun, add_landed, ingest_stream, loaded_upto, read_raw, up_to


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    raw_table: str
    decode: object
    columns: list
    schema: object
    max_per_batch_attr: str


EVENT_FEED = FeedSpec(GRID_EVENT_FEED, "grid_events", decode_events, RAW_EVENT_COLUMNS,
                      RAW_EVENT_SCHEMA, "max_events_per_batch")
READING_FEED = FeedSpec(METER_READING_FEED, "meter_readings", decode_readings, RAW_READING_COLUMNS,
                        RAW_READING_SCHEMA, "max_readings_per_batch")


class GridLake:
    """Raw, curated and gold tables of one set of feeds.

    ``source_dir`` holds the feed snapshots and network tables; the lake lives
    under ``root`` (by default a folder of the session's shared checkpoint
    folder, one per source).
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: Optional[str] = None,
                 rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.source_dir = source_dir
        self.rules = rules
        if root is None:
            # Only local paths depend on the working directory.
            full = source_dir if "://" in source_dir else os.path.abspath(source_dir)
            tag = hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]
            root = os.path.join(workspace_root(spark), f"lake-{tag}")
        self.store = TableStore(spark, root)

    # ------------------------------------------------------------ sources

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def feed_snapshot(self, spec: FeedSpec) -> DataFrame:
        return feed_snapshot(self.spark, self.source_dir, spec.feed)

    def feed_stream(self, spec: FeedSpec) -> DataFrame:
        """The feed as a stream, from Kafka where the session names its brokers.

        Otherwise the snapshot is exported as a file feed with at most the batch cap
        of messages per file, read one file per micro-batch.
        """
        cap = getattr(self.rules, spec.max_per_batch_attr)
        if options := broker_options(self.spark, spec.feed):
            return read_feed_stream(self.spark, "", cap, "kafka", options)
        return read_feed_stream(self.spark, self._staged_feed(spec), cap)

    def _staged_feed(self, spec: FeedSpec) -> str:
        staged = os.path.join(self.store.root, "_feeds", spec.feed)
        return stage_feed_files(self.feed_snapshot(spec), staged, getattr(self.rules, spec.max_per_batch_attr))

    def _streams(self, spec: FeedSpec, checkpoint: str) -> dict[int, DataFrame]:
        """The feed as streams to land at the same time, by share.

        A Kafka feed is one stream, and so is a file feed that one stream began to land as a whole.
        """
        noted = f"{checkpoint}.shared"
        if broker_options(self.spark, spec.feed) or (self.store.fs.exists(checkpoint) and not self.store.fs.exists(noted)):
            return {0: self.feed_stream(spec)}
        self.store.fs.write_text(noted, "")
        staged, cap = self._staged_feed(spec), getattr(self.rules, spec.max_per_batch_attr)
        return {share: read_feed_stream(self.spark, staged, cap, options={"pathGlobFilter": names})
                for share, names in feed_shares(self.spark, staged).items()}

    # ---------------------------------------------------------------- raw

    def raw_path(self, spec: FeedSpec) -> str:
        return self.store.path("raw", spec.raw_table)

    def ingest(self, spec: FeedSpec, stop_after_batches: Optional[int] = None) -> IngestRun:
        """Drain a feed into its raw table (or stop after some batches), resuming from
        the feed's checkpoint."""
        self.store.ensure_layers()
        checkpoint = self.store.checkpoint(f"ingest_{spec.raw_table}")
        streams = self._streams(spec, checkpoint)
        if stop_after_batches is not None:
            streams = dict([min(streams.items())])

        def land(share: int) -> IngestRun:
            return ingest_stream(streams[share], spec.decode, self.raw_path(spec), f"{checkpoint}-{share}" if share else checkpoint,
                                 RAW_PARTITIONS, spec.columns, stop_after_batches=stop_after_batches, share=share)

        with quick_checkpoints(self.spark, checkpoint), ThreadPoolExecutor(len(streams)) as threads:
            runs = list(threads.map(land, streams))
        add_landed(self.spark, self.raw_path(spec), spec.schema, RAW_PARTITIONS, own=[b for run in runs for b, _ in run.batches])
        return IngestRun(sorted(b for run in runs for b in run.batches), any(run.stopped_early for run in runs))

    def raw(self, spec: FeedSpec) -> DataFrame:
        return read_raw(self.spark, self.raw_path(spec), spec.schema, RAW_PARTITIONS).select(*spec.columns)

    # ------------------------------------------------------------ curated

    def landed_batches(self, spec: FeedSpec) -> list[int]:
        """The last micro-batch id that each ingest stream landed in a raw table."""
        return loaded_upto(self.store.fs, self.raw_path(spec))

    def _covered(self, name: str) -> list[int]:
        """The last raw micro-batches a curated table covers."""
        upto = (self.store.notes("curated", name) or {}).get("upto") or []
        return upto if isinstance(upto, list) else [upto]

    def _substations_digest(self) -> Optional[str]:
        """Changes with any value of the small substation table."""
        substations = self.table("substations")
        return str(substations.agg(F.sum(F.xxhash64(*sorted(substations.columns)).cast("decimal(38,0)"))).first()[0])

    def _replace_curated(self, df: DataFrame, name: str, partitions, upto: list[int]):
        notes = {"upto": upto} | ({"substations": self._substations_digest()} if name == EVENT_FEED.raw_table else {})
        return self.store.replace(df, "curated", name, partitions, notes=notes)

    def _raw_upto(self, spec: FeedSpec, upto: list[int]) -> DataFrame:
        return self.raw(spec).filter(up_to(upto))

    def build_curated_events(self) -> DataFrame:
        """Replace the curated event table from every raw micro-batch landed so far."""
        upto = self.landed_batches(EVENT_FEED)
        df = events.curate_events(self._raw_upto(EVENT_FEED, upto), self.table("substations"), self.rules)
        return self._replace_curated(df, "grid_events", CURATED_EVENT_PARTITIONS, upto)

    def build_curated_readings(self) -> DataFrame:
        """Replace the curated reading table from every raw micro-batch landed so far."""
        upto = self.landed_batches(READING_FEED)
        staged = []

        def stage(df: DataFrame) -> DataFrame:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            staged.append(df)
            return df

        try:
            df = readings.curate_readings(self._raw_upto(READING_FEED, upto), self.rules, stage=stage)
            return self._replace_curated(df, "meter_readings", CURATED_READING_PARTITIONS, upto)
        finally:
            for df in staged:
                df.unpersist()

    def _landed_since(self, spec: FeedSpec, name: str):
        covered = self._covered(name)
        upto = self.landed_batches(spec)
        return self._raw_upto(spec, upto).filter(~up_to(covered)), upto

    def merge_curated_events(self) -> DataFrame:
        """Upsert raw events landed since the curated event table was written."""
        notes = self.store.notes("curated", "grid_events")
        if notes["substations"] != self._substations_digest():
            return self.build_curated_events()
        if notes["upto"] == self.landed_batches(EVENT_FEED):
            return self.curated_events()
        new_raw, upto = self._landed_since(EVENT_FEED, "grid_events")
        df = merge.merge_events(self.curated_events(), new_raw, self.table("substations"), self.rules)
        return self._replace_curated(df, "grid_events", CURATED_EVENT_PARTITIONS, upto)

    def merge_curated_readings(self) -> DataFrame:
        """Upsert raw readings landed since the curated reading table was written."""
        if self._covered("meter_readings") == self.landed_batches(READING_FEED):
            return self.curated_readings()
        new_raw, upto = self._landed_since(READING_FEED, "meter_readings")
        df = merge.merge_readings(self.curated_readings(), new_raw, self.rules)
        return self._replace_curated(df, "meter_readings", CURATED_READING_PARTITIONS, upto)

    def curated_events(self) -> DataFrame:
        return self.store.read("curated", "grid_events")

    def curated_readings(self) -> DataFrame:
        return self.store.read("curated", "meter_readings")

    def together(self, step: Callable, items: Iterable = (EVENT_FEED, READING_FEED)) -> list:
        """Results of ``step`` for several feeds or tables, worked on at the same time, as small batches leave much of a cluster idle."""
        items = list(items)
        # Set once for all, so that the first to end doesn't take the setting from the others.
        with quick_checkpoints(self.spark, self.store.root), ThreadPoolExecutor(len(items)) as threads:
            return list(threads.map(step, items))

    def build_curated(self, spec: FeedSpec) -> DataFrame:
        """Land what is new of a feed, then replace its curated table."""
        self.ingest(spec)
        return self.build_curated_events() if spec is EVENT_FEED else self.build_curated_readings()

    # --------------------------------------------------------------- gold

    def _curated_versions(self) -> dict[str, Optional[int]]:
        return {spec.raw_table: self.store.version("curated", spec.raw_table) for spec in (EVENT_FEED, READING_FEED)}

    def _replace_gold(self, df: DataFrame, name: str, partitions) -> DataFrame:
        """Replace a gold table, and note the versions of the curated tables that it was built from."""
        return self.store.replace(df, "gold", name, partitions, notes=self._curated_versions())

    def build_continuity(self) -> DataFrame:
        df = continuity.build_continuity(self.curated_events(), self.curated_readings(), self.rules)
        return self._replace_gold(df, "continuity_kpis_monthly", ["ano", "mes", "regional"])

    def build_health(self) -> DataFrame:
        df = health.build_health(self.curated_events(), self.rules)
        return self._replace_gold(df, "feeder_asset_health", ["regional", "classificacao_saude"])

    def build_losses(self) -> DataFrame:
        df = losses.build_losses(self.curated_readings(), self.curated_events(), self.rules)
        return self._replace_gold(df, "feeder_commercial_losses", ["regional", "nivel_risco_perda"])

    def up_to_date_curated(self, spec: FeedSpec) -> DataFrame:
        """A curated table as stored; first land what is new, and rebuild the table only if it lacks some of it.

        Curated events are also rebuilt when the substations have changed.
        """
        self.ingest(spec)
        notes = self.store.notes("curated", spec.raw_table)
        current = notes is not None and notes["upto"] == self.landed_batches(spec)
        if spec is EVENT_FEED:
            if not current or notes["substations"] != self._substations_digest():
                self.build_curated_events()
            return self.curated_events()
        if not current:
            self.build_curated_readings()
        return self.curated_readings()

    def up_to_date(self, name: str) -> DataFrame:
        """A gold table as stored, rebuilt first if the curated tables below it have changed."""
        build = {"continuity_kpis_monthly": self.build_continuity, "feeder_asset_health": self.build_health,
                 "feeder_commercial_losses": self.build_losses}[name]
        specs = [EVENT_FEED] if name == "feeder_asset_health" else [EVENT_FEED, READING_FEED]
        self.together(self.up_to_date_curated, specs)
        built_from, now = self.store.notes("gold", name), self._curated_versions()
        if built_from is None or any(built_from[spec.raw_table] != now[spec.raw_table] for spec in specs):
            build()
        return self.store.read("gold", name)

    # --------------------------------------------------------------- names

    def name_tables(self) -> list[str]:
        """Make every table that ``refresh_all`` writes readable in SQL by the name it reports.

        The names are temporary views of the session over the tables as stored now.  Tables are
        built only where one is missing.
        """
        stored = {"curated_grid_events": ("curated", "grid_events"), "curated_meter_readings": ("curated", "meter_readings"),
                  **{name: ("gold", name) for name in ("continuity_kpis_monthly", "feeder_asset_health", "feeder_commercial_losses")}}
        if not all(self.store.exists(*place) for place in stored.values()):
            self.refresh_all()
        tables = {"raw_grid_events": self.raw(EVENT_FEED), "raw_meter_readings": self.raw(READING_FEED),
                  **{name: self.store.read(*place) for name, place in stored.items()}}
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return list(tables)

    # --------------------------------------------------------------- flow

    def refresh_all(self) -> DataFrame:
        """Run every layer in dependency order and report each written table's rows.

        Tables of one layer are written at the same time.  A failing step ends the run,
        which names it; later layers do not run.
        """
        layers = [
            {"raw_grid_events": lambda: (self.ingest(EVENT_FEED), self.raw(EVENT_FEED))[1],
             "raw_meter_readings": lambda: (self.ingest(READING_FEED), self.raw(READING_FEED))[1]},
            {"curated_grid_events": self.build_curated_events,
             "curated_meter_readings": self.build_curated_readings},
            {"continuity_kpis_monthly": self.build_continuity,
             "feeder_asset_health": self.build_health,
             "feeder_commercial_losses": self.build_losses},
        ]

        def written(named: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
            name, step = named
            try:
                return name, step().count()
            except Exception as err:
                raise RuntimeError(f"refresh stopped at step {name}: {err}") from err

        counts = [count for layer in layers for count in self.together(written, layer.items())]
        return self.spark.createDataFrame(counts, "table_name string, rows bigint")
