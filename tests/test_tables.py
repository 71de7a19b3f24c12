"""Stored tables: rows are computed once, and none is lost on the way."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.tables import TableStore
from gridlens.streaming import ingest


def test_rows_of_a_replaced_table_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1_000).withColumn("part", F.col("id") % 7).mapInArrow(count, "id long, part long")
    stored = TableStore(spark, str(tmp_path)).replace(rows, "gold", "numbers", ["part"])
    assert sorted(r["id"] for r in stored.collect()) == list(range(1_000))
    assert computed.value == 1_000


def test_a_large_load_holds_every_row_in_one_file_a_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "LARGE_LOAD", 500)
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("_kafka_offset", "_batch_id", "part")])
    table = str(tmp_path / "raw")
    for batch in range(3):
        rows = spark.range(batch * 300, batch * 300 + 300).select(F.col("id").alias("_kafka_offset"), (F.col("id") % 5).alias("part"))
        rows.write.parquet(ingest.batch_path(ingest.landing_path(table), batch))
    ingest.add_landed(spark, table, schema, ["part"])
    found = sorted((r["_kafka_offset"], r["_batch_id"], r["part"]) for r in ingest.read_raw(spark, table, schema, ["part"]).collect())
    assert found == [(i, i // 300, i % 5) for i in range(900)]
    assert len(list(tmp_path.glob("raw/_loads/*/part=*/part-*.parquet"))) == 5
