"""Upsert newly landed raw rows into the curated tables instead of rebuilding them.

The result equals a full rebuild over all landed rows.  Only what a new row can
change is recomputed:

* events: a new delivery wins when it is later in delivery order; outage
  pairing is redone on the feeders whose starts or ends changed, because a new
  end can shorten an earlier start's outage;
* readings: deltas are redone for every meter that received or lost a reading,
  and peer scores for every (feeder, meter type) group whose deltas changed,
  since the peer mean and deviation span all history.

Merging the same rows twice changes nothing: the second time no delivery is
later than the one already kept.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.timeparts import utc_day, utc_month, utc_year
from gridlens.operators.dedup import KEY_COLUMN
from gridlens.plans import events as ev
from gridlens.plans import readings as rd
from gridlens.schemas import (CURATED_EVENT_COLUMNS, CURATED_READING_COLUMNS, DECODED_EVENT_COLUMNS,
                              DECODED_READING_COLUMNS)

DELIVERY = ["_kafka_timestamp", "_kafka_partition", "_kafka_offset"]
RAW_STAMPS = ["_ingest_timestamp", "_batch_id"]


def _order() -> Column:
    return F.struct(*[F.col(c) for c in DELIVERY])


def _with_stamps(raw: DataFrame, decoded_columns) -> DataFrame:
    for c, t in (("_ingest_timestamp", "timestamp"), ("_batch_id", "long")):
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast(t))
    return raw.select(*decoded_columns, "_ingest_timestamp", F.col("_batch_id").cast("long"))


def _winners(curated: DataFrame, new_latest: DataFrame, key: str, old_cols: dict) -> DataFrame:
    """New rows that are new ids or later deliveries, with the replaced row's ``old_cols``."""
    cur = curated.select(F.struct(F.col(key)).alias(KEY_COLUMN), _order().alias("_cur_order"),
                         *[F.col(c).alias(a) for a, c in old_cols.items()])
    cand = new_latest.withColumn("_new_order", _order()).join(cur, on=KEY_COLUMN, how="left")
    return cand.filter(F.col("_cur_order").isNull() | (F.col("_new_order") > F.col("_cur_order")))


def _broker_day(df: DataFrame) -> DataFrame:
    ts = F.col("_kafka_timestamp")
    return df.withColumns({"_ano": utc_year(ts), "_mes": utc_month(ts), "_dia": utc_day(ts)})


def merge_events(curated: DataFrame, new_raw: DataFrame, substations: DataFrame,
                 rules: Rules = DEFAULT_RULES, processed_at: Optional[Column] = None) -> DataFrame:
    """The curated event table after upserting ``new_raw`` (raw rows landed since it was built)."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    new_latest = ev.keep_latest_events(_with_stamps(new_raw, DECODED_EVENT_COLUMNS), keep_key=True)
    winners = _winners(curated, new_latest, "evento_id",
                       {"_old_tipo": "tipo_evento", "_old_feeder": "alimentador_id"})

    dim = ev.substation_dimension(substations, rules)
    scored = ev.apply_columns(_broker_day(ev.with_substation(winners, dim)), ev.score_columns(rules))
    fresh = scored.withColumns({"_winner": F.lit(True),
                                "duracao_interrupcao_min": F.lit(None).cast("double"),
                                "silver_processado_em": stamp,
                                "versao_silver": F.lit(rules.silver_version)})
    keyed = curated.withColumn(KEY_COLUMN, F.struct(F.col("evento_id")))
    kept = keyed.join(winners.select(KEY_COLUMN), on=KEY_COLUMN, how="left_anti").withColumn(
        "_winner", F.lit(False))
    cols = CURATED_EVENT_COLUMNS + [KEY_COLUMN, "_winner"]
    merged = kept.select(*cols).unionByName(fresh.select(*cols))

    endpoints = (rules.outage_start, rules.outage_end)
    touched = (winners.filter(F.col("tipo_evento").isin(*endpoints)).select(F.col("alimentador_id").alias("_f"))
               .unionByName(winners.filter(F.col("_old_tipo").isin(*endpoints))
                            .select(F.col("_old_feeder").alias("_f")))
               .filter(F.col("_f").isNotNull()).distinct())
    on_touched = merged.join(touched, merged["alimentador_id"] == touched["_f"], "left_semi")
    pairs = (ev.with_outage_match(on_touched.select(KEY_COLUMN, "evento_id", "tipo_evento", "alimentador_id",
                                                    "ts_evento"), rules)
             .filter(F.col("tipo_evento") == rules.outage_start)
             .select(KEY_COLUMN, F.col("duracao_real_min").alias("_real"), F.lit(True).alias("_repair")))

    out = merged.join(pairs, on=KEY_COLUMN, how="left")
    redo = F.col("_winner") | F.col("_repair").isNotNull()
    out = out.withColumns({
        "duracao_interrupcao_min": F.when(redo, F.coalesce(F.col("_real"),
                                                           F.col("duracao_estimada_min").cast("double")))
        .otherwise(F.col("duracao_interrupcao_min")),
        "silver_processado_em": F.when(redo, stamp).otherwise(F.col("silver_processado_em")),
    })
    return out.select(*CURATED_EVENT_COLUMNS)


def merge_readings(curated: DataFrame, new_raw: DataFrame, rules: Rules = DEFAULT_RULES,
                   processed_at: Optional[Column] = None) -> DataFrame:
    """The curated reading table after upserting ``new_raw`` (raw rows landed since it was built)."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    base_cols = DECODED_READING_COLUMNS + RAW_STAMPS
    new_latest = rd.keep_latest_readings(_with_stamps(new_raw, DECODED_READING_COLUMNS)).withColumn(
        KEY_COLUMN, F.struct(F.col("leitura_id")))
    winners = _winners(curated, new_latest, "leitura_id",
                       {"_old_meter": "medidor_id", "_old_feeder": "alimentador_id",
                        "_old_type": "tipo_medidor"})

    keyed = curated.withColumn(KEY_COLUMN, F.struct(F.col("leitura_id")))
    kept = keyed.join(winners.select(KEY_COLUMN), on=KEY_COLUMN, how="left_anti")

    meter = F.struct(F.col("medidor_id").alias("m"))
    meters = (winners.select(meter.alias("_m"))
              .unionByName(winners.filter(F.col("_old_meter").isNotNull() | F.col("_cur_order").isNotNull())
                           .select(F.struct(F.col("_old_meter").alias("m")).alias("_m"))).distinct())
    raw_rows = kept.select(*base_cols).unionByName(winners.select(*base_cols)).withColumn("_m", meter)
    moved = raw_rows.join(meters, on="_m", how="left_semi").drop("_m")
    redone = rd.consumption_deltas(moved, rules)

    delta_cols = ["ts_leitura", "kwh_ativo_anterior", "ts_leitura_anterior", "intervalo_real_min",
                  "delta_kwh", "is_delta_negativo", "delta_kwh_ajustado"]
    stay = kept.withColumn("_m", meter).join(meters, on="_m", how="left_anti").drop("_m")
    stay_cols = [c for c in delta_cols if c in stay.columns]
    with_deltas = (redone.select(*base_cols, *delta_cols)
                   .unionByName(stay.select(*base_cols, *stay_cols), allowMissingColumns=True))

    peer = F.struct(F.col("alimentador_id").alias("a"), F.col("tipo_medidor").alias("t"))
    groups = (moved.select(peer.alias("_g"))
              .unionByName(winners.filter(F.col("_cur_order").isNotNull()).select(
                  F.struct(F.col("_old_feeder").alias("a"), F.col("_old_type").alias("t")).alias("_g")))
              .distinct())
    in_groups = with_deltas.withColumn("_g", peer).join(groups, on="_g", how="left_semi").drop("_g")
    rescored = rd.score_fraud(rd.peer_scores(in_groups, rules), rules).withColumns(rd.quality_columns(rules))
    rescored = _broker_day(rescored).withColumns({"silver_processado_em": stamp,
                                                  "versao_silver": F.lit(rules.silver_version)})
    untouched = stay.withColumn("_g", peer).join(groups, on="_g", how="left_anti").drop("_g")
    return untouched.select(*CURATED_READING_COLUMNS).unionByName(rescored.select(*CURATED_READING_COLUMNS))
