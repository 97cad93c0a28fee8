"""Refresh runs: land a delivery, compute its minute facts, upsert them.

A refresh replaces the landing table with the delivery (uncleaned), scores
the landing table, checks the facts against the table's constraints and
upserts them into the fact store by key. Running it twice on the same input
changes only `updated_at`. A backfill does the same one calendar date at a
time, oldest first, and resumes after a stop at the first date not done.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import parse_timestamp
from chipguard.functions.keys import bucket_start, metric_pk
from chipguard.operators.facts import FACT_INPUT_COLUMNS, minute_facts
from chipguard.operators.scoring import score_readings
from chipguard.schemas import MEASURES, RAW_SCHEMA
from chipguard.sources.fact_store import FactStore, UpsertReport, _Fs
from chipguard.sources.landing import LoadReport, replace_table
from chipguard.sources.tables import conform_to

_log = logging.getLogger("chipguard")


@dataclass(frozen=True)
class RefreshReport:
    load: LoadReport
    upsert: UpsertReport


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return conform_to(spark.read.parquet(path), RAW_SCHEMA)


def refresh_facts(spark: SparkSession, delivery: DataFrame, landing_path: str, store: FactStore,
                  cfg: SpcConfig = DEFAULT_CONFIG, now: _dt.datetime | None = None,
                  on_step: Callable[[str], None] | None = None) -> RefreshReport:
    """One refresh run. A run that stopped earlier has changed no stored fact; this one does its work anew."""
    for run in store.unfinished_runs():
        _log.warning("run %s stopped before it published its facts", run)
    load = replace_table(conform_to(delivery, RAW_SCHEMA), landing_path)
    facts = minute_facts(score_readings(read_landing(spark, landing_path), cfg), cfg, now=now)
    return RefreshReport(load=load, upsert=store.upsert(facts, now=now, on_step=on_step))


def backfill_by_date(spark: SparkSession, raw: DataFrame, store: FactStore, state_path: str,
                     cfg: SpcConfig = DEFAULT_CONFIG, now: _dt.datetime | None = None,
                     on_date: Callable[[str], None] | None = None) -> list[str]:
    """Upsert minute facts one reading date at a time, oldest first.

    Readings are scored once over the whole log, so a reading near a date
    boundary sees its true neighbours, and what the facts need of the scored readings is written
    partitioned by date under `state_path`. Each date's facts then come from
    its own partition. `done/<date>` marks each finished date; a rerun
    skips them and continues with the first date not done. Scores and marks lie
    in a folder of `state_path` named after the log's content, so another log
    starts afresh.
    """
    rows, digest = raw.agg(F.count("*"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    state_path = f"{state_path}/log-{rows}-{digest or 0}"
    fs = _Fs(spark, state_path)
    scored_path = f"{state_path}/scored"
    done_path = f"{state_path}/done"
    if not fs.exists(f"{scored_path}/_SUCCESS"):
        scored = score_readings(raw, cfg).select(*FACT_INPUT_COLUMNS, F.to_date("timestamp").alias("reading_date"))
        (scored.repartitionByRange("reading_date", "machine_id", "timestamp")
         .write.mode("overwrite").partitionBy("reading_date").parquet(scored_path))
    done = [n for n in fs.list_names(done_path) if ".tmp-" not in n]
    prefix = "reading_date="
    dates = sorted(n[len(prefix):] for n in fs.list_names(scored_path) if n.startswith(prefix))
    finished = []
    for d in dates:
        if d in done:
            continue
        day = spark.read.parquet(scored_path).where(F.col("reading_date") == F.lit(d).cast("date"))
        store.upsert(minute_facts(day.drop("reading_date"), cfg, now=now), now=now)
        done.append(d)
        fs.write_text(f"{done_path}/{d}", "")
        finished.append(d)
        if on_date is not None:
            on_date(d)
    return finished


def merge_deliveries(*deliveries: DataFrame) -> DataFrame:
    """One log of all deliveries, with rows that are equal in every column kept once.

    Timestamps are compared as date-times, and NaN counts as NULL.
    """
    merged = None
    for d in deliveries:
        rows = conform_to(d, RAW_SCHEMA).withColumn("timestamp", parse_timestamp("timestamp").cast("string"))
        rows = rows.withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES})
        merged = rows if merged is None else merged.unionByName(rows)
    return merged.distinct()


def rebuild_facts(spark: SparkSession, deliveries: list[DataFrame], log_path: str, store: FactStore,
                  cfg: SpcConfig = DEFAULT_CONFIG, now: _dt.datetime | None = None) -> LoadReport:
    """Write the merged log of all deliveries, and make its minute facts the whole fact table."""
    load = replace_table(merge_deliveries(*deliveries), log_path)
    store.adopt(minute_facts(score_readings(read_landing(spark, log_path), cfg), cfg, now=now))
    return load


def delivered_keys(raw: DataFrame, unit: str = "minute") -> DataFrame:
    """Fact key and minute of every delivered reading."""
    ts = parse_timestamp("timestamp")
    b = bucket_start(ts, unit)
    return raw.select(metric_pk("machine_id", "channel_id", "test_station", "lot_id", b).alias("metric_pk"),
                      b.alias("window_timestamp"))


def stale_point_counts(facts: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Fact rows whose stored point count differs from the readings delivered
    for their key over all the given deliveries, repeats counted."""
    keys = None
    for d in deliveries:
        k = delivered_keys(d)
        keys = k if keys is None else keys.unionByName(k)
    delivered = keys.where(F.col("metric_pk").isNotNull()).groupBy("metric_pk").agg(
        F.count(F.lit(1)).alias("delivered_points"))
    stored = facts.select("metric_pk", "window_timestamp", F.col("total_raw_points").alias("stored_points"))
    j = stored.join(delivered, "metric_pk")
    return j.where(F.col("stored_points") != F.col("delivered_points")).select(
        "metric_pk", "window_timestamp", "stored_points", "delivered_points")


def upsert_change_summary(source_facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per date of the source: keys that an upsert would insert and update."""
    keys = source_facts.select("metric_pk", F.to_date("window_timestamp").alias("window_date"))
    present = stored.select(F.col("metric_pk").alias("_pk")).distinct()
    j = keys.join(present, keys["metric_pk"] == present["_pk"], "left")
    return j.groupBy("window_date").agg(
        F.count_if(F.col("_pk").isNull()).alias("inserted"),
        F.count_if(F.col("_pk").isNotNull()).alias("updated"),
    ).orderBy("window_date")


# Reference SQL (DuckDB) for the change summary of the late delivery.
UPSERT_CHANGE_SUMMARY_SQL = """
WITH k AS (
  SELECT DISTINCT
    md5(machine_id || channel_id || coalesce(test_station, 'NA') || coalesce(lot_id, 'NA')
        || strftime(date_trunc('minute', CAST(timestamp AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S')) AS metric_pk,
    CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS window_date,
    date_trunc('minute', CAST(timestamp AS TIMESTAMP)) AS m, machine_id, test_station, channel_id, lot_id
  FROM late_raw_logs
), f AS (SELECT DISTINCT metric_pk AS pk FROM fct_machine_metrics)
SELECT window_date, count(*) FILTER (WHERE pk IS NULL) AS inserted, count(*) FILTER (WHERE pk IS NOT NULL) AS updated
FROM k LEFT JOIN f ON k.metric_pk = f.pk GROUP BY window_date ORDER BY window_date
"""
