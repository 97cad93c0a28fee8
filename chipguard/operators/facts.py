"""Roll scored readings up to one fact row per time bucket and group.

The grain is bucket (minute by default), machine, station, channel and lot.
NULL is a group value and text is compared exactly. The mean voltage leaves
out readings flagged as noise; the peak keeps them. Means are exact and
rounded half away from zero. A surrogate key (MD5 of the group values and
the bucket text) identifies each row for later upserts.

`facts_unchecked` keeps wide types so that violations can be counted;
`conform_facts` stops the job on any violation of the fact table's
constraints and casts to the stored types.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.keys import bucket_start, metric_pk, ntz_literal
from chipguard.functions.rounding import bounded, exact_mean_parts, exact_mean_value
from chipguard.schemas import FACT_COLUMNS, FACT_SCHEMA, FACT_TEXT_LIMITS, FLAG_COLUMNS, GRAIN, MEASURES

#: The columns of scored readings that facts are made of.
FACT_INPUT_COLUMNS = ["timestamp", *GRAIN, *MEASURES, *FLAG_COLUMNS]

# Largest absolute value each decimal column can hold, exclusive.
_DECIMAL_BOUNDS = {"avg_voltage": 100000, "max_voltage": 100000, "avg_current": 100000,
                   "avg_temperature": 1000}


def run_time(now: _dt.datetime | None = None):
    """The write time stamped into fact rows: a fixed value or the session's local time."""
    if now is None:
        return F.localtimestamp()
    return ntz_literal(now)


def facts_unchecked(scored: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, unit: str = "minute",
                    now: _dt.datetime | None = None) -> DataFrame:
    """Fact rows with exact decimals of wide precision and long counts."""
    v = F.col("voltage")
    grouped = scored.groupBy(bucket_start("timestamp", unit).alias("window_timestamp"), *GRAIN).agg(
        *exact_mean_parts(F.when(F.col("is_noise") == 0, v), "avg_voltage"),
        F.max(v).alias("_max_voltage"),
        *exact_mean_parts(F.col("current"), "avg_current"),
        *exact_mean_parts(F.col("temperature"), "avg_temperature"),
        F.count(F.lit(1)).alias("total_raw_points"),
        F.sum("is_noise").alias("is_noise_intercepted"),
        F.sum("is_true_anomaly").alias("is_true_anomaly_triggered"),
        F.sum("is_suspect").alias("is_fn_suspect_flagged"),
    )
    return grouped.select(
        metric_pk("machine_id", "channel_id", "test_station", "lot_id", "window_timestamp").alias("metric_pk"),
        "window_timestamp", *GRAIN,
        exact_mean_value("avg_voltage", 3).alias("avg_voltage"),
        bounded(F.col("_max_voltage")).cast("decimal(38,3)").alias("max_voltage"),
        exact_mean_value("avg_current", 3).alias("avg_current"),
        exact_mean_value("avg_temperature", 2).alias("avg_temperature"),
        "total_raw_points", "is_noise_intercepted", "is_true_anomaly_triggered", "is_fn_suspect_flagged",
        F.lit(cfg.pipeline_version).alias("data_pipeline_version"),
        run_time(now).alias("updated_at"),
    ).select(*FACT_COLUMNS)


def violation_columns(facts: DataFrame) -> dict:
    """Boolean column per constraint, evaluated on unchecked facts."""
    dup = F.count(F.lit(1)).over(Window.partitionBy("metric_pk")) > 1
    long_text = None
    for col, limit in FACT_TEXT_LIMITS.items():
        c = F.coalesce(F.char_length(col) > limit, F.lit(False))
        long_text = c if long_text is None else long_text | c

    def over(col):
        return F.coalesce(F.abs(F.col(col)) >= F.lit(_DECIMAL_BOUNDS[col]), F.lit(False))

    return {
        "null_key": F.col("metric_pk").isNull() | F.col("window_timestamp").isNull(),
        "duplicate_key": F.coalesce(dup & F.col("metric_pk").isNotNull(), F.lit(False)),
        "long_text": long_text,
        "voltage_overflow": over("avg_voltage") | over("max_voltage") | over("avg_current"),
        "temperature_overflow": over("avg_temperature"),
    }


def fact_violations(facts: DataFrame) -> DataFrame:
    """One row per check (all six, always): check, rows, ok."""
    checks = violation_columns(facts)
    flagged = facts.select(*[c.alias(n) for n, c in checks.items()])
    sums = flagged.agg(*[F.sum(F.col(n).cast("long")).alias(n) for n in checks],
                       F.count(F.lit(1)).alias("total"))
    all_ok = F.coalesce(F.greatest(*[F.col(n) for n in checks]), F.lit(0)) == 0
    rows = [F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"),
                     (F.coalesce(F.col(n), F.lit(0)) == 0).alias("ok"))
            for n in checks]
    rows.append(F.struct(F.lit("total").alias("check"), F.col("total").cast("long").alias("rows"),
                         all_ok.alias("ok")))
    return sums.select(F.explode(F.array(*rows)).alias("c")).select("c.check", "c.rows", "c.ok")


def conform_facts(facts: DataFrame) -> DataFrame:
    """Stop the job on a NULL or duplicate key, over-long text or a value
    that overflows its column; otherwise cast to the fact table's types.

    The check is a filter, so it runs whatever columns are read, also for a mere count."""
    checks = violation_columns(facts)
    problem = F.lit(None).cast("string")
    for name in reversed(list(checks)):
        problem = F.when(checks[name], F.lit(name)).otherwise(problem)
    stop = F.raise_error(F.concat(F.lit("fact table constraint violated: "), F.col("_problem"),
                                  F.lit(" at key "), F.coalesce(F.col("metric_pk"), F.lit("NULL"))))
    guarded = facts.withColumn("_problem", problem).where(
        F.when(F.col("_problem").isNotNull(), stop.cast("boolean")).otherwise(F.lit(True)))
    return guarded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def minute_facts(scored: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, unit: str = "minute",
                 now: _dt.datetime | None = None) -> DataFrame:
    """Checked fact rows at the fact table's types."""
    return conform_facts(facts_unchecked(scored, cfg, unit, now))


# Reference SQL (DuckDB) for minute facts over the landing table, without
# the write time. Means are rounded with integer arithmetic, as exact
# decimals, half away from zero.
MINUTE_FACTS_SQL_TEMPLATE = """
WITH s AS ({scored}),
g AS (
  SELECT date_trunc('{unit}', timestamp) AS window_timestamp, machine_id, test_station, channel_id, lot_id,
    sum(CASE WHEN is_noise = 0 THEN CAST(round(voltage * 1000000) AS HUGEINT) END) AS sv,
    count(CASE WHEN is_noise = 0 THEN voltage END) AS nv,
    max(voltage) AS mx,
    sum(CAST(round(current * 1000000) AS HUGEINT)) AS sc, count(current) AS nc,
    sum(CAST(round(temperature * 1000000) AS HUGEINT)) AS st, count(temperature) AS nt,
    count(*) AS total_raw_points,
    sum(is_noise) AS is_noise_intercepted, sum(is_true_anomaly) AS is_true_anomaly_triggered,
    sum(is_suspect) AS is_fn_suspect_flagged
  FROM s GROUP BY ALL
)
SELECT md5(machine_id || channel_id || coalesce(test_station, 'NA') || coalesce(lot_id, 'NA')
           || strftime(window_timestamp, '%Y-%m-%d %H:%M:%S')) AS metric_pk,
  window_timestamp, machine_id, test_station, channel_id, lot_id,
  CAST(CASE WHEN nv > 0 THEN sign(sv) * ((2 * abs(sv) + nv * 1000) // (2 * nv * 1000)) END / 1000 AS DECIMAL(8,3)) AS avg_voltage,
  CAST(mx AS DECIMAL(8,3)) AS max_voltage,
  CAST(CASE WHEN nc > 0 THEN sign(sc) * ((2 * abs(sc) + nc * 1000) // (2 * nc * 1000)) END / 1000 AS DECIMAL(8,3)) AS avg_current,
  CAST(CASE WHEN nt > 0 THEN sign(st) * ((2 * abs(st) + nt * 10000) // (2 * nt * 10000)) END / 100 AS DECIMAL(5,2)) AS avg_temperature,
  CAST(total_raw_points AS INTEGER) AS total_raw_points,
  CAST(is_noise_intercepted AS INTEGER) AS is_noise_intercepted,
  CAST(is_true_anomaly_triggered AS INTEGER) AS is_true_anomaly_triggered,
  CAST(is_fn_suspect_flagged AS INTEGER) AS is_fn_suspect_flagged,
  'v1.0.0' AS data_pipeline_version
FROM g
"""
