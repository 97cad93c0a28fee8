"""Scoring of raw readings against a rolling baseline of their own series.

Each reading's frame is the reading and the `preceding` (10) readings before
it in its series. The frame's mean and sample deviation of the non-NULL
voltages give a z-score; together with the adjacent readings' voltages the
z-score separates one-sample noise from sustained anomalies. A third rule
marks readings that stay under the spike limit but run warm and slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import clean_measure, parse_timestamp
from chipguard.functions.flags import noise_flag, suspect_flag, true_anomaly_flag, z_score
from chipguard.operators.series import SeriesFrames, series_frames

# Readings of a series sharing a timestamp are ordered by these columns, so
# that results never depend on file order.
TIEBREAK = ["test_station", "lot_id", "wafer_id_unit_id", "voltage", "current", "temperature",
            "test_duration_ms"]

SCORED_COLUMNS = [
    "timestamp", "machine_id", "test_station", "channel_id", "lot_id", "wafer_id_unit_id",
    "voltage", "current", "temperature", "test_duration_ms",
    "rolling_avg", "rolling_std", "z_score", "prev_volt", "next_volt",
    "is_noise", "is_true_anomaly", "is_suspect",
]


def clean_readings(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned readings: zone-less timestamp, sentinels and NaN as NULL."""
    cols = [
        parse_timestamp("timestamp").alias("timestamp"),
        "machine_id", "test_station", "channel_id", "lot_id", "wafer_id_unit_id",
        clean_measure("voltage", cfg.sentinel).alias("voltage"),
        clean_measure("current", cfg.sentinel).alias("current"),
        clean_measure("temperature", cfg.sentinel).alias("temperature"),
        F.col("test_duration_ms").cast("long").alias("test_duration_ms"),
    ]
    base = set(SCORED_COLUMNS)
    return raw.select(*cols, *[c for c in carry if c not in base])


def rolling_columns(frames: SeriesFrames, measure: str, cfg: SpcConfig, prefix: str | None = None,
                    count: bool = False) -> list:
    """Frame mean, frame deviation (with fallback) and optionally the frame's value count."""
    fr = frames.frame(cfg.preceding)
    v = F.col(measure)
    name = prefix or measure
    cols = [
        F.avg(v).over(fr).alias(f"{name}_avg"),
        F.coalesce(F.stddev_samp(v).over(fr), F.lit(cfg.std_fallback)).alias(f"{name}_std"),
    ]
    if count:
        cols.append(F.count(v).over(fr).alias(f"{name}_frame_values"))
    return cols


def score_readings(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, carry: tuple[str, ...] = (),
                   keep_seq: bool = False, frame_count: bool = False,
                   neighbours: tuple[str, ...] = ()) -> DataFrame:
    """One scored row per raw row, repeats included.

    `carry` keeps further raw columns (such as the verdict or the label) on
    the scored rows; `keep_seq` keeps each reading's position in its series;
    `frame_count` keeps the number of non-NULL voltages in its frame;
    `neighbours` adds `prev_<col>` and `next_<col>` for carried columns.
    """
    clean = clean_readings(raw, cfg, carry)
    frames = series_frames(clean, cfg, tiebreak=TIEBREAK, keep_seq=keep_seq)
    w = frames.window
    v = F.col("voltage")
    rolling = rolling_columns(frames, "voltage", cfg, prefix="rolling", count=frame_count)
    windowed = frames.df.select(
        "*", *rolling,
        F.lag(v, 1).over(w).alias("prev_volt"),
        F.lead(v, 1).over(w).alias("next_volt"),
        *[F.lag(c, 1).over(w).alias(f"prev_{c}") for c in neighbours],
        *[F.lead(c, 1).over(w).alias(f"next_{c}") for c in neighbours],
    )
    scored = frames.own(windowed)
    z = z_score(v, F.col("rolling_avg"), F.col("rolling_std"))
    scored = scored.withColumn("z_score", z)
    zc, prev, nxt = F.col("z_score"), F.col("prev_volt"), F.col("next_volt")
    scored = scored.select(
        "*",
        noise_flag(zc, v, prev, nxt, cfg).alias("is_noise"),
        true_anomaly_flag(zc, v, prev, nxt, cfg).alias("is_true_anomaly"),
        suspect_flag(v, F.col("temperature"), F.col("test_duration_ms"), cfg).alias("is_suspect"),
    )
    extra = [c for c in carry if c not in SCORED_COLUMNS]
    if keep_seq:
        extra.append("seq")
    if frame_count:
        extra.append("rolling_frame_values")
    extra += [f"{d}_{c}" for c in neighbours for d in ("prev", "next")]
    return scored.select(*SCORED_COLUMNS, *extra)


SQL_ORDER = "timestamp, " + ", ".join(f"{c} NULLS FIRST" for c in TIEBREAK)

# Reference SQL (DuckDB) for the scored readings over a landing table;
# `{carry}` lists further raw columns to keep, each followed by a comma.
_SCORED_SQL = """
WITH c AS (
  SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, machine_id, test_station, channel_id, lot_id,
         wafer_id_unit_id,
         CASE WHEN voltage = -99.0 OR isnan(voltage) THEN NULL ELSE voltage END AS voltage,
         CASE WHEN current = -99.0 OR isnan(current) THEN NULL ELSE current END AS current,
         CASE WHEN temperature = -99.0 OR isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         test_duration_ms, {carry} 1 AS _one
  FROM {source}
), r AS (
  SELECT *,
    avg(voltage) OVER w11 AS rolling_avg,
    coalesce(stddev_samp(voltage) OVER w11, 0.001) AS rolling_std,
    count(voltage) OVER w11 AS rolling_frame_values,
    lag(voltage) OVER w AS prev_volt,
    lead(voltage) OVER w AS next_volt
  FROM c
  WINDOW w AS (PARTITION BY machine_id, channel_id ORDER BY {order}),
         w11 AS (PARTITION BY machine_id, channel_id ORDER BY {order} ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
), z AS (
  SELECT *, CASE WHEN rolling_std = 0 THEN 0.0 ELSE (voltage - rolling_avg) / rolling_std END AS z_score FROM r
)
SELECT timestamp, machine_id, test_station, channel_id, lot_id, wafer_id_unit_id, voltage, current,
       temperature, test_duration_ms, rolling_avg, rolling_std, z_score, prev_volt, next_volt,
       CASE WHEN abs(z_score) > 3.0 AND voltage > 8.0 AND prev_volt < 7.0 AND next_volt < 7.0 THEN 1 ELSE 0 END AS is_noise,
       CASE WHEN abs(z_score) > 3.0 AND voltage > 8.0 AND (prev_volt >= 7.0 OR next_volt >= 7.0) THEN 1 ELSE 0 END AS is_true_anomaly,
       CASE WHEN voltage BETWEEN 6.5 AND 8.0 AND temperature > 55.0 AND test_duration_ms > 300 THEN 1 ELSE 0 END AS is_suspect,
       {carry} rolling_frame_values
FROM z
"""

SCORED_SQL_TEMPLATE = _SCORED_SQL.replace("{order}", SQL_ORDER)

SCORE_READINGS_SQL = "SELECT " + ", ".join(SCORED_COLUMNS) + " FROM (" + SCORED_SQL_TEMPLATE.format(
    carry="", source="raw_machine_logs") + ")"
