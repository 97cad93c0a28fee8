"""Profiles and cross-checks of the landing log and its scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import clean_measure, parse_timestamp
from chipguard.functions.flags import z_score
from chipguard.functions.keys import bucket_start, metric_key_text
from chipguard.operators.scoring import SCORED_SQL_TEMPLATE, SQL_ORDER, TIEBREAK, clean_readings, rolling_columns, score_readings
from chipguard.operators.series import series_frames
from chipguard.schemas import GRAIN, MEASURES, RAW_COLUMNS, SERIES_KEY


def row_counts(raw: DataFrame, fact: DataFrame, raw_name: str = "raw_machine_logs",
               fact_name: str = "fct_machine_metrics") -> DataFrame:
    """Row counts of the landing log and of the fact table, as a load check."""
    a = raw.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(raw_name).alias("table_name"), "row_count")
    b = fact.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(fact_name).alias("table_name"), "row_count")
    return a.unionByName(b)


def landing_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of the landing log, as stored."""
    return raw.select(*RAW_COLUMNS).limit(n)


def label_distribution(raw: DataFrame, col: str = "anomaly_type") -> DataFrame:
    """Readings per ground-truth label, largest first."""
    return raw.groupBy(col).agg(F.count(F.lit(1)).alias("readings")).orderBy(F.desc("readings"))


def describe_measures(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles
    of the uncleaned measures; NaN and NULL are skipped, -99.0 is a value."""
    measures = list(measures or MEASURES)
    aggs = []
    for m in measures:
        x = F.when(~F.isnan(F.col(m)), F.col(m))
        aggs += [F.count(x).alias(f"{m}__count"), F.avg(x).alias(f"{m}__mean"),
                 F.stddev_samp(x).alias(f"{m}__std"), F.min(x).alias(f"{m}__min"), F.max(x).alias(f"{m}__max")]
    one = raw.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{c}").alias(c) for c in ("count", "mean", "std", "min", "max")])
            for m in measures]
    quartiles = exact_quantiles(raw, measures, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*").join(F.broadcast(quartiles), "measure", "left").select(
        "measure", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def exact_quantiles(df: DataFrame, measures: list[str], shares: dict[str, float], ranges: int = 200) -> DataFrame:
    """One row per measure that has values, with a column for each of the `shares`: exact interpolated quantiles.

    Each distinct value is counted once, and the values are cut into short ranges. Running totals of the
    ranges place each range, and running totals within it place each value. So no task holds all values.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures])).alias("v"))
    counts = values.select("v.*").where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("measure", "x").agg(F.count(F.lit(1)).alias("n"))
    # Approximate bounds are enough, as they only say where to cut: one short list per measure.
    cuts = df.agg(*[F.percentile_approx(F.when(~F.isnan(m), F.col(m)), [i / ranges for i in range(1, ranges)], 10 * ranges) for m in measures]).first()
    bounds = F.create_map(*[c for m, own in zip(measures, cuts) for c in (F.lit(m), F.array(*map(F.lit, sorted(set(own or [])))).cast("array<double>"))])
    counts = counts.withColumn("range", F.size(F.filter(bounds[F.col("measure")], lambda b: b < F.col("x"))))

    order = Window.partitionBy("measure").orderBy("range")
    whole = Window.partitionBy("measure")
    ranged = counts.groupBy("measure", "range").agg(F.sum("n").alias("held")).select(
        "measure", "range", (F.sum("held").over(order) - F.col("held")).alias("before"), F.sum("held").over(whole).alias("total"))
    placed = counts.join(F.broadcast(ranged), ["measure", "range"]).withColumn(
        "end", F.col("before") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("x")))

    def quantile(share: float):
        at = F.lit(share) * (F.col("total") - 1)
        low, high = (F.max(F.when((F.col("end") - F.col("n") <= p) & (p < F.col("end")), F.col("x"))) for p in (F.floor(at), F.ceil(at)))
        return low + F.max(at - F.floor(at)) * (high - low)

    return placed.groupBy("measure").agg(*[quantile(share).alias(name) for name, share in shares.items()])


def distinct_rows(raw: DataFrame, rows_per_task: int = 250_000, together: list[str] | None = None) -> DataFrame:
    """Distinct landing rows (all 13 columns, NULL matching NULL) with their copies.

    Copies are rare, so a task holds nearly every row that it reads. The rows are dealt over as
    many tasks as keep each at about `rows_per_task`, before any are compared. Rows that are equal in the
    columns `together` share a task, so that later steps by these columns need not move them again. Such
    columns must follow from the landing columns; those that are not among them are kept.
    """
    tasks = max(1, -(-raw.count() // rows_per_task))
    exact = [c for c, kind in raw.select(*RAW_COLUMNS).dtypes if kind not in ("float", "double")]
    return raw.repartition(tasks, *(together or exact)).groupBy(
        *RAW_COLUMNS, *[c for c in together or [] if c not in RAW_COLUMNS]).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return distinct_rows(raw).where(F.col("copies") >= 2)


def series_quality_profile(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: span, missing and disconnected values, missing stations and repeats."""
    d = distinct_rows(raw)
    c = F.col("copies")
    s = F.lit(cfg.sentinel)

    def count_where(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    ts = parse_timestamp("timestamp")
    return d.groupBy(*SERIES_KEY).agg(
        F.sum(c).cast("long").alias("readings"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        count_where(F.col("voltage").isNull() | F.isnan("voltage")).alias("null_voltage"),
        count_where(F.col("voltage") == s).alias("disconnected_voltage"),
        count_where(F.col("temperature") == s).alias("disconnected_temperature"),
        count_where(F.col("test_station").isNull()).alias("null_station"),
        F.sum(c - 1).cast("long").alias("repeated_rows"),
    )


def fixed_threshold_alarms(raw: DataFrame, limit: float = 8.0, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings a naive fixed voltage limit would alarm on."""
    v = clean_measure("voltage", cfg.sentinel)
    return raw.where(v > F.lit(limit)).select(
        parse_timestamp("timestamp").alias("timestamp"), "machine_id", "test_station", "channel_id",
        "lot_id", "voltage")


def metric_key_collisions(raw: DataFrame, unit: str = "minute") -> DataFrame:
    """Key texts shared by distinct fact groups (e.g. `A1`+`2` and `A`+`12`)."""
    groups = raw.groupBy(bucket_start(parse_timestamp("timestamp"), unit).alias("window_timestamp"), *GRAIN).agg(
        F.count(F.lit(1)).alias("readings"))
    keyed = groups.withColumn("_key", metric_key_text("machine_id", "channel_id", "test_station", "lot_id",
                                                      "window_timestamp")).where(F.col("_key").isNotNull())
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("groups"),
                                       F.sum("readings").cast("long").alias("readings"))
    return shared.where(F.col("groups") > 1).select(F.md5("_key").alias("metric_pk"), "groups", "readings")


def _flag_sums():
    return [
        F.count(F.lit(1)).alias("readings"),
        F.sum("is_noise").cast("long").alias("noise_flags"),
        F.sum("is_true_anomaly").cast("long").alias("true_anomaly_flags"),
        F.sum("is_suspect").cast("long").alias("suspect_flags"),
        F.count_if((F.col("is_noise") + F.col("is_true_anomaly") + F.col("is_suspect")) == 0).alias("unflagged"),
    ]


def flag_label_agreement(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule flags per ground-truth label."""
    return score_readings(raw, cfg, carry=("anomaly_type",)).groupBy("anomaly_type").agg(*_flag_sums())


def verdict_flag_agreement(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rule flags per tester verdict."""
    return score_readings(raw, cfg, carry=("pass_fail",)).groupBy("pass_fail").agg(*_flag_sums())


def fixed_vs_rolling_alarms(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per machine: fixed-limit alarms against the rolling-baseline flags."""
    agg = score_readings(raw, cfg).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("voltage") > F.lit(cfg.volt_limit)).alias("fixed_alarms"),
        F.sum("is_noise").cast("long").alias("noise_flags"),
        F.sum("is_true_anomaly").cast("long").alias("true_anomaly_flags"))
    return agg.withColumn("unflagged_alarms",
                          F.col("fixed_alarms") - F.col("noise_flags") - F.col("true_anomaly_flags"))


def flagged_units(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wafer units with at least one flagged reading."""
    agg = score_readings(raw, cfg).groupBy("wafer_id_unit_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("is_noise").cast("long").alias("noise_flags"),
        F.sum("is_true_anomaly").cast("long").alias("true_anomaly_flags"),
        F.sum("is_suspect").cast("long").alias("suspect_flags"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return agg.where((F.col("noise_flags") + F.col("true_anomaly_flags") + F.col("suspect_flags")) > 0)


def blind_spot_readings(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: readings whose frame lacks a full set of voltages."""
    scored = score_readings(raw, cfg, frame_count=True)
    agg = scored.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("rolling_frame_values") < F.lit(cfg.preceding + 1)).alias("blind_readings"))
    return agg.withColumn("blind_share", F.col("blind_readings") / F.col("readings"))


def measure_z_scores(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rolling z-scores of voltage, current and temperature, each against its own frame."""
    clean = clean_readings(raw, cfg)
    frames = series_frames(clean, cfg, tiebreak=TIEBREAK)
    stats = [c for m in MEASURES for c in rolling_columns(frames, m, cfg)]
    own = frames.own(frames.df.select("*", *stats))
    return own.select("timestamp", "machine_id", "channel_id", *MEASURES,
                      *[z_score(F.col(m), F.col(f"{m}_avg"), F.col(f"{m}_std")).alias(f"z_{m}") for m in MEASURES])


# Reference SQL (DuckDB) for the analyses above, over the landing table.
_SCORED_ALL = SCORED_SQL_TEMPLATE.format(carry="pass_fail, anomaly_type,", source="raw_machine_logs")

ROW_COUNTS_SQL = """
SELECT 'raw_machine_logs' AS table_name, count(*) AS row_count FROM raw_machine_logs
UNION ALL SELECT 'fct_machine_metrics', count(*) FROM fct_machine_metrics
"""

LABEL_DISTRIBUTION_SQL = """
SELECT anomaly_type, count(*) AS readings FROM raw_machine_logs GROUP BY anomaly_type ORDER BY readings DESC
"""

DESCRIBE_MEASURES_SQL = " UNION ALL ".join(f"""
SELECT '{m}' AS measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS x FROM raw_machine_logs)
""" for m in MEASURES)

DUPLICATE_READINGS_SQL = """
SELECT *, count(*) AS copies FROM raw_machine_logs GROUP BY ALL HAVING count(*) >= 2
"""

SERIES_QUALITY_PROFILE_SQL = """
SELECT machine_id, channel_id, count(*) AS readings,
       min(CAST(timestamp AS TIMESTAMP)) AS first_ts, max(CAST(timestamp AS TIMESTAMP)) AS last_ts,
       count(*) FILTER (WHERE voltage IS NULL OR isnan(voltage)) AS null_voltage,
       count(*) FILTER (WHERE voltage = -99.0) AS disconnected_voltage,
       count(*) FILTER (WHERE temperature = -99.0) AS disconnected_temperature,
       count(*) FILTER (WHERE test_station IS NULL) AS null_station,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_machine_logs d
                   WHERE d.machine_id = r.machine_id AND d.channel_id = r.channel_id)) AS repeated_rows
FROM raw_machine_logs r GROUP BY machine_id, channel_id
"""

FIXED_THRESHOLD_ALARMS_SQL = """
SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, machine_id, test_station, channel_id, lot_id, voltage
FROM raw_machine_logs WHERE voltage > 8.0 AND NOT isnan(voltage)
"""

METRIC_KEY_COLLISIONS_SQL = """
WITH g AS (
  SELECT date_trunc('minute', CAST(timestamp AS TIMESTAMP)) AS m, machine_id, test_station, channel_id, lot_id,
         count(*) AS readings
  FROM raw_machine_logs GROUP BY ALL
), k AS (
  SELECT machine_id || channel_id || coalesce(test_station, 'NA') || coalesce(lot_id, 'NA')
         || strftime(m, '%Y-%m-%d %H:%M:%S') AS key, readings FROM g
)
SELECT md5(key) AS metric_pk, count(*) AS groups, sum(readings) AS readings
FROM k WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1
"""

_FLAG_SUMS_SQL = """count(*) AS readings, sum(is_noise) AS noise_flags, sum(is_true_anomaly) AS true_anomaly_flags,
       sum(is_suspect) AS suspect_flags, count(*) FILTER (WHERE is_noise + is_true_anomaly + is_suspect = 0) AS unflagged"""

FLAG_LABEL_AGREEMENT_SQL = f"SELECT anomaly_type, {_FLAG_SUMS_SQL} FROM ({_SCORED_ALL}) GROUP BY anomaly_type"

VERDICT_FLAG_AGREEMENT_SQL = f"SELECT pass_fail, {_FLAG_SUMS_SQL} FROM ({_SCORED_ALL}) GROUP BY pass_fail"

FIXED_VS_ROLLING_ALARMS_SQL = f"""
SELECT machine_id, count(*) AS readings, count(*) FILTER (WHERE voltage > 8.0) AS fixed_alarms,
       sum(is_noise) AS noise_flags, sum(is_true_anomaly) AS true_anomaly_flags,
       count(*) FILTER (WHERE voltage > 8.0) - sum(is_noise) - sum(is_true_anomaly) AS unflagged_alarms
FROM ({_SCORED_ALL}) GROUP BY machine_id
"""

FLAGGED_UNITS_SQL = f"""
SELECT wafer_id_unit_id, count(*) AS readings, sum(is_noise) AS noise_flags,
       sum(is_true_anomaly) AS true_anomaly_flags, sum(is_suspect) AS suspect_flags,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ({_SCORED_ALL}) GROUP BY wafer_id_unit_id HAVING sum(is_noise + is_true_anomaly + is_suspect) > 0
"""

BLIND_SPOT_READINGS_SQL = f"""
SELECT machine_id, channel_id, count(*) AS readings, count(*) FILTER (WHERE rolling_frame_values < 11) AS blind_readings,
       count(*) FILTER (WHERE rolling_frame_values < 11) / count(*) AS blind_share
FROM ({_SCORED_ALL}) GROUP BY machine_id, channel_id
"""

MEASURE_Z_SCORES_SQL = """
WITH c AS (
  SELECT CAST(timestamp AS TIMESTAMP) AS timestamp, machine_id, channel_id, test_station, lot_id,
         wafer_id_unit_id, test_duration_ms,
         CASE WHEN voltage = -99.0 OR isnan(voltage) THEN NULL ELSE voltage END AS voltage,
         CASE WHEN current = -99.0 OR isnan(current) THEN NULL ELSE current END AS current,
         CASE WHEN temperature = -99.0 OR isnan(temperature) THEN NULL ELSE temperature END AS temperature
  FROM raw_machine_logs
), r AS (
  SELECT *, avg(voltage) OVER w AS m_v, coalesce(stddev_samp(voltage) OVER w, 0.001) AS s_v,
            avg(current) OVER w AS m_c, coalesce(stddev_samp(current) OVER w, 0.001) AS s_c,
            avg(temperature) OVER w AS m_t, coalesce(stddev_samp(temperature) OVER w, 0.001) AS s_t
  FROM c WINDOW w AS (PARTITION BY machine_id, channel_id ORDER BY {order} ROWS BETWEEN 10 PRECEDING AND CURRENT ROW)
)
SELECT timestamp, machine_id, channel_id, voltage, current, temperature,
       CASE WHEN s_v = 0 THEN 0.0 ELSE (voltage - m_v) / s_v END AS z_voltage,
       CASE WHEN s_c = 0 THEN 0.0 ELSE (current - m_c) / s_c END AS z_current,
       CASE WHEN s_t = 0 THEN 0.0 ELSE (temperature - m_t) / s_t END AS z_temperature
FROM r
""".replace("{order}", SQL_ORDER)
