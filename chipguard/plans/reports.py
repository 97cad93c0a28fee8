"""Reports served from the stored fact table.

Each report is a function from the fact DataFrame to a DataFrame, so that
a machine or lot filter reaches the Parquet scan and the aggregates run
distributed. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chipguard.functions.rounding import exact_mean_parts, exact_mean_value

REPORT_COLUMNS = [
    "window_timestamp", "machine_id", "test_station", "channel_id", "lot_id",
    "avg_voltage", "max_voltage", "avg_current", "avg_temperature", "total_raw_points",
    "is_noise_intercepted", "is_true_anomaly_triggered", "is_fn_suspect_flagged",
]

# Savings model of the dashboard: each intercepted noise reading avoids a
# false stop with this probability of scrapping a unit of this cost (NT$).
SCRAP_RATE = 0.02
UNIT_COST = 50000


def filter_facts(fact: DataFrame, machine: str | None = None, lot: str | None = None) -> DataFrame:
    """Optional exact-match filters on machine and lot, combined with AND."""
    if machine is not None:
        fact = fact.where(F.col("machine_id") == F.lit(machine))
    if lot is not None:
        fact = fact.where(F.col("lot_id") == F.lit(lot))
    return fact


def fact_feed(fact: DataFrame) -> DataFrame:
    """The 13 reporting columns, newest minute first."""
    return fact.select(*REPORT_COLUMNS).orderBy(F.desc("window_timestamp"))


def filter_options(fact: DataFrame) -> DataFrame:
    """Machines and lots of the whole table, most recently seen first."""
    def one(col: str, order: int) -> DataFrame:
        return fact.groupBy(F.col(col).alias("value")).agg(
            F.max("window_timestamp").alias("last_seen")).select(
            F.lit(col).alias("option"), "value", "last_seen", F.lit(order).alias("_o"))
    both = one("machine_id", 0).unionByName(one("lot_id", 1))
    return both.orderBy("_o", F.desc("last_seen"), F.asc("value")).drop("_o")


def savings(noise: F.Column) -> F.Column:
    """Noise readings times scrap rate times unit cost, in double, truncated."""
    return (noise.cast("double") * F.lit(SCRAP_RATE) * F.lit(float(UNIT_COST))).cast("long")


def kpi_aggregates() -> list:
    return [
        F.coalesce(F.sum("is_noise_intercepted"), F.lit(0)).cast("long").alias("total_noise"),
        F.coalesce(F.sum("is_true_anomaly_triggered"), F.lit(0)).cast("long").alias("total_true_anomalies"),
        F.coalesce(F.sum("is_fn_suspect_flagged"), F.lit(0)).cast("long").alias("total_suspects"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("is_true_anomaly_triggered") > 0).alias("anomaly_rows"),
        F.count_if(F.col("is_fn_suspect_flagged") > 0).alias("suspect_rows"),
    ]


KPI_COLUMNS = ["total_noise", "total_true_anomalies", "total_suspects", "fact_rows",
               "noise_reduction_rate", "estimated_savings", "anomaly_rows", "suspect_rows"]


def finish_kpis(agg: DataFrame) -> DataFrame:
    rate = F.col("total_noise").cast("double") / F.greatest(F.col("fact_rows"), F.lit(1)) * F.lit(100.0)
    return agg.select(
        "total_noise", "total_true_anomalies", "total_suspects", F.col("fact_rows").cast("long"),
        rate.alias("noise_reduction_rate"), savings(F.col("total_noise")).alias("estimated_savings"),
        F.col("anomaly_rows").cast("long"), F.col("suspect_rows").cast("long"))


def dashboard_kpis(fact: DataFrame, machine: str | None = None, lot: str | None = None) -> DataFrame:
    """Exactly one row of governance figures for the selection, zeros if empty."""
    return finish_kpis(filter_facts(fact, machine, lot).agg(*kpi_aggregates()))


def voltage_trend(fact: DataFrame, machine: str | None = None, lot: str | None = None) -> DataFrame:
    """Mean and peak voltage as two series, one point per fact row, oldest first."""
    sel = filter_facts(fact, machine, lot).select("window_timestamp", "avg_voltage", "max_voltage")
    long = sel.unpivot("window_timestamp", ["avg_voltage", "max_voltage"], "variable", "value")
    return long.orderBy("window_timestamp")


def anomaly_alerts(fact: DataFrame, machine: str | None = None, lot: str | None = None) -> DataFrame:
    """Fact rows with a true anomaly, newest first (the alert panel)."""
    return (filter_facts(fact, machine, lot).where(F.col("is_true_anomaly_triggered") > 0)
            .select("window_timestamp", "machine_id", "test_station", "channel_id",
                    "is_true_anomaly_triggered", "avg_temperature")
            .orderBy(F.desc("window_timestamp")))


def suspect_review(fact: DataFrame, machine: str | None = None, lot: str | None = None) -> DataFrame:
    """Fact rows with suspected missed faults, newest first."""
    return (filter_facts(fact, machine, lot).where(F.col("is_fn_suspect_flagged") > 0)
            .select("window_timestamp", "machine_id", "channel_id", "lot_id", "avg_voltage",
                    "avg_temperature", "is_fn_suspect_flagged")
            .orderBy(F.desc("window_timestamp")))


def anomaly_audit(fact: DataFrame) -> DataFrame:
    """Every fact row with a true anomaly, oldest first."""
    return (fact.where(F.col("is_true_anomaly_triggered") > 0)
            .select("window_timestamp", "machine_id", "test_station", "channel_id", "lot_id",
                    "avg_voltage", "max_voltage", "avg_temperature", "is_true_anomaly_triggered")
            .orderBy("window_timestamp"))


def noise_audit(fact: DataFrame) -> DataFrame:
    """Every fact row in which noise was intercepted, oldest first."""
    return (fact.where(F.col("is_noise_intercepted") > 0)
            .select("window_timestamp", "machine_id", "channel_id", "lot_id", "is_noise_intercepted",
                    "avg_voltage", "max_voltage")
            .orderBy("window_timestamp"))


def machine_summary(fact: DataFrame) -> DataFrame:
    """Per machine: point and flag totals, and the unweighted mean of the
    minute means (exact, 3 decimals)."""
    agg = fact.groupBy("machine_id").agg(
        F.sum("total_raw_points").cast("long").alias("total_raw_points"),
        F.sum("is_noise_intercepted").cast("long").alias("noise_intercepted"),
        F.sum("is_true_anomaly_triggered").cast("long").alias("true_anomaly_triggered"),
        F.sum("is_fn_suspect_flagged").cast("long").alias("fn_suspect_flagged"),
        *exact_mean_parts(F.col("avg_voltage"), "avg_clean_voltage"),
    )
    return agg.select("machine_id", "total_raw_points", "noise_intercepted", "true_anomaly_triggered",
                      "fn_suspect_flagged",
                      exact_mean_value("avg_clean_voltage", 3).cast("decimal(8,3)").alias("avg_clean_voltage")
                      ).orderBy("machine_id")


def lot_summary(fact: DataFrame) -> DataFrame:
    """Per lot: machines, fact rows, point and flag totals and the minute span."""
    return fact.groupBy("lot_id").agg(
        F.countDistinct("machine_id").alias("machines"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_raw_points").cast("long").alias("total_raw_points"),
        F.sum("is_noise_intercepted").cast("long").alias("noise_intercepted"),
        F.sum("is_true_anomaly_triggered").cast("long").alias("true_anomaly_triggered"),
        F.sum("is_fn_suspect_flagged").cast("long").alias("fn_suspect_flagged"),
        F.min("window_timestamp").alias("first_minute"),
        F.max("window_timestamp").alias("last_minute"),
    )


def _grouped_kpis(fact: DataFrame, keys: list) -> DataFrame:
    agg = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("is_noise_intercepted").cast("long").alias("total_noise"),
        F.sum("is_true_anomaly_triggered").cast("long").alias("total_true_anomalies"),
        F.sum("is_fn_suspect_flagged").cast("long").alias("total_suspects"),
    )
    return agg.select(
        *agg.columns[:len(keys)], "fact_rows", "total_noise", "total_true_anomalies", "total_suspects",
        (F.col("total_noise").cast("double") / F.col("fact_rows") * F.lit(100.0)).alias("noise_reduction_rate"),
        savings(F.col("total_noise")).alias("estimated_savings"))


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Governance figures per calendar date of the minute."""
    return _grouped_kpis(fact, [F.to_date("window_timestamp").alias("window_date")]).orderBy("window_date")


def kpis_by_machine_lot(fact: DataFrame) -> DataFrame:
    """Governance figures for every machine and lot pair in one pass."""
    return _grouped_kpis(fact, ["machine_id", "lot_id"])


def top_noisy_series(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k series with the most intercepted noise, ranked 1..k."""
    per = fact.groupBy("machine_id", "channel_id").agg(
        F.sum("is_noise_intercepted").cast("long").alias("noise"),
        F.count(F.lit(1)).alias("fact_rows"))
    order = [F.desc("noise"), F.asc("machine_id"), F.asc("channel_id")]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "machine_id", "channel_id", "noise", "fact_rows").orderBy("rank")


def version_mix_by_date(fact: DataFrame) -> DataFrame:
    """Fact rows and points per date and first-writing pipeline version."""
    return fact.groupBy(F.to_date("window_timestamp").alias("window_date"), "data_pipeline_version").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_raw_points").cast("long").alias("points"),
    ).orderBy("window_date", "data_pipeline_version")


# Reference SQL (DuckDB) for the reports, over the stored fact table.
FACT_FEED_SQL = """
SELECT window_timestamp, machine_id, test_station, channel_id, lot_id, avg_voltage, max_voltage,
       avg_current, avg_temperature, total_raw_points, is_noise_intercepted,
       is_true_anomaly_triggered, is_fn_suspect_flagged
FROM fct_machine_metrics ORDER BY window_timestamp DESC
"""

FILTER_OPTIONS_SQL = """
SELECT option, value, last_seen FROM (
  SELECT 'machine_id' AS option, machine_id AS value, max(window_timestamp) AS last_seen, 0 AS o
  FROM fct_machine_metrics GROUP BY machine_id
  UNION ALL
  SELECT 'lot_id', lot_id, max(window_timestamp), 1 FROM fct_machine_metrics GROUP BY lot_id
) ORDER BY o, last_seen DESC, value
"""

DASHBOARD_KPIS_SQL = """
SELECT CAST(coalesce(sum(is_noise_intercepted), 0) AS BIGINT) AS total_noise,
       CAST(coalesce(sum(is_true_anomaly_triggered), 0) AS BIGINT) AS total_true_anomalies,
       CAST(coalesce(sum(is_fn_suspect_flagged), 0) AS BIGINT) AS total_suspects,
       count(*) AS fact_rows,
       CAST(coalesce(sum(is_noise_intercepted), 0) AS DOUBLE) / greatest(count(*), 1) * 100 AS noise_reduction_rate,
       CAST(trunc(CAST(coalesce(sum(is_noise_intercepted), 0) AS DOUBLE) * 0.02 * 50000) AS BIGINT) AS estimated_savings,
       count(*) FILTER (WHERE is_true_anomaly_triggered > 0) AS anomaly_rows,
       count(*) FILTER (WHERE is_fn_suspect_flagged > 0) AS suspect_rows
FROM fct_machine_metrics
"""

VOLTAGE_TREND_SQL = """
SELECT window_timestamp, 'avg_voltage' AS variable, avg_voltage AS value FROM fct_machine_metrics
UNION ALL
SELECT window_timestamp, 'max_voltage', max_voltage FROM fct_machine_metrics
ORDER BY window_timestamp
"""

ANOMALY_ALERTS_SQL = """
SELECT window_timestamp, machine_id, test_station, channel_id, is_true_anomaly_triggered, avg_temperature
FROM fct_machine_metrics WHERE is_true_anomaly_triggered > 0 ORDER BY window_timestamp DESC
"""

SUSPECT_REVIEW_SQL = """
SELECT window_timestamp, machine_id, channel_id, lot_id, avg_voltage, avg_temperature, is_fn_suspect_flagged
FROM fct_machine_metrics WHERE is_fn_suspect_flagged > 0 ORDER BY window_timestamp DESC
"""

ANOMALY_AUDIT_SQL = """
SELECT window_timestamp, machine_id, test_station, channel_id, lot_id, avg_voltage, max_voltage,
       avg_temperature, is_true_anomaly_triggered
FROM fct_machine_metrics WHERE is_true_anomaly_triggered > 0 ORDER BY window_timestamp
"""

NOISE_AUDIT_SQL = """
SELECT window_timestamp, machine_id, channel_id, lot_id, is_noise_intercepted, avg_voltage, max_voltage
FROM fct_machine_metrics WHERE is_noise_intercepted > 0 ORDER BY window_timestamp
"""

MACHINE_SUMMARY_SQL = """
WITH g AS (
  SELECT machine_id, sum(total_raw_points) AS total_raw_points, sum(is_noise_intercepted) AS noise_intercepted,
         sum(is_true_anomaly_triggered) AS true_anomaly_triggered, sum(is_fn_suspect_flagged) AS fn_suspect_flagged,
         sum(CAST(avg_voltage * 1000 AS BIGINT)) AS s, count(avg_voltage) AS n
  FROM fct_machine_metrics GROUP BY machine_id
)
SELECT machine_id, CAST(total_raw_points AS BIGINT) AS total_raw_points, CAST(noise_intercepted AS BIGINT) AS noise_intercepted,
       CAST(true_anomaly_triggered AS BIGINT) AS true_anomaly_triggered, CAST(fn_suspect_flagged AS BIGINT) AS fn_suspect_flagged,
       CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END / 1000 AS DECIMAL(8,3)) AS avg_clean_voltage
FROM g ORDER BY machine_id
"""

LOT_SUMMARY_SQL = """
SELECT lot_id, count(DISTINCT machine_id) AS machines, count(*) AS fact_rows,
       CAST(sum(total_raw_points) AS BIGINT) AS total_raw_points,
       CAST(sum(is_noise_intercepted) AS BIGINT) AS noise_intercepted,
       CAST(sum(is_true_anomaly_triggered) AS BIGINT) AS true_anomaly_triggered,
       CAST(sum(is_fn_suspect_flagged) AS BIGINT) AS fn_suspect_flagged,
       min(window_timestamp) AS first_minute, max(window_timestamp) AS last_minute
FROM fct_machine_metrics GROUP BY lot_id
"""

DAILY_KPIS_SQL = """
SELECT CAST(window_timestamp AS DATE) AS window_date, count(*) AS fact_rows,
       CAST(sum(is_noise_intercepted) AS BIGINT) AS total_noise,
       CAST(sum(is_true_anomaly_triggered) AS BIGINT) AS total_true_anomalies,
       CAST(sum(is_fn_suspect_flagged) AS BIGINT) AS total_suspects,
       CAST(sum(is_noise_intercepted) AS DOUBLE) / count(*) * 100 AS noise_reduction_rate,
       CAST(trunc(CAST(sum(is_noise_intercepted) AS DOUBLE) * 0.02 * 50000) AS BIGINT) AS estimated_savings
FROM fct_machine_metrics GROUP BY 1 ORDER BY 1
"""

KPIS_BY_MACHINE_LOT_SQL = """
SELECT machine_id, lot_id, count(*) AS fact_rows,
       CAST(sum(is_noise_intercepted) AS BIGINT) AS total_noise,
       CAST(sum(is_true_anomaly_triggered) AS BIGINT) AS total_true_anomalies,
       CAST(sum(is_fn_suspect_flagged) AS BIGINT) AS total_suspects,
       CAST(sum(is_noise_intercepted) AS DOUBLE) / count(*) * 100 AS noise_reduction_rate,
       CAST(trunc(CAST(sum(is_noise_intercepted) AS DOUBLE) * 0.02 * 50000) AS BIGINT) AS estimated_savings
FROM fct_machine_metrics GROUP BY machine_id, lot_id
"""

TOP_NOISY_SERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY noise DESC, machine_id, channel_id) AS INTEGER) AS rank,
       machine_id, channel_id, noise, fact_rows
FROM (SELECT machine_id, channel_id, CAST(sum(is_noise_intercepted) AS BIGINT) AS noise, count(*) AS fact_rows
      FROM fct_machine_metrics GROUP BY machine_id, channel_id)
ORDER BY rank LIMIT 10
"""

VERSION_MIX_BY_DATE_SQL = """
SELECT CAST(window_timestamp AS DATE) AS window_date, data_pipeline_version, count(*) AS fact_rows,
       CAST(sum(total_raw_points) AS BIGINT) AS points
FROM fct_machine_metrics GROUP BY 1, 2 ORDER BY 1, 2
"""
