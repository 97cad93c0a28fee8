"""Named jobs over a table root.

Each job takes a Spark session and the folder holding the tables
(`<root>/<table>.parquet`) and returns a DataFrame. They are the entry
points a scheduler or a notebook calls.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chipguard.config import DEFAULT_CONFIG
from chipguard.operators import disconnects as _disconnects
from chipguard.operators import facts as _facts
from chipguard.operators import investigations as _investigations
from chipguard.operators import production as _production
from chipguard.operators import quality as _quality
from chipguard.operators import runs as _runs
from chipguard.operators import scoring as _scoring
from chipguard.plans import refresh as _refresh
from chipguard.plans import reports as _reports
from chipguard.sources import csv_export as _export
from chipguard.sources import csv_lines as _csv
from chipguard.sources import ingest as _ingest
from chipguard.sources.fact_store import FactStore
from chipguard.sources.tables import LATE_TABLE, read_facts, read_lines, read_raw
from chipguard.workspace import new_workspace

CFG = DEFAULT_CONFIG
_log = logging.getLogger("chipguard")


# Scoring and facts over the landing log.
def score_readings(spark: SparkSession, root: str) -> DataFrame:
    return _scoring.score_readings(read_raw(spark, root), CFG)


def minute_facts(spark: SparkSession, root: str) -> DataFrame:
    return _facts.minute_facts(_scoring.score_readings(read_raw(spark, root), CFG), CFG)


def hourly_facts(spark: SparkSession, root: str) -> DataFrame:
    return _facts.minute_facts(_scoring.score_readings(read_raw(spark, root), CFG), CFG, unit="hour")


def fact_conform_check(spark: SparkSession, root: str) -> DataFrame:
    return _facts.fact_violations(_facts.facts_unchecked(_scoring.score_readings(read_raw(spark, root), CFG), CFG))


def measure_z_scores(spark: SparkSession, root: str) -> DataFrame:
    return _quality.measure_z_scores(read_raw(spark, root), CFG)


def blind_spot_readings(spark: SparkSession, root: str) -> DataFrame:
    return _quality.blind_spot_readings(read_raw(spark, root), CFG)


def flagged_units(spark: SparkSession, root: str) -> DataFrame:
    return _quality.flagged_units(read_raw(spark, root), CFG)


def flag_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    return _quality.flag_label_agreement(read_raw(spark, root), CFG)


def verdict_flag_agreement(spark: SparkSession, root: str) -> DataFrame:
    return _quality.verdict_flag_agreement(read_raw(spark, root), CFG)


def fixed_vs_rolling_alarms(spark: SparkSession, root: str) -> DataFrame:
    return _quality.fixed_vs_rolling_alarms(read_raw(spark, root), CFG)


def fixed_threshold_alarms(spark: SparkSession, root: str) -> DataFrame:
    return _quality.fixed_threshold_alarms(read_raw(spark, root), 8.0, CFG)


def disconnect_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _runs.disconnect_episodes(read_raw(spark, root), CFG)


def high_voltage_runs(spark: SparkSession, root: str) -> DataFrame:
    return _runs.high_voltage_runs(read_raw(spark, root), CFG)


def metric_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return _quality.metric_key_collisions(read_raw(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return _quality.duplicate_readings(read_raw(spark, root))


def series_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return _quality.series_quality_profile(read_raw(spark, root), CFG)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _quality.label_distribution(read_raw(spark, root))


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    return _quality.describe_measures(read_raw(spark, root))


def landing_preview(spark: SparkSession, root: str) -> DataFrame:
    return _quality.landing_preview(read_raw(spark, root), 10)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _quality.row_counts(read_raw(spark, root), read_facts(spark, root))


# Reports over the stored fact table.
def fact_feed(spark: SparkSession, root: str) -> DataFrame:
    return _reports.fact_feed(read_facts(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return _reports.filter_options(read_facts(spark, root))


def dashboard_kpis(spark: SparkSession, root: str, machine: str | None = None, lot: str | None = None) -> DataFrame:
    return _reports.dashboard_kpis(read_facts(spark, root), machine=machine, lot=lot)


def voltage_trend(spark: SparkSession, root: str, machine: str | None = None, lot: str | None = None) -> DataFrame:
    return _reports.voltage_trend(read_facts(spark, root), machine=machine, lot=lot)


def anomaly_alerts(spark: SparkSession, root: str, machine: str | None = None, lot: str | None = None) -> DataFrame:
    return _reports.anomaly_alerts(read_facts(spark, root), machine=machine, lot=lot)


def suspect_review(spark: SparkSession, root: str, machine: str | None = None, lot: str | None = None) -> DataFrame:
    return _reports.suspect_review(read_facts(spark, root), machine=machine, lot=lot)


def anomaly_audit(spark: SparkSession, root: str) -> DataFrame:
    return _reports.anomaly_audit(read_facts(spark, root))


def noise_audit(spark: SparkSession, root: str) -> DataFrame:
    return _reports.noise_audit(read_facts(spark, root))


def machine_summary(spark: SparkSession, root: str) -> DataFrame:
    return _reports.machine_summary(read_facts(spark, root))


def lot_summary(spark: SparkSession, root: str) -> DataFrame:
    return _reports.lot_summary(read_facts(spark, root))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _reports.daily_kpis(read_facts(spark, root))


def kpis_by_machine_lot(spark: SparkSession, root: str) -> DataFrame:
    return _reports.kpis_by_machine_lot(read_facts(spark, root))


def top_noisy_series(spark: SparkSession, root: str) -> DataFrame:
    return _reports.top_noisy_series(read_facts(spark, root))


def version_mix_by_date(spark: SparkSession, root: str) -> DataFrame:
    return _reports.version_mix_by_date(read_facts(spark, root))


# Deliveries and landing.
def csv_delivery_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse delivered CSV lines, quarantine malformed ones and replace the
    landing table with the well-formed rows; returns the landing table."""
    ws = new_workspace(spark, "csv_delivery_ingest")
    result = _ingest.ingest_lines(spark, read_lines(spark, root), f"{ws}/landing", f"{ws}/quarantine")
    _log.info("loaded %d rows in %.2f s (%.0f rows/s)", result.load.rows, result.load.seconds,
              result.load.rows_per_sec)
    return result.landing


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _csv.quarantine(read_lines(spark, root))


def delivery_file_report(spark: SparkSession, root: str) -> DataFrame:
    return _csv.delivery_file_report(read_lines(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    return _csv.resent_files(read_lines(spark, root))


def landing_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the landing log as headed CSV files and read them back."""
    path = new_workspace(spark, "landing_csv_export") + "/csv"
    _export.export_csv(read_raw(spark, root), path)
    return _export.read_csv_export(spark, path)


def upsert_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date, how many fact keys of the late delivery would be inserted or updated."""
    source = _facts.minute_facts(_scoring.score_readings(read_raw(spark, root, LATE_TABLE), CFG), CFG)
    return _refresh.upsert_change_summary(source, read_facts(spark, root))


def rebuild_fact_history(spark: SparkSession, root: str) -> DataFrame:
    """Minute facts over the log, the late delivery and the delivered CSV files together, each reading counted once."""
    ws = new_workspace(spark, "rebuild_fact_history")
    lines = _ingest.ingest_lines(spark, read_lines(spark, root), f"{ws}/lines", f"{ws}/quarantine")
    store = FactStore(spark, f"{ws}/fct_machine_metrics")
    _refresh.rebuild_facts(spark, [read_raw(spark, root), read_raw(spark, root, LATE_TABLE), lines.landing],
                           f"{ws}/merged_log", store, CFG)
    return store.read()


# Follow-up of flagged readings.
def lot_yield_correction(spark: SparkSession, root: str) -> DataFrame:
    return _investigations.lot_yield_correction(read_raw(spark, root), CFG)


def fault_commonality(spark: SparkSession, root: str) -> DataFrame:
    return _investigations.fault_commonality(read_raw(spark, root), CFG)


def suspect_followup(spark: SparkSession, root: str) -> DataFrame:
    return _investigations.suspect_followup(read_raw(spark, root), CFG)


def disconnect_extent(spark: SparkSession, root: str) -> DataFrame:
    return _disconnects.disconnect_extent(read_raw(spark, root), CFG)


def machine_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return _production.machine_utilisation(read_raw(spark, root))


def part_average_testing(spark: SparkSession, root: str) -> DataFrame:
    return _production.part_average_testing(read_raw(spark, root), cfg=CFG)


def joint_signal_faults(spark: SparkSession, root: str) -> DataFrame:
    return _investigations.joint_signal_faults(read_raw(spark, root), cfg=CFG)


# Control-chart analytics.
def control_limits_phase1(spark: SparkSession, root: str) -> DataFrame:
    from chipguard.operators.limits import control_limits
    return control_limits(read_raw(spark, root), CFG)


def control_chart_phase2(spark: SparkSession, root: str) -> DataFrame:
    """Where the delivered CSV files break the run rules under the control limits of the landing log."""
    from chipguard.operators.control_chart import control_signals
    ws = new_workspace(spark, "control_chart_phase2")
    delivered = _ingest.ingest_lines(spark, read_lines(spark, root), f"{ws}/landing", f"{ws}/quarantine").landing
    return control_signals(_refresh.merge_deliveries(delivered), control_limits_phase1(spark, root), cfg=CFG)


def measurement_variance_study(spark: SparkSession, root: str) -> DataFrame:
    from chipguard.operators.variance import variance_study
    return variance_study(read_raw(spark, root), CFG)


def flag_threshold_tuning(spark: SparkSession, root: str) -> DataFrame:
    from chipguard.operators.tuning import threshold_grid
    return threshold_grid(read_raw(spark, root), CFG)


def rule_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """Which minute facts would change under the best limits. The new facts get a table of their own; the current ones stay."""
    from chipguard.operators.tuning import changed_facts, tuned_config
    raw = read_raw(spark, root)
    tuned, path = tuned_config(raw, CFG), f"{new_workspace(spark, 'rule_change_preview')}/proposed_facts"
    _facts.minute_facts(_scoring.score_readings(raw, tuned), tuned).write.parquet(path)
    _log.info("facts under z-score limit %s and voltage limit %s are in %s", tuned.z_limit, tuned.volt_limit, path)
    return changed_facts(minute_facts(spark, root), spark.read.parquet(path))


def approx_voltage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from chipguard.operators.sketches import voltage_quantiles
    return voltage_quantiles(read_raw(spark, root), CFG)


def approx_distinct_units(spark: SparkSession, root: str) -> DataFrame:
    from chipguard.operators.sketches import distinct_units
    return distinct_units(read_raw(spark, root))


def anomaly_label_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the landing log's labels, then label the late delivery."""
    from chipguard.operators.classifier import label_delivery, train_label_model
    model = train_label_model(read_raw(spark, root), CFG)
    return label_delivery(model, read_raw(spark, root, LATE_TABLE), CFG)
