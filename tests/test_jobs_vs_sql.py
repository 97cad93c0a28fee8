"""Each named job equals its reference SQL run by DuckDB on the same tables."""

import pytest

from chipguard.operators import disconnects, facts, production, quality, scoring, variance
from chipguard.plans import jobs, reports
from tests.oracle import assert_same

MINUTE_SQL = facts.MINUTE_FACTS_SQL_TEMPLATE.format(
    scored=scoring.SCORED_SQL_TEMPLATE.format(carry="", source="raw_machine_logs"), unit="minute")
HOUR_SQL = facts.MINUTE_FACTS_SQL_TEMPLATE.format(
    scored=scoring.SCORED_SQL_TEMPLATE.format(carry="", source="raw_machine_logs"), unit="hour")

CASES = {
    "score_readings": (jobs.score_readings, scoring.SCORE_READINGS_SQL, ()),
    "minute_facts": (jobs.minute_facts, MINUTE_SQL, ("updated_at",)),
    "hourly_facts": (jobs.hourly_facts, HOUR_SQL, ("updated_at",)),
    "measure_z_scores": (jobs.measure_z_scores, quality.MEASURE_Z_SCORES_SQL, ()),
    "blind_spot_readings": (jobs.blind_spot_readings, quality.BLIND_SPOT_READINGS_SQL, ()),
    "flagged_units": (jobs.flagged_units, quality.FLAGGED_UNITS_SQL, ()),
    "flag_label_agreement": (jobs.flag_label_agreement, quality.FLAG_LABEL_AGREEMENT_SQL, ()),
    "verdict_flag_agreement": (jobs.verdict_flag_agreement, quality.VERDICT_FLAG_AGREEMENT_SQL, ()),
    "fixed_vs_rolling_alarms": (jobs.fixed_vs_rolling_alarms, quality.FIXED_VS_ROLLING_ALARMS_SQL, ()),
    "fixed_threshold_alarms": (jobs.fixed_threshold_alarms, quality.FIXED_THRESHOLD_ALARMS_SQL, ()),
    "metric_key_collisions": (jobs.metric_key_collisions, quality.METRIC_KEY_COLLISIONS_SQL, ()),
    "duplicate_readings": (jobs.duplicate_readings, quality.DUPLICATE_READINGS_SQL, ()),
    "series_quality_profile": (jobs.series_quality_profile, quality.SERIES_QUALITY_PROFILE_SQL, ()),
    "label_distribution": (jobs.label_distribution, quality.LABEL_DISTRIBUTION_SQL, ()),
    "describe_measures": (jobs.describe_measures, quality.DESCRIBE_MEASURES_SQL, ()),
    "row_counts": (jobs.row_counts, quality.ROW_COUNTS_SQL, ()),
    "fact_feed": (jobs.fact_feed, reports.FACT_FEED_SQL, ()),
    "filter_options": (jobs.filter_options, reports.FILTER_OPTIONS_SQL, ()),
    "dashboard_kpis": (jobs.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, ()),
    "voltage_trend": (jobs.voltage_trend, reports.VOLTAGE_TREND_SQL, ()),
    "anomaly_alerts": (jobs.anomaly_alerts, reports.ANOMALY_ALERTS_SQL, ()),
    "suspect_review": (jobs.suspect_review, reports.SUSPECT_REVIEW_SQL, ()),
    "anomaly_audit": (jobs.anomaly_audit, reports.ANOMALY_AUDIT_SQL, ()),
    "noise_audit": (jobs.noise_audit, reports.NOISE_AUDIT_SQL, ()),
    "machine_summary": (jobs.machine_summary, reports.MACHINE_SUMMARY_SQL, ()),
    "lot_summary": (jobs.lot_summary, reports.LOT_SUMMARY_SQL, ()),
    "daily_kpis": (jobs.daily_kpis, reports.DAILY_KPIS_SQL, ()),
    "kpis_by_machine_lot": (jobs.kpis_by_machine_lot, reports.KPIS_BY_MACHINE_LOT_SQL, ()),
    "top_noisy_series": (jobs.top_noisy_series, reports.TOP_NOISY_SERIES_SQL, ()),
    "version_mix_by_date": (jobs.version_mix_by_date, reports.VERSION_MIX_BY_DATE_SQL, ()),
    "disconnect_extent": (jobs.disconnect_extent, disconnects.DISCONNECT_EXTENT_SQL, ()),
    "machine_utilisation": (jobs.machine_utilisation, production.MACHINE_UTILISATION_SQL, ()),
    "part_average_testing": (jobs.part_average_testing, production.PART_AVERAGE_TESTING_SQL, ()),
    "measurement_variance_study": (jobs.measurement_variance_study, variance.VARIANCE_STUDY_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql, drop = CASES[name]
    assert_same(job(spark, root), root, sql, drop=drop)
