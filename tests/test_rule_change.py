"""The preview of new limits equals two plain runs of the fact SQL, and lists nothing else."""

import pytest

from chipguard.config import DEFAULT_CONFIG
from chipguard.operators import facts, scoring
from chipguard.operators.tuning import changed_facts
from chipguard.plans import jobs
from chipguard.sources.tables import read_raw
from tests.oracle import assert_same

FACTS_SQL = facts.MINUTE_FACTS_SQL_TEMPLATE.format(
    scored=scoring.SCORED_SQL_TEMPLATE.format(carry="", source="raw_machine_logs"), unit="minute")


def preview_sql(z: float, volt: float) -> str:
    new = FACTS_SQL.replace("abs(z_score) > 3.0", f"abs(z_score) > {z}").replace("voltage > 8.0", f"voltage > {volt}")
    return f"""
    SELECT o.metric_pk, o.window_timestamp, o.machine_id, o.test_station, o.channel_id, o.lot_id,
           o.avg_voltage AS old_avg_voltage, n.avg_voltage AS new_avg_voltage,
           o.is_noise_intercepted AS old_noise, n.is_noise_intercepted AS new_noise,
           o.is_true_anomaly_triggered AS old_true_anomalies, n.is_true_anomaly_triggered AS new_true_anomalies
    FROM ({FACTS_SQL}) o JOIN ({new}) n USING (metric_pk)
    WHERE (o.avg_voltage, o.is_noise_intercepted, o.is_true_anomaly_triggered)
          IS DISTINCT FROM (n.avg_voltage, n.is_noise_intercepted, n.is_true_anomaly_triggered)"""


def test_preview_uses_the_best_limits(spark, sf001):
    best = jobs.flag_threshold_tuning(spark, sf001).where("best").first()
    assert_same(jobs.rule_change_preview(spark, sf001), sf001, preview_sql(best.z_threshold, best.volt_limit))


@pytest.mark.parametrize("z, volt", [(2.0, 7.0), (3.0, 8.0)])
def test_changed_facts_for_given_limits(spark, sf001, z, volt):
    raw, new = read_raw(spark, sf001), DEFAULT_CONFIG.with_(z_limit=z, volt_limit=volt)
    old_facts, new_facts = (facts.minute_facts(scoring.score_readings(raw, c), c) for c in (DEFAULT_CONFIG, new))
    found = assert_same(changed_facts(old_facts, new_facts), sf001, preview_sql(z, volt))
    assert (found > 0) == ((z, volt) != (3.0, 8.0))
