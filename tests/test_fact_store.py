"""Minute facts and upserts into the date-partitioned store."""

import datetime as dt
import os
import shutil
import tempfile
import time

import pytest

from chipguard.operators.facts import facts_unchecked, fact_violations, minute_facts
from chipguard.operators.scoring import score_readings
from chipguard.plans import reports
from tests.rows import frame, series_rows

KEY = "b5eb68dd26c3f9af60ed7ebf32261d3a"


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def facts_of(spark, rows, now=None):
    return minute_facts(score_readings(frame(spark, rows)), now=now)


def test_key_text_and_null_station(spark):
    r = facts_of(spark, series_rows([5] * 10 + [9])).collect()
    assert [x.metric_pk for x in r] == [KEY]


def test_violation_counts(spark):
    rows = (series_rows([5], machine="A1", channel="2") + series_rows([5], machine="A", channel="12")
            + series_rows([5], temperature=1000.0, machine="T") + series_rows([5], lot="L" * 51, machine="L"))
    got = {r.check: (r.rows, r.ok) for r in fact_violations(facts_unchecked(score_readings(frame(spark, rows)))).collect()}
    assert got == {"null_key": (0, True), "duplicate_key": (2, False), "long_text": (1, False),
                   "voltage_overflow": (0, True), "temperature_overflow": (1, False), "total": (4, False)}


@pytest.mark.parametrize("value", [1e33, 1e300, float("inf"), float("-inf")])
def test_huge_and_infinite_values_are_counted(spark, value):
    rows = series_rows([value], machine="V") + series_rows([5, 5], current=value, machine="C") + series_rows([5], temperature=value, machine="T")
    facts = facts_unchecked(score_readings(frame(spark, rows + series_rows([5]))))
    got = {r.check: r.rows for r in fact_violations(facts).collect()}
    assert (got["voltage_overflow"], got["temperature_overflow"], got["total"]) == (2, 1, 4)


def test_counting_bad_facts_fails(spark):
    with pytest.raises(Exception, match="temperature_overflow"):
        facts_of(spark, series_rows([5], temperature=1000.0)).count()
    with pytest.raises(Exception, match="duplicate_key"):
        facts_of(spark, series_rows([5], machine="A1", channel="2") + series_rows([5], machine="A", channel="12")).count()


def test_rounding_tie_and_daylight_saving(spark):
    r = facts_of(spark, series_rows([5.000, 5.001])).collect()[0]
    assert str(r.avg_voltage) == "5.001"
    rows = series_rows([5], start=dt.datetime(2026, 3, 8, 2, 30, 10))
    r = facts_of(spark, rows).collect()[0]
    assert r.window_timestamp == dt.datetime(2026, 3, 8, 2, 30)
    import hashlib
    assert r.metric_pk == hashlib.md5(b"M-1CH-01NALOT-12026-03-08 02:30:00").hexdigest()


def test_kpis_and_empty_filter(spark):
    from chipguard.schemas import FACT_SCHEMA
    base = [("k1", dt.datetime(2026, 6, 1), "M", None, "C", "L", None, None, None, None, 1, 20, 0, 0, "v", None),
            ("k2", dt.datetime(2026, 6, 1), "M", None, "C", "L", None, None, None, None, 1, 9, 1, 0, "v", None)]
    fact = spark.createDataFrame(base, FACT_SCHEMA)
    k = reports.dashboard_kpis(fact).collect()[0]
    assert k.noise_reduction_rate == 1450.0 and k.estimated_savings == 28999
    z = reports.dashboard_kpis(fact, machine="nope").collect()[0]
    assert tuple(z) == (0, 0, 0, 0, 0.0, 0, 0, 0)
    assert reports.anomaly_alerts(fact, machine="nope").count() == 0
