"""Joint signal faults and the rebuilt fact history against plain versions."""

import os

import numpy as np
import pandas as pd
import pytest
from chipguard.plans import jobs
from chipguard.plans.refresh import merge_deliveries
from chipguard.sources.tables import read_raw
from tests.rows import frame, series_rows


def test_merged_deliveries_count_each_reading_once(spark):
    rows = series_rows([5.0, float("nan"), 6.0])
    same = [(r[0].replace(" ", "T"), *r[1:]) for r in rows]
    other = series_rows([5.0], lot="lot-1")
    assert merge_deliveries(frame(spark, rows), frame(spark, same + rows), frame(spark, other)).count() == 4


def test_rebuilt_history_counts_distinct_readings(spark, sf0001):
    facts = jobs.rebuild_fact_history(spark, sf0001)
    lines = jobs.csv_delivery_ingest(spark, sf0001)
    log = merge_deliveries(read_raw(spark, sf0001), read_raw(spark, sf0001, "late_raw_logs"), lines)
    assert facts.agg({"total_raw_points": "sum"}).first()[0] == log.count()
    assert facts.count() == facts.select("metric_pk").distinct().count() > 0
