"""Control limits, threshold grid, sketches and the label classifier against
brute-force versions or held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from chipguard.operators.limits import control_limits
from chipguard.operators.scoring import score_readings
from chipguard.operators.sketches import distinct_units, voltage_quantiles
from chipguard.operators.tuning import threshold_grid
from chipguard.sources.tables import read_raw
from tests.rows import frame, series_rows


def clean_voltages(root):
    t = pq.read_table(f"{root}/raw_machine_logs.parquet", columns=["machine_id", "channel_id", "voltage"]).to_pylist()
    per = defaultdict(list)
    for r in t:
        v = r["voltage"]
        per[(r["machine_id"], r["channel_id"])].append(None if v is None or math.isnan(v) or v == -99.0 else v)
    return per


def brute_limits(values):
    vals = np.array([v for v in values if v is not None])
    if len(vals) < 2:
        return (float(vals.mean()) if len(vals) else None, None, None, len(vals), 0)
    rounds = 0
    while True:
        m, s = vals.mean(), vals.std(ddof=1)
        rounds += 1
        keep = vals[np.abs(vals - m) <= 3 * s]
        removed = len(vals) - len(keep)
        vals = keep
        if removed == 0 or len(vals) < 2:
            return (m, m + 3 * s, m - 3 * s, len(vals), rounds)


def test_control_limits_brute_force(spark, sf001):
    per = clean_voltages(sf001)
    got = {(r.machine_id, r.channel_id): r for r in control_limits(read_raw(spark, sf001)).collect()}
    assert set(got) == set(per)
    for key, values in per.items():
        want = brute_limits(values)
        r = got[key]
        assert (r.readings_used, r.rounds) == (want[3], want[4]), key
        for a, b in zip((r.center_line, r.upper_limit, r.lower_limit), want[:3]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_control_limits_small_series(spark):
    rows = series_rows([5.0], machine="ONE") + series_rows([-99.0, -99.0], machine="NONE") + \
        series_rows([5.0] * 30 + [9.0], machine="OUT")
    got = {r.machine_id: r for r in control_limits(frame(spark, rows)).collect()}
    assert (got["ONE"].center_line, got["ONE"].upper_limit, got["ONE"].rounds) == (5.0, None, 0)
    assert (got["NONE"].center_line, got["NONE"].readings_used, got["NONE"].rounds) == (None, 0, 0)
    assert (got["OUT"].readings_used, got["OUT"].rounds, got["OUT"].upper_limit) == (30, 2, 5.0)


def test_quantile_rank_error(spark, sf001):
    per = clean_voltages(sf001)
    for r in voltage_quantiles(read_raw(spark, sf001)).collect():
        vals = sorted(v for v in per[(r.machine_id, r.channel_id)] if v is not None)
        n = len(vals)
        assert r.readings == n
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            if n == 0:
                assert got is None
                continue
            below = sum(1 for v in vals if v < got)
            at_or_below = sum(1 for v in vals if v <= got)
            assert got in vals
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_units_error_bound(spark, sf001):
    t = pq.read_table(f"{sf001}/raw_machine_logs.parquet", columns=["lot_id", "wafer_id_unit_id"]).to_pylist()
    exact, rows = defaultdict(set), defaultdict(int)
    for r in t:
        rows[r["lot_id"]] += 1
        if r["wafer_id_unit_id"] is not None:
            exact[r["lot_id"]].add(r["wafer_id_unit_id"])
    got = {r.lot_id: r for r in distinct_units(read_raw(spark, sf001)).collect()}
    assert set(got) == set(rows)
    for lot, r in got.items():
        n = len(exact[lot])
        assert r.readings == rows[lot]
        if n < 100:
            assert r.distinct_units == n
        else:
            assert abs(r.distinct_units - n) <= 0.05 * n


def test_distinct_units_large_lot(spark):
    from pyspark.sql import functions as F
    df = spark.range(0, 200000).select(F.lit("L").alias("lot_id"),
                                       F.concat(F.lit("WAF-"), (F.col("id") % 150000).cast("string")).alias("wafer_id_unit_id"))
    (r,) = distinct_units(df).collect()
    assert abs(r.distinct_units - 150000) <= 0.05 * 150000


def test_threshold_grid_brute_force(spark, sf001):
    raw = read_raw(spark, sf001)
    pdf = score_readings(raw, carry=("anomaly_type",)).where("anomaly_type IS NOT NULL").toPandas()
    grid = {(r.z_threshold, r.volt_limit): r for r in threshold_grid(raw).collect()}
    assert len(grid) == 20 and sum(r.best for r in grid.values()) == 1
    pos = pdf.anomaly_type.isin(["noise", "true_fail"])
    prev, nxt = pdf.prev_volt, pdf.next_volt
    neigh = ((prev < 7) & (nxt < 7)) | (prev >= 7) | (nxt >= 7)
    best = None
    for (zt, vl), r in grid.items():
        flagged = (pdf.z_score.abs() > zt) & (pdf.voltage > vl) & neigh
        tp, fp, fn = int((flagged & pos).sum()), int((flagged & ~pos).sum()), int((~flagged & pos).sum())
        assert (r.true_pos, r.false_pos, r.false_neg) == (tp, fp, fn)
        f1 = 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
        assert abs(r.f1 - f1) < 1e-12
        cand = (f1, zt, vl)
        best = cand if best is None or cand > best else best
    assert grid[(best[1], best[2])].best
