"""Run rules under fixed limits, compared with a plain scan of each series. The readings are made up for the test."""

import datetime as dt
import random
from itertools import groupby

from chipguard.config import DEFAULT_CONFIG
from chipguard.operators.control_chart import RUN_RULES, control_signals
from tests.rows import START, frame, series_rows

LIMITS = "machine_id string, channel_id string, center_line double, upper_limit double, lower_limit double"


def plain_runs(series, voltages, centre, deviation):
    points = [(START + dt.timedelta(milliseconds=100 * i), (v - centre) / deviation) for i, v in enumerate(voltages) if v != -99.0]
    for rule in RUN_RULES:
        on = []
        for i in range(len(points)):
            last = [z for _, z in points[max(0, i - rule.span + 1):i + 1]]
            on.append(max(sum(z > rule.deviations for z in last), sum(z < -rule.deviations for z in last)) >= rule.hits)
        for signal, run in groupby(range(len(points)), key=lambda i: on[i]):
            if signal:
                run = list(run)
                yield (*series, rule.number, points[run[0]][0], points[run[-1]][0], len(run))


def test_signals_equal_a_plain_scan(spark):
    rng = random.Random(5)
    wander = [5 + 0.1 * rng.gauss(0, 1) + 0.15 * (i // 40 % 3 - 1) for i in range(400)]
    wander[50:53] = [-99.0] * 3
    series = {("A", "CH-01"): wander, ("A", "CH-02"): [5.05] * 30, ("B", "CH-01"): [5.0] * 20, ("C", "CH-01"): [9.0] * 9, ("D", "CH-01"): [9.0] * 9}
    rows = [r for (m, c), v in series.items() for r in series_rows(v, machine=m, channel=c)]
    # C has limits of no width, D has none.
    limits = spark.createDataFrame([("A", "CH-01", 5.0, 5.3, 4.7), ("A", "CH-02", 5.0, 5.3, 4.7), ("B", "CH-01", 5.0, 5.3, 4.7),
                                    ("C", "CH-01", 5.0, 5.0, 5.0), ("D", "CH-01", 5.0, None, None)], LIMITS)
    want = sorted(run for s in [("A", "CH-01"), ("A", "CH-02"), ("B", "CH-01")] for run in plain_runs(s, series[s], 5.0, 0.1))
    assert {r[2] for r in want} == {1, 2, 3, 4}
    # Small chunks cut runs and frames; the result must not change.
    for cfg in (DEFAULT_CONFIG, DEFAULT_CONFIG.with_(chunk_rows=16), DEFAULT_CONFIG.with_(chunk_rows=None)):
        found = control_signals(frame(spark, rows), limits, cfg=cfg)
        assert sorted(tuple(r) for r in found.select("machine_id", "channel_id", "rule", "start_ts", "end_ts", "points").collect()) == want
    assert control_signals(frame(spark, []), limits).count() == 0
