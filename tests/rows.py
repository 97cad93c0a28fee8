"""Small landing rows built by tests."""

import datetime as dt

from chipguard.schemas import RAW_SCHEMA

START = dt.datetime(2026, 6, 1, 8, 0, 0)


def series_rows(voltages, machine="M-1", channel="CH-01", station=None, lot="LOT-1", start=START,
                step_ms=100, temperature=45.0, duration=150, current=1.2):
    rows = []
    for i, v in enumerate(voltages):
        ts = start + dt.timedelta(milliseconds=step_ms * i)
        t = -99.0 if v == -99.0 else float(temperature)
        c = -99.0 if v == -99.0 else float(current)
        rows.append((ts.strftime("%Y-%m-%d %H:%M:%S.%f"), machine, station, channel, lot, f"WAF-{i:03d}",
                     float(v), c, t, duration, "PASS", "ERR-000", "normal"))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
