"""Machine use and outlying units on small logs made up for the test."""

import datetime as dt
from functools import partial

import pytest

from chipguard.operators import production
from chipguard.operators.production import machine_utilisation, part_average_testing
from tests.rows import frame, series_rows

START = dt.datetime(2026, 3, 8, 1, 30)


def test_overlapping_tests_count_once_and_are_cut_at_midnight(spark):
    late = dt.datetime(2026, 3, 7, 23, 59, 59)
    rows = (series_rows([5.0] * 3, machine="A", start=late, step_ms=500, duration=2000)
            + series_rows([5.0], machine="A", channel="CH-02", start=START, duration=7_200_000)
            + series_rows([5.0, 5.0], machine="B", start=START, duration=0)
            + series_rows([5.0], machine="B", start=START, duration=1000))
    found = {(r.machine_id, str(r.window_date)): r for r in machine_utilisation(frame(spark, rows + rows[:2])).collect()}
    assert {k: (r.busy_seconds, r.test_seconds) for k, r in found.items()} == {
        ("A", "2026-03-07"): (1.0, 1.5), ("A", "2026-03-08"): (2.0 + 7200, 4.5 + 7200), ("B", "2026-03-08"): (1.0, 1.0)}
    assert found["A", "2026-03-07"].utilisation == 1
    assert found["B", "2026-03-08"].utilisation == pytest.approx(1 / (3.5 * 3600))
    assert machine_utilisation(frame(spark, [])).count() == 0


def test_outlying_units_are_judged_by_their_own_lot(spark):
    usual = [5.0 + 0.01 * (i % 7) for i in range(40)]
    rows = series_rows([*usual, 6.5], lot="L1") + series_rows([v + 1.5 for v in usual], lot=None, machine="M-2")
    failed = [(*r[:10], "FAIL", *r[11:]) for r in series_rows([9.0], lot="L1", machine="M-3")]
    found = part_average_testing(frame(spark, rows + failed + rows[-3:])).collect()
    assert [(r.lot_id, r.wafer_id_unit_id, r.measure, r.readings, r.outliers, r.max_value) for r in found] == [
        ("L1", "WAF-040", "voltage", 1, 1, 6.5)]
    assert found[0].lower_limit < 5.0 < found[0].upper_limit < 6.5
    assert part_average_testing(frame(spark, [])).count() == 0


def test_readings_move_once_to_their_unit(spark, monkeypatch):
    monkeypatch.setattr(production, "distinct_rows", partial(production.distinct_rows, rows_per_task=10))
    found = part_average_testing(frame(spark, series_rows([5.0 + 0.01 * (i % 7) for i in range(40)])))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The limits go to the readings, and units are told apart and judged where their copies were counted.
    moves = [line for line in plan.splitlines() if "Exchange" in line and "wafer_id_unit_id" in line]
    assert "SortMergeJoin" not in plan and moves and all("REPARTITION_BY_NUM" in line for line in moves)


def test_more_tests_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(production, "TESTS_PER_TASK", 10)
    found = machine_utilisation(frame(spark, series_rows([5.0] * 95)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "hashpartitioning(machine_id" in line and ", 10), REPARTITION_BY_NUM" in line]
