"""Counting copies of landing rows."""

from chipguard.operators.quality import distinct_rows
from tests.rows import frame, series_rows


def test_rows_are_dealt_before_copies_are_counted(spark):
    log = series_rows([5.0, float("nan"), 0.0] * 20)
    minus_zero = [(*r[:6], -0.0, *r[7:]) for r in log[2::3]]
    found = distinct_rows(frame(spark, log + log[:30] + minus_zero), rows_per_task=10)
    # No task compares rows before they are dealt, and they move once.
    plan = found._jdf.queryExecution().executedPlan().toString()
    before, dealt = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in before and "HashAggregate" not in dealt and ", 11), REPARTITION_BY_NUM" in dealt
    assert sorted(r.copies for r in found.collect()) == sorted([2] * 20 + [1] * 10 + [3] * 10 + [2] * 10 + [1] * 10)
