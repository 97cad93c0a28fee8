"""How the variance study moves readings."""

from chipguard.operators.scoring import score_readings
from chipguard.operators.variance import unit_sums
from tests.rows import frame, series_rows


def test_a_unit_moves_once_for_all_its_measures(spark):
    sums = unit_sums(score_readings(frame(spark, series_rows([5.0, -99.0, 6.0]))))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan.split("Exchange")[0]
    found = {(r.wafer_id_unit_id, r.measure): (r.n, r.total, r.squares) for r in sums.collect()}
    assert found == {(f"WAF-00{i}", m): (1, x, 0.0) for i, v in ((0, 5.0), (2, 6.0)) for m, x in (("voltage", v), ("current", 1.2), ("temperature", 45.0))}
