"""Values at the edge of what the log may hold."""

import numpy as np
import pytest

from chipguard.functions.rounding import exact_mean_parts, exact_mean_value
from chipguard.operators.limits import control_limits
from chipguard.operators.quality import describe_measures, exact_quantiles
from chipguard.operators.sketches import distinct_units
from chipguard.plans import jobs
from chipguard.sources.csv_export import export_csv, read_csv_export
from chipguard.workspace import new_workspace
from tests.rows import frame, series_rows


def test_export_keeps_blanks_quotes_commas_and_line_breaks(spark):
    odd = ["ST-B ", " ST-A", 'a "quoted" one', "a,b", "two\nlines", "ST-A"]
    rows = [series_rows([5.0 + i], station=s, machine=f"M-{i}")[0] for i, s in enumerate(odd)]
    path = new_workspace(spark, "export-test") + "/csv"
    export_csv(frame(spark, rows), path)
    assert sorted(map(tuple, read_csv_export(spark, path).collect())) == sorted(rows)


def test_export_bounds_the_rows_of_a_file(spark):
    path = new_workspace(spark, "export-test") + "/csv"
    export_csv(frame(spark, series_rows([5.0] * 9)).coalesce(1), path, file_rows=4)
    assert len(spark.read.text(path).inputFiles()) == 3
    assert read_csv_export(spark, path).count() == 9


def test_equal_readings_stay_inside_their_own_control_limits(spark):
    got = control_limits(frame(spark, series_rows([4.987] * 7))).first()
    assert got.readings_used == 7


def test_a_huge_value_has_a_mean(spark):
    df = spark.createDataFrame([(1e14,), (1e14,)], "v double").selectExpr("v")
    mean = df.agg(*exact_mean_parts(df.v, "v")).select(exact_mean_value("v", 3).alias("m")).first().m
    assert mean == 10 ** 14


def test_an_empty_unit_id_counts(spark):
    rows = series_rows([5.0] * 3)
    rows = [r[:5] + (unit,) + r[6:] for r, unit in zip(rows, ["", "a", None])]
    assert distinct_units(frame(spark, rows)).first().distinct_units == 2


def test_reports_filter_by_machine_and_lot(spark, sf0001):
    from chipguard.sources.tables import read_facts

    facts = read_facts(spark, sf0001).where("is_true_anomaly_triggered > 0 and lot_id is not null").collect()
    machine, lot = facts[0].machine_id, facts[0].lot_id
    for keep in ({"machine": machine}, {"lot": lot}, {"machine": machine, "lot": lot}):
        want = sum((r.machine_id == keep.get("machine", r.machine_id)) and (r.lot_id == keep.get("lot", r.lot_id)) for r in facts)
        found = jobs.anomaly_alerts(spark, sf0001, **keep).count()
        assert found == want or "lot" not in keep and found >= want


def test_quartiles_are_exact_for_ties_gaps_and_few_values(spark):
    rng = np.random.default_rng(3)
    a = np.concatenate([np.full(4000, 5.0), rng.normal(5, 1, 3001), [-99.0] * 7, [1e300]])
    b = np.full(len(a), np.nan)
    b[:2] = 1.5, 4.0
    df = spark.createDataFrame([(float(x), float(y), None) for x, y in zip(a, b)], "a double, b double, c double").repartition(5)
    got = {r.measure: r for r in describe_measures(df, ["a", "b", "c"]).collect()}
    for name, values in (("a", a), ("b", b[:2])):
        assert [got[name].p25, got[name].p50, got[name].p75] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
    assert got["b"]["count"] == 2 and (got["c"]["count"], got["c"].p50, got["c"]["mean"]) == (0, None, None)
    few = exact_quantiles(df, ["a"], {"q": 0.9}, ranges=2).first()
    assert few.q == pytest.approx(np.quantile(a, 0.9), rel=1e-12)
