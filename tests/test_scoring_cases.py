"""Scoring rules on single series with known answers."""

import pytest

from chipguard.config import DEFAULT_CONFIG
from chipguard.operators.scoring import score_readings
from tests.rows import frame, series_rows

# (voltages, 1-based row, z, noise, true anomaly)
CASES = {
    "spike": ([5] * 10 + [9, 5], 11, 3.0151, 1, 0),
    "warm_up": ([5] * 9 + [9, 5], 10, 2.8460, 0, 0),
    "disconnect_in_frame": ([5] * 5 + [-99] + [5] * 4 + [9, 5], 11, 2.8460, 0, 0),
    "rough_baseline": ([4.85] * 5 + [5.15] * 5 + [9, 5], 11, 2.9921, 0, 0),
    "burst_onset": ([5] * 10 + [8.5] * 3 + [5], 11, 3.0151, 0, 1),
    "burst_second_row": ([5] * 10 + [8.5] * 3 + [5], 12, 2.0226, 0, 0),
    "masked_spike": ([5] * 10 + [9] + [5] * 4 + [9, 5], 16, 2.0226, 0, 0),
    "last_row": ([5] * 10 + [9], 11, 3.0151, 0, 0),
    "next_disconnected": ([5] * 10 + [9, -99], 11, 3.0151, 0, 0),
    "high_baseline": ([7.5] * 10 + [9], 11, 3.0151, 0, 1),
    "dip": ([5] * 10 + [1, 5], 11, -3.0151, 0, 0),
    "exactly_8": ([5] * 10 + [8, 5], 11, 3.0151, 0, 0),
    "neighbour_exactly_7": ([5] * 10 + [9, 7], 11, 3.0151, 0, 1),
    "first_row": ([9, 5], 1, 0.0, 0, 0),
    "flat_then_disconnected": ([5] * 3 + [-99], 4, 0.0, 0, 0),
}

MODES = {"plain": DEFAULT_CONFIG.with_(chunk_rows=None), "chunked": DEFAULT_CONFIG.with_(chunk_rows=12)}


@pytest.mark.parametrize("mode", sorted(MODES))
def test_cases(spark, mode):
    cfg = MODES[mode]
    rows, where = [], {}
    for i, (name, (volts, row, *_)) in enumerate(sorted(CASES.items())):
        rows += series_rows(volts, machine=f"M-{i}")
        where[name] = (f"M-{i}", row)
    got = {}
    for r in score_readings(frame(spark, rows), cfg, keep_seq=True).collect():
        got[(r.machine_id, r.seq + 1)] = r
    for name, (volts, row, z, noise, true) in CASES.items():
        r = got[where[name]]
        assert round(r.z_score, 4) == z, name
        assert (r.is_noise, r.is_true_anomaly) == (noise, true), name
    assert got[where["first_row"]].rolling_std == 0.001
    assert got[where["flat_then_disconnected"]].rolling_std == 0.0


def test_one_series_never_affects_another(spark):
    a = series_rows([5] * 10 + [9, 5], machine="A")
    b = series_rows([7.5] * 20, machine="B")
    alone = {(r.timestamp, r.z_score, r.is_noise) for r in score_readings(frame(spark, a)).collect()}
    both = {(r.timestamp, r.z_score, r.is_noise) for r in score_readings(frame(spark, a + b)).collect()
            if r.machine_id == "A"}
    assert alone == both


def test_suspect_rule(spark):
    cases = [((6.5, 55.01, 301), 1), ((8.0, 60, 400), 1), ((6.499, 60, 400), 0), ((8.001, 60, 400), 0),
             ((7, 55, 400), 0), ((7, 60, 300), 0), ((7, -99, 400), 0)]
    rows = []
    for i, ((v, t, d), _) in enumerate(cases):
        rows += series_rows([v], machine=f"S-{i}", temperature=t, duration=d)
    got = {r.machine_id: r.is_suspect for r in score_readings(frame(spark, rows)).collect()}
    assert [got[f"S-{i}"] for i in range(len(cases))] == [want for _, want in cases]


@pytest.mark.parametrize("chunk", [11 + 1, 13, 40, None])
def test_chunk_size_does_not_change_scores(spark, chunk):
    import random
    rnd = random.Random(7)
    volts = [round(5 + rnd.gauss(0, 0.1), 3) for _ in range(300)]
    for i in rnd.sample(range(300), 12):
        volts[i] = rnd.choice([9.0, 8.6, -99.0])
    rows = series_rows(volts, machine="M") + series_rows(volts[:50], machine="N")
    rows += rows[100:103]  # repeated rows, as a resent chunk
    base = score_readings(frame(spark, rows), DEFAULT_CONFIG.with_(chunk_rows=None))
    other = score_readings(frame(spark, rows), DEFAULT_CONFIG.with_(chunk_rows=chunk, index_block_seconds=1))
    key = lambda r: tuple("" if v is None else str(round(v, 9)) if isinstance(v, float) else str(v) for v in r)
    assert sorted(map(key, base.collect())) == sorted(map(key, other.collect()))


def test_chunks_longer_and_shorter_than_a_series_give_the_same_rows(spark):
    volts = [5.0 + (i % 7) * 0.01 for i in range(300)]
    volts[150] = 9.0
    df = frame(spark, series_rows(volts, machine="M") + series_rows(volts[:50], machine="N"))
    base = score_readings(df, DEFAULT_CONFIG.with_(chunk_rows=None))
    key = lambda r: tuple("" if v is None else str(round(v, 9)) if isinstance(v, float) else str(v) for v in r)
    want = sorted(map(key, base.collect()))
    for limit in (100, 300):
        got = score_readings(df, DEFAULT_CONFIG.with_(chunk_rows=limit, index_block_seconds=1))
        assert sorted(map(key, got.collect())) == want


def test_readings_move_once(spark):
    plan = score_readings(frame(spark, series_rows([5.0] * 3)))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moves = [part for part in plan.split("\n\n") if ") Exchange\n" in part and "wafer_id_unit_id" in part]
    assert len(moves) == 1
