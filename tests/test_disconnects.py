"""The reach of disconnects on a small log made up for the test."""

import datetime as dt

from chipguard.operators.disconnects import disconnect_extent
from tests.rows import START, frame, series_rows


def test_reach_counts_what_is_disconnected_at_one_instant(spark):
    gone, there = -99.0, 5.0

    def late(ms):
        return START + dt.timedelta(milliseconds=ms)

    rows = (series_rows([gone] * 11 + [there], machine="A", channel="CH-01")              # 0 to 1000 ms
            + series_rows([gone] * 3 + [there], machine="A", channel="CH-02")             # 0 to 200 ms
            + series_rows([gone] * 3 + [there], machine="A", channel="CH-03", start=late(300))  # not with CH-02
            + series_rows([gone, there], machine="B", start=late(1000))                   # one shared instant
            + series_rows([gone, there], machine="C", start=late(1001))
            + series_rows([there], machine="D"))
    found = {(r.machine_id, r.channel_id): (r.channels, r.machines, r.machine_share) for r in disconnect_extent(frame(spark, rows)).collect()}
    assert found == {("A", "CH-01"): (2, 2, 0.5), ("A", "CH-02"): (2, 1, 0.25), ("A", "CH-03"): (2, 1, 0.25),
                     ("B", "CH-01"): (1, 2, 0.5), ("C", "CH-01"): (1, 1, 0.25)}
    assert disconnect_extent(frame(spark, [])).count() == 0
