"""Judging new readings against control limits that stay fixed.

The rolling baseline follows a slow shift and so never flags it. Here the
limits come from an earlier, stable log, and run rules catch shifts that stay
inside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.operators.runs import label_runs
from chipguard.operators.scoring import clean_readings
from chipguard.operators.series import series_frames
from chipguard.schemas import SERIES_KEY


@dataclass(frozen=True)
class RunRule:
    """Signals where at least `hits` of the last `span` readings lie more than `deviations` off the centre, on one side."""

    number: int
    hits: int
    span: int
    deviations: float


#: The four Western Electric rules.
RUN_RULES = (RunRule(1, 1, 1, 3.0), RunRule(2, 2, 3, 2.0), RunRule(3, 4, 5, 1.0), RunRule(4, 8, 8, 0.0))


def control_signals(readings: DataFrame, limits: DataFrame, rules: tuple[RunRule, ...] = RUN_RULES, sigmas: float = 3.0,
                    cfg: SpcConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of consecutive readings of a series that signal one rule, with start, end and number of readings.

    `limits` has center_line and upper_limit per series, `sigmas` deviations apart. Series without
    limits, or whose limits equal their centre, give no rows. Readings without a voltage don't count.
    Drop repeated readings first. Readings of one series at the same time are taken by rising voltage.
    """
    deviation = (F.col("upper_limit") - F.col("center_line")) / sigmas
    fixed = limits.select(*SERIES_KEY, F.col("center_line").alias("centre"), deviation.alias("deviation")).where("deviation > 0")
    points = (clean_readings(readings, cfg).where("voltage is not null").join(fixed, SERIES_KEY)
              .select(*SERIES_KEY, "timestamp", "voltage", ((F.col("voltage") - F.col("centre")) / F.col("deviation")).alias("z")))
    # A reading's frame, and that of the reading before it, must lie within the rows that a chunk gets from the last one.
    frames = series_frames(points, cfg.with_(preceding=max(r.span for r in rules)), tiebreak=["voltage"], keep_seq=True)

    def signals(rule: RunRule) -> Column:
        frame = frames.frame(rule.span - 1)
        return F.greatest(*[F.count_if(beyond).over(frame) for beyond in (F.col("z") > rule.deviations, F.col("z") < -rule.deviations)]) >= rule.hits

    judged = frames.df.withColumns({f"_on{r.number}": signals(r) for r in rules})
    judged = frames.own(judged.withColumns({f"_before{r.number}": F.lag(f"_on{r.number}").over(frames.window) for r in rules}))
    found = F.array(*[F.struct(F.lit(r.number).alias("rule"), F.col(f"_on{r.number}").alias("on"), F.col(f"_before{r.number}").alias("before"))
                      for r in rules])
    hits = judged.select(*SERIES_KEY, "timestamp", "seq", F.inline(F.filter(found, lambda s: s["on"])))
    runs = label_runs(hits, "on", "before", series=[*SERIES_KEY, "rule"], chunk_rows=cfg.chunk_rows)
    return runs.groupBy(*SERIES_KEY, "rule", "run_start").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count("*").alias("points")).drop("run_start")
