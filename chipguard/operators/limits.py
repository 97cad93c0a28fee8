"""Phase-1 control limits by iterated three-sigma trimming.

Per series, each round computes the mean and sample deviation of the
readings still kept and removes those more than three deviations from the
mean; it stops after a round that removes nothing or when fewer than two
readings remain. A kept reading is one within every earlier round's band,
so a series' state is just its list of (mean, deviation) rounds: each round
is one distributed pass over the values joined with that small state, and
no series' readings are ever gathered in one place. Each distinct value of a
series is counted once at the start, so the rounds don't read the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import clean_measure
from chipguard.schemas import SERIES_KEY

_ROUND = T.ArrayType(T.StructType([T.StructField("m", T.DoubleType()), T.StructField("s", T.DoubleType())]))

OUTPUT = ["machine_id", "channel_id", "center_line", "upper_limit", "lower_limit", "readings_used", "rounds"]


def _kept(value, history, k: float):
    # The mean of equal readings may miss them by a rounding error, while their deviation is 0.
    return F.forall(history, lambda h: F.abs(value - h["m"]) <= F.greatest(F.lit(k) * h["s"], F.lit(1e-9)))


def _statistics() -> list[Column]:
    """Number, mean and sample deviation of values `v` that occur `times` each.

    Distances from the series' least value keep the sums exact for equal values.
    """
    n, d = F.sum("times"), F.col("v") - F.col("low")
    total, squares = F.sum(F.col("times") * d), F.sum(F.col("times") * d * d)
    spread = F.when(n > 1, F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1)))
    return [n.alias("n"), (F.min("low") + total / n).alias("m"), spread.alias("s")]


def control_limits(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, sigmas: float = 3.0,
                   measure: str = "voltage") -> DataFrame:
    series = list(SERIES_KEY)
    values = raw.select(*series, clean_measure(measure, cfg.sentinel).alias("v")).where(F.col("v").isNotNull())
    values = values.groupBy(*series, "v").agg(F.count("*").alias("times"))
    values = values.join(values.groupBy(*series).agg(F.min("v").alias("low")), series).checkpoint()
    # Round 1 statistics over all values; series with under two values are done at once.
    first = values.groupBy(*series).agg(*_statistics())
    all_series = raw.select(*series).distinct()
    first = all_series.join(first, series, "left").fillna(0, subset=["n"])
    done = first.where(F.col("n") < 2).select(
        *series, F.col("m").alias("center_line"), F.lit(None).cast("double").alias("upper_limit"),
        F.lit(None).cast("double").alias("lower_limit"), F.col("n").cast("long").alias("readings_used"),
        F.lit(0).alias("rounds"))
    state = first.where(F.col("n") >= 2).select(
        *series, F.array(F.struct(F.col("m").alias("m"), F.col("s").alias("s"))).cast(_ROUND).alias("hist"),
        F.col("n").cast("long").alias("n_prev")).checkpoint()
    finished = [done]
    k = sigmas
    while state.limit(1).count() > 0:
        kept = values.join(state.select(*series, "hist"), series).where(_kept(F.col("v"), F.col("hist"), k))
        stats = kept.groupBy(*series).agg(*_statistics())
        step = state.join(stats, series, "left").fillna(0, subset=["n"])
        last = F.element_at("hist", -1)
        stop = (F.col("n") == F.col("n_prev")) | (F.col("n") < 2)
        finished.append(step.where(stop).select(
            *series, last["m"].alias("center_line"), (last["m"] + F.lit(k) * last["s"]).alias("upper_limit"),
            (last["m"] - F.lit(k) * last["s"]).alias("lower_limit"), F.col("n").cast("long").alias("readings_used"),
            F.size("hist").alias("rounds")).checkpoint())
        state = step.where(~stop).select(
            *series, F.concat("hist", F.array(F.struct(F.col("m").alias("m"), F.col("s").alias("s"))).cast(_ROUND))
            .alias("hist"), F.col("n").alias("n_prev")).checkpoint()
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select(*OUTPUT)
