"""Approximate per-group statistics from mergeable sketches.

Both aggregates are built from partial sketches merged across tasks, so a
busy series or lot costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.functions.cleaning import clean_measure
from chipguard.schemas import SERIES_KEY


def voltage_quantiles(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG,
                      quantiles=(0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per series: the exact count of cleaned voltages and approximate
    quantiles with rank error at most n / accuracy (Greenwald-Khanna)."""
    v = clean_measure("voltage", cfg.sentinel)
    agg = raw.groupBy(*SERIES_KEY).agg(
        F.count(v).alias("readings"),
        F.percentile_approx(v, list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select(*SERIES_KEY, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_units(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per lot: exact readings and an HLL estimate of distinct unit ids.

    With lg_k = 14 the relative standard error is about 0.8%; small
    cardinalities are counted exactly by the sketch's coupon list.
    """
    # The sketch passes over empty texts, so an empty id is counted beside it.
    empty = F.coalesce(F.max((F.col("wafer_id_unit_id") == "").cast("long")), F.lit(0))
    return raw.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.hll_sketch_estimate(F.hll_sketch_agg("wafer_id_unit_id", lg_k)) + empty).alias("distinct_units"))
