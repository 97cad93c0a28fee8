"""Choosing the spike rule's z-score and voltage limits from labelled data.

Rolling statistics and neighbours do not depend on the limits, so readings
are scored once and every pair of the grid is evaluated in the same
aggregation pass (three conditional counts per pair).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window, functions as F

from chipguard.config import DEFAULT_CONFIG, SpcConfig
from chipguard.operators.scoring import score_readings
from chipguard.schemas import GRAIN

Z_GRID = (2.0, 2.5, 3.0, 3.5, 4.0)
VOLT_GRID = (7.0, 7.5, 8.0, 8.5)
POSITIVE_LABELS = ("noise", "true_fail")


def threshold_grid(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG, z_grid=Z_GRID, volt_grid=VOLT_GRID,
                   positives=POSITIVE_LABELS) -> DataFrame:
    scored = score_readings(raw, cfg, carry=("anomaly_type",)).where(F.col("anomaly_type").isNotNull())
    z, v, prev, nxt = F.col("z_score"), F.col("voltage"), F.col("prev_volt"), F.col("next_volt")
    n = F.lit(cfg.neighbour_limit)
    neighbours = ((prev < n) & (nxt < n)) | ((prev >= n) | (nxt >= n))
    pos = F.col("anomaly_type").isin(*positives)
    pairs = list(product(z_grid, volt_grid))
    aggs = []
    for i, (zt, vl) in enumerate(pairs):
        flagged = F.coalesce((F.abs(z) > F.lit(zt)) & (v > F.lit(vl)) & neighbours, F.lit(False))
        aggs += [F.count_if(flagged & pos).alias(f"tp{i}"), F.count_if(flagged & ~pos).alias(f"fp{i}"),
                 F.count_if(~flagged & pos).alias(f"fn{i}")]
    one = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(zt).alias("z_threshold"), F.lit(vl).alias("volt_limit"),
                              F.col(f"tp{i}").alias("true_pos"), F.col(f"fp{i}").alias("false_pos"),
                              F.col(f"fn{i}").alias("false_neg")) for i, (zt, vl) in enumerate(pairs)])
    grid = one.select(F.explode(rows).alias("r")).select("r.*")
    denom = 2 * F.col("true_pos") + F.col("false_pos") + F.col("false_neg")
    grid = grid.withColumn("f1", F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("true_pos") / denom))
    order = Window.orderBy(F.desc("f1"), F.desc("z_threshold"), F.desc("volt_limit"))
    return grid.withColumn("best", F.row_number().over(order) == 1).orderBy("z_threshold", "volt_limit")


def tuned_config(raw: DataFrame, cfg: SpcConfig = DEFAULT_CONFIG) -> SpcConfig:
    """`cfg` with the limits that fit the log's labels best, and a pipeline version that names them."""
    best = threshold_grid(raw, cfg).where("best").first()
    return cfg.with_(z_limit=best.z_threshold, volt_limit=best.volt_limit,
                     pipeline_version=f"{cfg.pipeline_version}-z{best.z_threshold:g}-v{best.volt_limit:g}")


def changed_facts(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Facts whose mean voltage or flag counts differ between two runs over the same readings, with both values."""
    compared = {"avg_voltage": "avg_voltage", "noise": "is_noise_intercepted", "true_anomalies": "is_true_anomaly_triggered"}
    old, new = (facts.select("metric_pk", *([] if prefix == "new" else ["window_timestamp", *GRAIN]),
                             *[F.col(c).alias(f"{prefix}_{name}") for name, c in compared.items()])
                for prefix, facts in (("old", current), ("new", proposed)))
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in compared]
    return old.join(new, "metric_pk").where(~(same[0] & same[1] & same[2])).select(
        "metric_pk", "window_timestamp", *GRAIN, *[f"{prefix}_{name}" for name in compared for prefix in ("old", "new")])
