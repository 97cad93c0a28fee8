"""The scoring rules as column expressions.

A NULL comparison never sets a flag: every rule is a CASE that falls back
to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from chipguard.config import SpcConfig


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """0 for a flat frame (deviation exactly 0), else the standard score."""
    return F.when(std == 0, F.lit(0.0)).otherwise((value - mean) / std)


def _spike(z: Column, v: Column, cfg: SpcConfig, z_limit: float | None = None,
           volt_limit: float | None = None) -> Column:
    zl = cfg.z_limit if z_limit is None else z_limit
    vl = cfg.volt_limit if volt_limit is None else volt_limit
    return (F.abs(z) > F.lit(zl)) & (v > F.lit(vl))


def noise_flag(z, v, prev, nxt, cfg: SpcConfig, **limits) -> Column:
    """A spike whose two neighbours are both below the neighbour limit."""
    n = F.lit(cfg.neighbour_limit)
    cond = _spike(z, v, cfg, **limits) & (prev < n) & (nxt < n)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def true_anomaly_flag(z, v, prev, nxt, cfg: SpcConfig, **limits) -> Column:
    """A spike with at least one neighbour at or above the neighbour limit."""
    n = F.lit(cfg.neighbour_limit)
    cond = _spike(z, v, cfg, **limits) & ((prev >= n) | (nxt >= n))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def suspect_flag(v, temperature, duration, cfg: SpcConfig) -> Column:
    """Voltage inside the closed band while the test runs warm and slow."""
    cond = (v.between(F.lit(cfg.suspect_low), F.lit(cfg.suspect_high))
            & (temperature > F.lit(cfg.suspect_temperature))
            & (duration > F.lit(cfg.suspect_duration_ms)))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
