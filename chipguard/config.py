"""Thresholds and layout settings of the scoring rules.

The defaults are the rule values of the pipeline this library reproduces:
an 11-row frame (the reading and the 10 before it), a z-score limit of 3,
a spike limit of 8 V, a neighbour limit of 7 V and the suspect band.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class SpcConfig:
    # Rolling frame: the reading plus this many preceding readings of its series.
    preceding: int = 10
    # Deviation used when the frame holds fewer than two voltages.
    std_fallback: float = 0.001
    # Spike rules.
    z_limit: float = 3.0
    volt_limit: float = 8.0
    neighbour_limit: float = 7.0
    # Suspected missed fault: voltage in the closed band, warm and slow.
    suspect_low: float = 6.5
    suspect_high: float = 8.0
    suspect_temperature: float = 55.0
    suspect_duration_ms: int = 300
    # Marker a tester writes for a disconnected sensor.
    sentinel: float = -99.0
    # Written into every new fact row.
    pipeline_version: str = "v1.0.0"
    # Long series are scored in chunks of this many readings, each with a
    # halo of the `preceding` readings before it and one after it, so that
    # a single busy series never lands in one task. None scores each series
    # in one window partition.
    chunk_rows: int | None = 200_000
    # Width in seconds of the time blocks that chunks are made of.
    index_block_seconds: int = 60

    def with_(self, **changes) -> "SpcConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = SpcConfig()
