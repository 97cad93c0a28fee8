"""chipguard: statistical process control for tester measurements on Spark.

Raw readings are scored against a rolling baseline of their own series
(machine and channel), one-sample spikes are told apart from sustained faults
and possible missed faults, and the results are rolled up into a per-minute
fact table that can be refreshed repeatedly. Every step is a DataFrame
function built from Spark's own expressions.
"""

from chipguard.config import SpcConfig, DEFAULT_CONFIG

__all__ = ["SpcConfig", "DEFAULT_CONFIG"]
