"""Column expressions shared by the operators; all are built-in Spark functions."""

from chipguard.functions.cleaning import parse_timestamp, clean_measure, is_missing_text
from chipguard.functions.keys import bucket_start, bucket_text, metric_key_text, metric_pk, seconds_of_day_index
from chipguard.functions.rounding import exact_mean_parts, exact_mean_value
from chipguard.functions.flags import z_score, noise_flag, true_anomaly_flag, suspect_flag

__all__ = [
    "parse_timestamp", "clean_measure", "is_missing_text",
    "bucket_start", "bucket_text", "metric_key_text", "metric_pk", "seconds_of_day_index",
    "exact_mean_parts", "exact_mean_value",
    "z_score", "noise_flag", "true_anomaly_flag", "suspect_flag",
]
