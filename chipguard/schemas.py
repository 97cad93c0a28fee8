"""Schemas of the landing log and of the minute fact table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the measurement log, in file order.
RAW_COLUMNS = [
    "timestamp", "machine_id", "test_station", "channel_id", "lot_id",
    "wafer_id_unit_id", "voltage", "current", "temperature",
    "test_duration_ms", "pass_fail", "error_code", "anomaly_type",
]

RAW_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("test_station", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("lot_id", T.StringType()),
    T.StructField("wafer_id_unit_id", T.StringType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("test_duration_ms", T.LongType()),
    T.StructField("pass_fail", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
])

MEASURES = ["voltage", "current", "temperature"]

# The ten landing columns the scoring reads; the verdict, error code and
# ground-truth label are not used by the rules.
SCORED_INPUT_COLUMNS = RAW_COLUMNS[:10]

SERIES_KEY = ["machine_id", "channel_id"]
GRAIN = ["machine_id", "test_station", "channel_id", "lot_id"]

FACT_SCHEMA = T.StructType([
    T.StructField("metric_pk", T.StringType()),
    T.StructField("window_timestamp", T.TimestampNTZType()),
    T.StructField("machine_id", T.StringType()),
    T.StructField("test_station", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("lot_id", T.StringType()),
    T.StructField("avg_voltage", T.DecimalType(8, 3)),
    T.StructField("max_voltage", T.DecimalType(8, 3)),
    T.StructField("avg_current", T.DecimalType(8, 3)),
    T.StructField("avg_temperature", T.DecimalType(5, 2)),
    T.StructField("total_raw_points", T.IntegerType()),
    T.StructField("is_noise_intercepted", T.IntegerType()),
    T.StructField("is_true_anomaly_triggered", T.IntegerType()),
    T.StructField("is_fn_suspect_flagged", T.IntegerType()),
    T.StructField("data_pipeline_version", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Measures and counts a repeated refresh overwrites on an existing key.
FACT_UPDATE_COLUMNS = [
    "avg_voltage", "max_voltage", "avg_current", "avg_temperature",
    "is_noise_intercepted", "is_true_anomaly_triggered", "is_fn_suspect_flagged",
]

# Text length limits of the fact table's group columns.
FACT_TEXT_LIMITS = {"machine_id": 50, "test_station": 50, "channel_id": 20, "lot_id": 50}

FLAG_COLUMNS = ["is_noise", "is_true_anomaly", "is_suspect"]
