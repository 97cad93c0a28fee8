"""Governance KPIs kept current while fact rows stream in.

A global streaming aggregate (complete mode) holds the running sums; the
rate and savings are derived from them on every trigger, so the final row
equals the batch KPIs over all rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chipguard.plans.reports import finish_kpis, kpi_aggregates
from chipguard.schemas import FACT_SCHEMA


def kpi_stream(facts: DataFrame) -> DataFrame:
    return finish_kpis(facts.agg(*kpi_aggregates()))


def start_kpi_stream(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                     files_per_trigger: int = 1) -> StreamingQuery:
    """Stream Parquet fact files from `source_dir`; each trigger replaces the
    one-row KPI table at `out_path`."""
    facts = spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)

    def write(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_path)

    return (kpi_stream(facts).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).start())
