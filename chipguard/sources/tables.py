"""Named Parquet tables under one root folder.

A deployment keeps each table as `<root>/<name>.parquet` (a file or a
folder of files). Readers enforce the declared schema so that later steps
never depend on what a writer inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chipguard.schemas import FACT_SCHEMA, RAW_SCHEMA

RAW_TABLE = "raw_machine_logs"
LATE_TABLE = "late_raw_logs"
LINES_TABLE = "log_file_lines"
FACT_TABLE = "fct_machine_metrics"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str = RAW_TABLE) -> DataFrame:
    """A landing log (raw or late delivery) with the 13 declared columns."""
    return conform_to(read_table(spark, root, name), RAW_SCHEMA)


def read_facts(spark: SparkSession, root: str, name: str = FACT_TABLE) -> DataFrame:
    """A stored fact table with its 16 declared columns."""
    return conform_to(read_table(spark, root, name), FACT_SCHEMA)


def read_lines(spark: SparkSession, root: str, name: str = LINES_TABLE) -> DataFrame:
    """Delivered CSV files as (file_name, line_no, line) rows."""
    return read_table(spark, root, name).select(
        F.col("file_name").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string"))
