"""Export of the landing log as headed CSV files, and their read-back.

Files carry one header line with the 13 column names and no index column.
Text holding commas, quotes or line breaks is quoted, with quotes doubled
inside. Doubles are written in Java's round-trip notation, so reading them
back gives the same bits. Read-back applies the delivery rules: empty, `NA`
and `NaN` become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from chipguard.schemas import RAW_COLUMNS, RAW_SCHEMA
from chipguard.sources.csv_lines import null_token

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
                "quoteAll": "false", "escapeQuotes": "true", "lineSep": "\n",
                # Blanks at either end of a text are part of it.
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(raw: DataFrame, path: str, file_rows: int = 1_000_000) -> None:
    """Write every landing row, repeats included, as headed CSV files of at most `file_rows` rows.

    Quoted text may hold line breaks, so one task reads a whole file back.
    """
    out = raw.select(*[F.col(f.name).cast("string").alias(f.name) if f.dataType != T.StringType()
                       else F.col(f.name) for f in RAW_SCHEMA.fields])
    out.write.mode("overwrite").option("maxRecordsPerFile", file_rows).options(**_CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back into the landing schema by the delivery rules."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    d = (spark.read.schema(text_schema).option("multiLine", "true").option("enforceSchema", "false")
         .options(**{k: v for k, v in _CSV_OPTIONS.items() if k != "emptyValue"}).option("emptyValue", "")
         .csv(path))
    cols = []
    for f in RAW_SCHEMA.fields:
        c = null_token(F.col(f.name))
        cols.append((c.try_cast(f.dataType) if f.dataType != T.StringType() else c).alias(f.name))
    return d.select(*cols)
