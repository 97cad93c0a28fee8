"""Typing and cleaning of landing columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_timestamp(text: Column | str, strict: bool = True) -> Column:
    """Text `YYYY-MM-DD HH:MM:SS[.ffffff]` (space or `T`) as a zone-less timestamp.

    With `strict`, text that does not parse, or a NULL, stops the job instead
    of silently turning into NULL, whatever the session's ANSI setting is.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = text.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable reading timestamp: "),
                               F.coalesce(text, F.lit("NULL")))),
    ).otherwise(parsed)


def clean_measure(col: Column | str, sentinel: float = -99.0) -> Column:
    """NULL where the measure is the disconnect marker, NaN or NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(col) | (col == F.lit(sentinel)), F.lit(None).cast("double")).otherwise(col)


def is_missing_text(col: Column | str) -> Column:
    """True for the CSV tokens read as missing: empty, `NA` and `NaN`."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNull() | col.isin("", "NA", "NaN")
