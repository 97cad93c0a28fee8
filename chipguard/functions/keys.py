"""Time buckets and the surrogate key of a fact row.

Timestamps carry no zone. Buckets are rebuilt from their date and time
fields with `make_timestamp_ntz`, and their text comes from a plain cast, so
no step passes through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_UNITS = ("minute", "hour", "day")


def bucket_start(ts: Column | str, unit: str = "minute") -> Column:
    """Start of the minute, hour or day holding `ts`, still without a zone."""
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {_UNITS}, not {unit!r}")
    ts = F.col(ts) if isinstance(ts, str) else ts
    zero = F.lit(0)
    hour = F.hour(ts) if unit in ("minute", "hour") else zero
    minute = F.minute(ts) if unit == "minute" else zero
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), hour, minute, zero)


def bucket_text(bucket: Column | str) -> Column:
    """`YYYY-MM-DD HH:MM:SS` text of a whole-second bucket start."""
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    return bucket.cast("string")


def metric_key_text(machine: Column | str, channel: Column | str, station: Column | str,
                    lot: Column | str, bucket: Column | str, null_token: str = "NA",
                    separator: str = "") -> Column:
    """Machine, channel, station, lot and bucket text, concatenated.

    A NULL station or lot becomes `NA`; a NULL machine, channel or bucket
    leaves the whole key NULL (plain `concat`, on purpose).
    """
    c = [F.col(x) if isinstance(x, str) else x for x in (machine, channel, station, lot, bucket)]
    parts = [c[0], c[1], F.coalesce(c[2], F.lit(null_token)), F.coalesce(c[3], F.lit(null_token)),
             bucket_text(c[4])]
    if separator:
        joined = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(separator))
            joined.append(p)
        parts = joined
    return F.concat(*parts)


def metric_pk(*args, **kwargs) -> Column:
    """Lower-case hex MD5 of `metric_key_text`."""
    return F.md5(metric_key_text(*args, **kwargs))


def seconds_of_day_index(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less timestamp, as a long."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts)).cast("long")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal; built from text so no zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
