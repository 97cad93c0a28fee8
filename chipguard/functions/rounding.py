"""Exact means, rounded half away from zero.

A double mean rounded to 3 decimals can miss the exact value at a tie
(5.0005 may be stored as 5.000499...). Measures carry few decimals, so each
value is taken as an exact decimal at micro scale, summed as a decimal, and the
mean is rounded with integer arithmetic. Absurdly large and infinite values count
as LARGEST, so that they reach the constraint checks instead of stopping the sum.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICRO_DIGITS = 6
#: Far beyond what any column of the fact table holds, also as the one such value among billions.
LARGEST = 1e15


def bounded(value: Column) -> Column:
    """The value within -LARGEST and LARGEST; NULL and NaN stay."""
    return F.when(F.abs(value) > LARGEST, F.signum(value) * LARGEST).otherwise(value)


def exact_mean_parts(value: Column, name: str) -> list[Column]:
    """Aggregate expressions holding the exact sum and count of `value`."""
    micro = (bounded(value).cast(f"decimal(38,{MICRO_DIGITS})") * F.lit(10 ** MICRO_DIGITS)).cast("decimal(38,0)")
    return [F.sum(micro).alias(f"{name}__sum"), F.count(micro).alias(f"{name}__n")]


def exact_mean_units(name: str, scale: int) -> Column:
    """The rounded mean as a long count of 10**-scale units (NULL for no values)."""
    step = 10 ** (MICRO_DIGITS - scale)
    s, n = f"`{name}__sum`", f"`{name}__n`"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL ELSE "
        f"signum({s}) * ((2 * abs({s}) + {n} * {step}) div (2 * {n} * {step})) END"
    ).cast("long")


def exact_mean_value(name: str, scale: int) -> Column:
    """The rounded mean as an exact decimal with `scale` digits (wide precision)."""
    units = exact_mean_units(name, scale)
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
