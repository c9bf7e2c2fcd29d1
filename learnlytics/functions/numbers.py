"""Ratios, means, percentages and whole-second durations, in exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(num: Column, den: Column) -> Column:
    """Integral division truncated toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def _round_half_up_div(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integral num and positive den."""
    q = idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -q).otherwise(q))


def ratio_half_up(num: Column, den: Column, type_name: str = "decimal(4,2)") -> Column:
    """num / den rounded half-up to hundredths; NULL when den is 0."""
    hundredths = _round_half_up_div(num.cast("decimal(38,0)") * 100, den.cast("decimal(38,0)"))
    return (hundredths.cast("decimal(38,0)") / 100).cast(type_name)


def mean_half_up(total: Column, count: Column, scale_of_total: int, type_name: str) -> Column:
    """Exact mean total / count rounded half-up to one decimal.

    ``total`` is a sum with ``scale_of_total`` decimal places; it is scaled to
    an integer so the quotient is rounded once, never twice.
    """
    factor = 10 ** scale_of_total
    units = (total * factor).cast("decimal(38,0)")
    tenths = _round_half_up_div(units * 10, count.cast("decimal(38,0)") * factor)
    return (tenths.cast("decimal(38,0)") / 10).cast(type_name)


def whole_percent(num: Column, den: Column) -> Column:
    """num / den as a whole percent, half-to-even, thousands separated: '12%'."""
    pct = F.bround(F.try_divide(num.cast("decimal(30,10)") * 100, den.cast("decimal(30,10)")), 0)
    return F.when(den == 0, F.lit("0%")).otherwise(F.concat(F.format_number(pct, 0), F.lit("%")))


def wall_seconds(ts_ms: Column, te_ms: Column) -> Column:
    """(te - ts) milliseconds as whole seconds, truncated toward zero."""
    return idiv((te_ms - ts_ms).cast("bigint"), F.lit(1000))
