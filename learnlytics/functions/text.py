"""Casts of raw text columns: plain decimals and fixed-format timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def plain_decimal(c: Column, type_name: str = "decimal(10,4)") -> Column:
    """A plain decimal number text as ``type_name``; other text gives NULL."""
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(type_name))


def datetime_utc(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as a UTC instant, whatever the session zone."""
    stamped = F.concat(c, F.lit("+00:00"))
    return F.when(c.rlike(_DATETIME), F.try_to_timestamp(stamped, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant as 'yyyyMMdd', whatever the session zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def dt_to_date_text(c: Column) -> Column:
    """A 'yyyyMMdd' load day written as 'yyyy-MM-dd'."""
    return F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
