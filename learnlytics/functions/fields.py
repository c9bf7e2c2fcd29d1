"""Typed access to fields of a parsed JSON object (see ``sources.json_logs``).

Rules shared by every log: a string column is the value text verbatim, NULL
when the key is absent or JSON null; an integer column is 0 when the key is
absent, the value when it is a number or a quoted number, else NULL; a
one-place decimal is rounded half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlytics.sources.json_logs import FIELDS


def _fields() -> Column:
    return F.col(FIELDS)


def present(key: str) -> Column:
    return F.map_contains_key(_fields(), key)


def raw(key: str) -> Column:
    return F.try_element_at(_fields(), F.lit(key))


def first_present(*keys: str) -> Column:
    """Text of the first key that is present (a later key is a misspelt spare)."""
    expr = F.lit(None).cast("string")
    for key in reversed(keys):
        expr = F.when(present(key), raw(key)).otherwise(expr)
    return expr


def any_present(*keys: str) -> Column:
    out = present(keys[0])
    for key in keys[1:]:
        out = out | present(key)
    return out


def text(*keys: str) -> Column:
    return first_present(*keys)


def integer(*keys: str) -> Column:
    return F.when(any_present(*keys), first_present(*keys).try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def decimal1(*keys: str, missing_zero: bool = False) -> Column:
    """Half-up one-place decimal(4,1); absent (and JSON null when asked) is 0.0."""
    value = first_present(*keys)
    cast = value.try_cast("decimal(4,1)")
    if missing_zero:
        return F.when(value.isNull(), F.lit(0).cast("decimal(4,1)")).otherwise(cast)
    return cast


def typed_text(key: str, type_name: str) -> Column:
    """Value text read as ``type_name``; absent or unreadable gives NULL."""
    return text(key).try_cast(type_name)
