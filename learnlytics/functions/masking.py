"""Masks for personal data in member profiles.

Characters are Unicode code points; values are not trimmed before masking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_fullname(c: Column) -> Column:
    """First character followed by 'xx'; NULL when null or empty."""
    return F.when(F.char_length(c) > 0, F.concat(F.substring(c, 1, 1), F.lit("xx")))


def mask_password(c: Column) -> Column:
    """Six asterisks; NULL stays NULL."""
    return F.when(c.isNotNull(), F.lit("******"))


def mask_phone(c: Column) -> Column:
    """Characters 1-3, five asterisks, characters 8-11; NULL when under 11 characters."""
    return F.when(
        F.char_length(c) >= 11,
        F.concat(F.substring(c, 1, 3), F.lit("*****"), F.substring(c, 8, 4)),
    )
