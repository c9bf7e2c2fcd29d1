"""Code-to-label decodings and score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration channel codes of member registrations.
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"

# Platform codes of the registration topic (a different table from the above).
PLATFORM_NAMES = {"1": "PC", "2": "APP"}
PLATFORM_OTHER = "Other"

# Score bands: closed at 0 for the first band, then (low, high].
SCORE_BANDS = [(0, 20, "0-20"), (20, 40, "20-40"), (40, 60, "40-60"), (60, 80, "60-80"), (80, 100, "80-100")]


def decode(c: Column, names: dict[str, str], other: str) -> Column:
    expr = None
    for code, name in names.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(other)


def regsource_name(c: Column) -> Column:
    return decode(c, REGSOURCE_NAMES, REGSOURCE_OTHER)


def platform_name(c: Column) -> Column:
    return decode(c, PLATFORM_NAMES, PLATFORM_OTHER)


def score_band(score: Column) -> Column:
    low0, high0, name0 = SCORE_BANDS[0]
    expr = F.when((score >= low0) & (score <= high0), name0)
    for low, high, name in SCORE_BANDS[1:]:
        expr = expr.when((score > low) & (score <= high), name)
    return expr
