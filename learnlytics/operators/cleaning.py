"""Spec-driven cleaning of raw JSON logs into typed tables.

A ``LogSpec`` names the log file and, per output column, how the value is
read from the parsed object.  One operator serves every log, so all of them
share the same validation and typing rules.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import fields
from learnlytics.sources.json_logs import FIELDS, objects, read_json_log

# Column kinds:
#   str    value text verbatim, NULL when absent or JSON null
#   int    bigint; absent key 0; number or quoted number; else NULL
#   dec1   half-up decimal(4,1); absent or non-numeric NULL
#   dec1z  as dec1, but absent or JSON null is 0.0
#   tint   text read as bigint; absent or unreadable NULL
#   tdec4  text read as decimal(10,4); absent or unreadable NULL
KINDS = ("str", "int", "dec1", "dec1z", "tint", "tdec4")


@dataclass(frozen=True)
class Col:
    name: str
    kind: str = "str"
    keys: tuple[str, ...] = ()

    def source_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    table: str
    logfile: str
    columns: tuple[Col, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def column_expr(c: Col) -> Column:
    keys = c.source_keys()
    if c.kind == "str":
        expr = fields.text(*keys)
    elif c.kind == "int":
        expr = fields.integer(*keys)
    elif c.kind == "dec1":
        expr = fields.decimal1(*keys)
    elif c.kind == "dec1z":
        expr = fields.decimal1(*keys, missing_zero=True)
    elif c.kind == "tint":
        expr = fields.typed_text(keys[0], "bigint")
    elif c.kind == "tdec4":
        expr = fields.typed_text(keys[0], "decimal(10,4)")
    else:
        raise ValueError(f"unknown column kind {c.kind!r}")
    return expr.alias(c.name)


def clean_log(lines: DataFrame, spec: LogSpec) -> DataFrame:
    """Kept lines of ``spec.logfile`` as typed rows, one per line, repeats kept."""
    return read_json_log(lines, spec.logfile).select(*[column_expr(c) for c in spec.columns])


def parse_logs(lines: DataFrame, specs: Sequence[LogSpec], columns: Collection[str]) -> DataFrame:
    """The lines of several logs, each parsed once, with what the named columns need: logfile and fields."""
    keys = sorted({k for spec in specs for c in spec.columns if c.name in columns for k in c.source_keys()})
    rows = objects(lines.where(F.col("logfile").isin([spec.logfile for spec in specs])), "line", ("logfile",))
    return rows.select("logfile", F.map_filter(FIELDS, lambda key, _: key.isin(keys)).alias(FIELDS))


def typed_rows(parsed: DataFrame, spec: LogSpec) -> DataFrame:
    """``clean_log`` of logs from ``parse_logs``; columns that were not named there are empty."""
    return parsed.where(F.col("logfile") == spec.logfile).select(*[column_expr(c) for c in spec.columns])
