"""Raw JSON log lines: validation and one-parse field access.

Each line is parsed once into a ``map<string,string>``.  A line is kept only
when it is a single JSON object: ``from_json`` yields NULL for arrays, bare
scalars, ``null``, empty and truncated text, and the brace guard rejects an
object followed by stray text.  Values keep their JSON text (nested values
as JSON), which lets integer and decimal columns apply their own casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = "_fields"
_MAP = T.MapType(T.StringType(), T.StringType())


def parse_object(line: Column) -> Column:
    """The line as a key-to-text map, or NULL when it is not one JSON object."""
    trimmed = F.btrim(line, F.lit(" \t\r\n"))
    braced = trimmed.startswith("{") & trimmed.endswith("}")
    # As the first of two objects in a list, the line must leave the second one in its place:
    # further objects lengthen the list, and text that closes it cuts the second one off.
    whole = F.concat(F.lit("["), trimmed, F.lit(',{"last":null}]'))
    parsed = F.from_json(whole, T.ArrayType(_MAP), {"allowSingleQuotes": "false"})
    single = F.filter(F.array(parsed), lambda found: F.size(found) == 2)  # parses once
    return F.when(braced, F.get(F.get(single, F.lit(0)), F.lit(0)))


def objects(df: DataFrame, text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``text_col`` is one JSON object, with columns ``keep`` and ``_fields``.

    The text is parsed exactly once: a filter on the parsed value would be
    pushed below the projection by the optimizer and parse every row twice,
    so invalid rows are dropped by exploding a list that holds the parsed
    map only when it is valid.
    """
    parsed = F.filter(F.array(parse_object(F.col(text_col))), lambda m: m.isNotNull())
    return df.select(*keep, F.explode(parsed).alias(FIELDS))


def read_json_log(lines: DataFrame, logfile: str | None = None, line_col: str = "line") -> DataFrame:
    """Kept lines of one log file, each with its parsed ``_fields`` map."""
    if logfile is not None:
        lines = lines.where(F.col("logfile") == logfile)
    return objects(lines, line_col)


def line_quality(lines: DataFrame) -> DataFrame:
    """Per log file: total, kept and dropped line counts, in one pass."""
    kept = parse_object(F.col("line")).isNotNull()
    return (
        lines.groupBy("logfile")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(kept).alias("kept_lines"),
        )
        .withColumn("dropped_lines", F.col("total_lines") - F.col("kept_lines"))
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """The dropped lines with their log file and line id, for inspection."""
    return lines.where(parse_object(F.col("line")).isNull()).select("logfile", "line_id", "line")


def line_quarantine_query(spark, base: str):
    """The dropped lines of the ``dim_logs`` table under ``base``."""
    from learnlytics.sources.tables import read_table

    return quarantine(read_table(spark, base, "dim_logs"))


def line_quality_query(spark, base: str):
    """Line counts per dimension log file of the ``dim_logs`` table under ``base``."""
    from learnlytics.sources.tables import read_table

    return line_quality(read_table(spark, base, "dim_logs")).select(
        "logfile", "total_lines", "kept_lines", "dropped_lines"
    )
