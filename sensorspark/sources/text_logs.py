"""Tolerant parsing of raw CSV log lines.

Lines are split on commas and read by position; the header is never used for
names. A field is a number only when, trimmed, it is a decimal literal; any
other token reads as NULL. Lines are classified so that callers can keep data
lines, set aside malformed ones and count skipped headers and comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorspark.functions.columns import NUMBER_PATTERN, parse_number, strip
from sensorspark.schema import LINE_FIELDS

N_FIELDS = len(LINE_FIELDS)
HEADER_PREFIX = "Time"
COMMENT_PREFIX = "#"


def classify_lines(lines: DataFrame, line_col: str = "line", header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Adds ``fields`` (array), ``n_fields``, ``kind`` and ``reason``.

    ``kind`` is ``blank``, ``header``, ``comment`` or ``data``. ``reason`` is
    the first problem of the line, or NULL for a clean data line: blank,
    header, comment, short (fewer than 20 fields), long (more than 20) or
    bad_field (a field that is neither empty nor a number).
    """
    line = F.col(line_col)
    fields = F.split(line, ",", -1)
    kind = (
        F.when(strip(line) == "", "blank")
        .when(line.startswith(header_prefix), "header")
        .when(line.startswith(COMMENT_PREFIX), "comment")
        .otherwise("data")
    )
    bad_field = F.exists(fields, lambda f: (strip(f) != "") & ~strip(f).rlike(NUMBER_PATTERN))
    out = lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields").cast("int"))
    out = out.withColumn("kind", kind)
    reason = (
        F.when(F.col("kind") != "data", F.col("kind"))
        .when(F.col("n_fields") < N_FIELDS, "short")
        .when(F.col("n_fields") > N_FIELDS, "long")
        .when(bad_field, "bad_field")
    )
    return out.withColumn("reason", reason)


def field(fields_col: str, position: int):
    """The number at a 1-based position of a split line, NULL when absent."""
    return parse_number(F.try_element_at(F.col(fields_col), F.lit(position)))


def parse_fields(classified: DataFrame, fields_col: str = "fields") -> DataFrame:
    """Typed positional columns ``time_s`` .. ``r14`` from the split fields.

    Missing trailing fields are NULL and fields beyond the 20th are ignored.
    """
    typed = [field(fields_col, i + 1).alias(name) for i, name in enumerate(LINE_FIELDS)]
    keep = [c for c in classified.columns if c not in LINE_FIELDS]
    return classified.select(*keep, *typed)
