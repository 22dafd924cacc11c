"""Scalar column expressions: parsing, time arithmetic and unit formulas.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run's start time is written in its path as yyyyMMdd_HHmmss.
RUN_TOKEN_PATTERN = r"(\d{8}_\d{6})"

# A decimal literal with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, carriage returns and tabs included.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

_EPOCH = datetime.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not
    reach comparisons or aggregates."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def strip(c: Column | str) -> Column:
    """Removes surrounding white space of any kind, not only blanks."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def parse_number(c: Column | str) -> Column:
    """A trimmed field read as a double when it is a decimal literal, else NULL.

    Tokens such as ``nan``, ``ERR``, ``--`` or ``ovf`` and empty fields are NULL.
    """
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def run_start(path: Column | str) -> Column:
    """Run start parsed from the first ``yyyyMMdd_HHmmss`` token of a path.

    The result is a timestamp without zone; it is NULL when the path has no
    token or the token is not a valid date and time (month 13, hour 25).
    """
    tok = F.regexp_extract(_col(path), RUN_TOKEN_PATTERN, 1)

    def part(start: int, length: int) -> Column:
        return F.substring(tok, start, length).try_cast("int")

    sec = part(14, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), sec)
    return F.when((tok != "") & (sec < 60), ts)


def event_time(start: Column | str, elapsed_s: Column | str) -> Column:
    """Start plus elapsed seconds, truncated toward zero to whole milliseconds.

    The elapsed time is taken as the decimal number that was logged: 1.001 s are
    1001 ms, although the product of the doubles lies just below. NULL when
    either input is NULL or the elapsed time is NaN.
    """
    millis = (nan_to_null(elapsed_s).try_cast("decimal(18,6)") * 1000).try_cast("long")
    return F.timestamp_add("MILLISECOND", millis, _col(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds between two timestamps as a double (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a timestamp without zone."""
    return seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def round_half_away(c: Column | str, decimals: int = 2) -> Column:
    """Rounds half away from zero on the shortest decimal form of the double,
    so 0.895 gives 0.90 and -0.895 gives -0.90 (Spark's ``round``)."""
    return F.round(_col(c), decimals)


def divider_resistance(v: Column | str, supply: Column | float = 5.0, load: Column | float = 1e6) -> Column:
    """Sensor resistance of a voltage divider, (supply - V) / V * load.

    NULL at V = 0 instead of an error.
    """
    supply_c = supply if isinstance(supply, Column) else F.lit(float(supply))
    load_c = load if isinstance(load, Column) else F.lit(float(load))
    vc = _col(v)
    return F.try_divide(supply_c - vc, vc) * load_c


def sensor_number(sensor_id: Column | str) -> Column:
    """The integer after the channel prefix, so that R2 sorts before R10."""
    return F.regexp_extract(_col(sensor_id), r"(\d+)$", 1).try_cast("int")


def normalize_label(c: Column | str) -> Column:
    """Lower-cased label without surrounding white space (site names)."""
    return F.lower(strip(c))
