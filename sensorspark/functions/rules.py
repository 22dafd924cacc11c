"""Physical validity rules of resampled rows.

Two rule sets exist on purpose. The audit flags impossible values of
humidity, CO, heater voltage and resistance; cleaning additionally bounds
temperature and flow and treats a missing mean as a failure. A row can thus
be neither invalid nor clean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit limits: humidity in [0, 100] %, CO >= 0 ppm, heater in (0, 1.2] V,
# resistance > 0.
RH_MIN, RH_MAX = 0.0, 100.0
CO_MIN = 0.0
HEATER_MIN_EXCL, HEATER_MAX = 0.0, 1.2
RES_MIN_EXCL = 0.0
# Cleaning also bounds temperature to [-30, 80] degrees C and needs flow > 0.
TEMP_MIN, TEMP_MAX = -30.0, 80.0
FLOW_MIN_EXCL = 0.0


def invalid_flags(
    rh: str = "rh_mean",
    co: str = "co_mean",
    heater: str = "heater_v_mean",
    res: str = "res_mean",
) -> dict[str, Column]:
    """Named rule breaches; a NULL measure breaks no rule."""
    flags = {
        "rh_bad": (F.col(rh) < RH_MIN) | (F.col(rh) > RH_MAX),
        "co_bad": F.col(co) < CO_MIN,
        "heater_bad": (F.col(heater) <= HEATER_MIN_EXCL) | (F.col(heater) > HEATER_MAX),
        "res_bad": F.col(res) <= RES_MIN_EXCL,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def is_invalid(**names: str) -> Column:
    """True when any audit rule is broken."""
    flags = list(invalid_flags(**names).values())
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def clean_predicate(
    rh: str = "rh_mean",
    co: str = "co_mean",
    temp: str = "temp_mean",
    flow: str = "flow_mean",
    heater: str = "heater_v_mean",
    res: str = "res_mean",
) -> Column:
    """True when every measure lies in its physical range; NULL fails."""
    cond = (
        F.col(rh).between(RH_MIN, RH_MAX)
        & (F.col(co) >= CO_MIN)
        & F.col(temp).between(TEMP_MIN, TEMP_MAX)
        & (F.col(flow) > FLOW_MIN_EXCL)
        & (F.col(heater) > HEATER_MIN_EXCL)
        & (F.col(heater) <= HEATER_MAX)
        & (F.col(res) > RES_MIN_EXCL)
    )
    return F.coalesce(cond, F.lit(False))
