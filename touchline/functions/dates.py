"""Date and rounding expressions shared by the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-01-20"


def as_date(value) -> Column:
    """A literal date from a ``date`` or an ISO string (a Column passes through)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole calendar years from ``birth`` to ``as_of``.

    A 29 February birthday completes its year on 1 March in common years,
    because (2, 28) sorts before (2, 29).
    """
    before = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def round_ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    Integer arithmetic avoids the double rounding of a decimal or floating
    division; null when ``den`` is zero or null.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    mag = F.floor((F.abs(n) * (2 * scale) + d) / (2 * d))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))
