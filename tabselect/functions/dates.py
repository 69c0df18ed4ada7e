"""Date parsing of noisy digit columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabselect.functions.text import strip_dot_zero

# Years a nanosecond timestamp can hold, the range accepted as real dates.
DEFAULT_YEAR_RANGE = (1678, 2261)


def _in_range(year: Column, year_range: tuple[int, int]) -> Column:
    """Whether a text of four digits is one of these years."""
    lo, hi = year_range
    return year.between(f"{lo:04}", f"{hi:04}")


def dmy_date(text: Column, year_range: tuple[int, int] = DEFAULT_YEAR_RANGE) -> Column:
    """Day-first date from the canonical text of a value.

    Remove one trailing ``.0`` and every non-digit, left-pad with zeros to
    eight digits and read ``ddMMyyyy``.  Longer digit strings, impossible
    dates and years outside ``year_range`` give null.
    """
    digits = F.regexp_replace(strip_dot_zero(text), r"[^0-9]", "")
    padded = F.lpad(digits, 8, "0")
    ok = (F.length(digits) <= 8) & _in_range(F.substring(padded, 5, 4), year_range)
    return F.when(ok, F.try_to_date(padded, "ddMMyyyy"))


def ymd_date(text: Column, year_range: tuple[int, int] = DEFAULT_YEAR_RANGE) -> Column:
    """Year-first date: an integer text whose digits read as ``yyyyMMdd``.

    The text must be an optional sign, digits and optionally a trailing
    ``.0``; nothing is padded, so only eight digits can form a date.
    """
    ok = text.rlike(r"^[+-]?[0-9]+(\.0)?$")
    digits = F.regexp_replace(strip_dot_zero(text), r"[^0-9]", "")
    ok = ok & (F.length(digits) == 8) & _in_range(F.substring(digits, 1, 4), year_range)
    return F.when(ok, F.try_to_date(digits, "yyyyMMdd"))
