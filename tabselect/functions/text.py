"""Text forms of cell values.

Registry codes and dates arrive as strings, as integers or as doubles such
as ``9072021.0``.  Every text rule works on one canonical text of a value:
strings as stored, integers as digits, whole doubles as integers (never in
scientific notation), other finite doubles in their shortest form, and the
infinities as ``inf`` and ``-inf``.  NaN has no text, like null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole doubles below this magnitude print exactly through a 64-bit integer.
_WHOLE_LIMIT = 9.0e18


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def strip_dot_zero(c: Column) -> Column:
    """Remove one trailing ``.0``."""
    # Few texts hold one, and looking for it is much cheaper than a pattern.
    return F.when(c.contains(".0"), F.regexp_replace(c, r"\.0$", "")).otherwise(c)


def _double_text(c: Column) -> Column:
    whole = (F.floor(c) == c) & (F.abs(c) < F.lit(_WHOLE_LIMIT))
    return (
        F.when(F.isnan(c), F.lit(None).cast("string"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(whole, c.cast("bigint").cast("string"))
        .otherwise(c.cast("string"))
    )


def value_text_of(c: Column, data_type: T.DataType) -> Column:
    """Canonical text of column ``c`` whose Spark type is ``data_type``."""
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _double_text(c.cast("double"))
    if isinstance(data_type, T.DecimalType):
        return _double_text(c.cast("double"))
    return c.cast("string")


def value_text(df: DataFrame, name: str) -> Column:
    """Canonical text of the column ``name`` of ``df``."""
    return value_text_of(F.col(name), df.schema[name].dataType)
