"""Adding the records of new extracts to a typed registry, each of them once.

Extracts hold text.  Their cells are converted to the registry's types, rows
with a cell that can't be are set apart, and of the rest only records that the
registry lacks are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.functions import strip_ws

_NUMBER = r"^[+-]?(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def typed_cell(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """A cell's value in a column of type ``kind``, and whether it has none though it should.

    Text stays as it is.  For numbers white space around the text is ignored and
    a blank cell is null; anything else must be a finite decimal number, and a
    whole one of 64 bits for an integer column (``2.0`` and ``1e3`` are whole).
    """
    if isinstance(kind, T.StringType):
        return text, F.lit(False)
    bare = strip_ws(text)
    number = F.when(bare.rlike(_NUMBER), bare)
    if isinstance(kind, T.LongType):
        whole, part = (F.regexp_extract(number, _NUMBER, i) for i in (1, 2))
        exponent = F.coalesce(F.regexp_extract(number, _NUMBER, 3).try_cast("int"), F.lit(0))
        # Places between the decimal point and the last digit that isn't zero.
        significant = F.regexp_replace(F.concat(whole, part), "0+$", "")
        places = F.length(significant) - F.length(whole) - exponent
        value = F.when((significant == "") | (places <= 0), number.try_cast("decimal(38,0)").try_cast("bigint"))
    else:
        value = number.try_cast("double")
        value = F.when(F.abs(value) < float("inf"), value)
    return value, F.coalesce(bare != "", F.lit(False)) & value.isNull()


def typed_rows(extracts: DataFrame, schema: T.StructType) -> DataFrame:
    """``path``, ``row_number``, ``unusable`` (names of columns) and the typed columns of ``schema``."""
    cells = {f.name: typed_cell(F.col(f.name), f.dataType) for f in schema}
    unusable = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, (_, bad) in cells.items()]))
    return extracts.select(
        "path", "row_number", unusable.alias("unusable"), *[value.alias(name) for name, (value, _) in cells.items()]
    )


def missing_records(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``rows`` that ``registry`` lacks, by all of its columns; of equal ones that with the smallest
    ``path``, then ``row_number``.

    Null and NaN count as equal, text compares exactly.  Registry rows are first
    narrowed down to those whose hash an extract row has, so with small extracts
    the registry is read once and not shuffled.
    """
    columns = registry.columns
    # Null for NaN and 0.0 for -0.0: equal records then have equal hashes.
    cells = [
        (F.nanvl(F.col(f.name), F.lit(None).cast("double")) + 0.0).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in registry.schema
    ]
    digest = F.xxhash64(*columns).alias("digest")
    new = rows.select(F.struct("path", "row_number").alias("at"), *cells).select("*", digest)
    held = registry.select(F.lit(None).cast(new.schema["at"].dataType).alias("at"), *cells).select("*", digest)
    held = held.join(new.select("digest").distinct(), "digest", "left_semi")
    first = new.unionByName(held).groupBy("digest", *columns).agg(F.min("at").alias("at"), F.count_if(F.col("at").isNull()).alias("held"))
    return first.where("held = 0").select("at.*", *columns)
