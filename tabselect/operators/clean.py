"""Cleaning and derivation of raw registry rows.

Order matters: copies are removed over every raw column first, before the
label is stripped and before any column is dropped, so rows that differ
only in label padding or in a dropped column both survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.functions import (
    code_group,
    dmy_date,
    strip_ws,
    value_text,
)
from tabselect.session import stored
from tabselect.spec import TableSpec

ROW_KEY = "row_key"
# Rows that one value of ``bitmap_construct_agg`` has bits for.
BLOCK_ROWS = 32_768


def conform_columns(df: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Strip white space around header names and fail naming any missing
    required column."""
    renamed = df.toDF(*[c.strip() for c in df.columns])
    missing = [c for c in required if c not in renamed.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return renamed


def row_digests(df: DataFrame) -> list[Column]:
    """Two columns that are both equal for copies of a row only: 128 bits of hash over all columns.

    Null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    # A null alone leaves a hash as it is, so whether there is one is hashed too.
    cells = [part for name in df.columns for part in (F.col(name), F.isnull(name))]
    return [F.xxhash64(*cells).alias("_digest"), F.xxhash64(F.lit(1), *cells).alias("_digest2")]


def dedup_rows(df: DataFrame) -> DataFrame:
    """One copy of each row of a table read from files, comparing every column
    (null equals null, NaN equals NaN).

    Only digests of the rows and their places in the files are shuffled.  Of
    each row the first place counts, noted as one bit for each row of the table;
    with these bits at hand the table is read again and filtered.
    """
    file, row = F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    first = df.select(*row_digests(df), F.struct(file, row).alias("_place")).groupBy("_digest", "_digest2").agg(F.min("_place").alias("_place"))
    block, bit = F.floor(F.col("_row") / BLOCK_ROWS).alias("_block"), F.col("_row") % BLOCK_ROWS
    bits = first.select("_place.*").groupBy("_file", block).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = df.select("*", file, row).withColumn("_block", block).join(F.broadcast(stored(bits, "first-copies")), ["_file", "_block"])
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns)


def _not_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_incomplete(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Remove rows where any ``required`` column is null (or NaN)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & _not_missing(df, name)
    return df.filter(cond)


def filter_labels(df: DataFrame, label: str, classes: tuple[str, ...]) -> DataFrame:
    """Strip white space around the label and keep the allowed classes,
    case-sensitively."""
    stripped = df.withColumn(label, strip_ws(F.col(label)))
    return stripped.filter(F.col(label).isin(*classes))


def prune_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in the data's order."""
    wanted = set(keep)
    return df.select(*[c for c in df.columns if c in wanted])


def with_row_key(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add a stable row identity: the MD5 of the row's JSON text.

    It depends only on the values, never on partitioning, so splits and
    samples keyed by it are repeatable.  Call it on distinct rows.
    """
    cols = columns or df.columns
    return df.withColumn(ROW_KEY, F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]))))


def clean_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate, drop incomplete rows and keep allowed labels; adds the
    row key computed on the raw (deduplicated) row."""
    distinct = dedup_rows(df)
    keyed = with_row_key(distinct)
    complete = drop_incomplete(keyed, spec.clean_required)
    return filter_labels(complete, spec.label, spec.classes)


def derive_attributes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the derived attributes: year (double) and month (unpadded text) of
    each day-first date column, null when it is absent or invalid, and the
    group of each hierarchical code (unknown when the code is absent)."""
    new: dict[str, Column] = {}
    # A column of its own for each date, so that it is parsed once for both parts.
    dates = {source: dmy_date(value_text(df, source)) if source in df.columns else F.lit(None).cast("date") for source in spec.dates}
    dated = df.withColumns({f"_{source}_date": date for source, date in dates.items()})
    for source, (year_col, month_col) in spec.dates.items():
        new[year_col] = F.year(f"_{source}_date").cast("double")
        new[month_col] = F.month(f"_{source}_date").cast("string")
    for source, group_col in spec.codes.items():
        if source in df.columns:
            new[group_col] = code_group(value_text(df, source))
        else:
            new[group_col] = F.lit("IGNORADO")
    return dated.withColumns(new).drop(*[f"_{source}_date" for source in dates])
