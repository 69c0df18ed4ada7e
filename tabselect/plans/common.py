"""Shared steps of the jobs that read a folder of registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabselect.operators.clean import ROW_KEY, clean_rows, conform_columns
from tabselect.operators.encode import attribute_frame, fit_encoders, EncoderModel
from tabselect.operators.sampling import stratified_split
from tabselect.session import compile_in_parts, read_table, stored
from tabselect.spec import REGISTRY, TableSpec, spec_from_roles

SPLIT_SEED = 42


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw registry table, header names stripped."""
    compile_in_parts(spark)
    return conform_columns(read_table(spark, data_dir, "death_records"))


def registry_spec(spark: SparkSession, data_dir: str) -> TableSpec:
    """The registry spec, checked against the stored column roles."""
    return spec_from_roles(read_table(spark, data_dir, "column_roles"), REGISTRY)


def cleaned_records(
    spark: SparkSession, data_dir: str, spec: TableSpec = REGISTRY, stable: bool = True, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Deduplicated, complete rows of the allowed classes, with their row key.

    With ``stable`` the result is stored in the shared folder, so rows are
    cleaned once however many passes follow.  ``columns`` names those needed
    besides the row key and the label; without it all stay.
    """
    raw = raw_records(spark, data_dir)
    missing = [c for c in spec.clean_required if c not in raw.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cleaned = clean_rows(raw, spec)
    if columns is not None:
        cleaned = cleaned.select(*dict.fromkeys([ROW_KEY, spec.label, *columns]))
    return stored(cleaned, "cleaned") if stable else cleaned


def split_records(
    spark: SparkSession, data_dir: str, spec: TableSpec = REGISTRY, seed: int = SPLIT_SEED, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Cleaned rows (stored) with their ``split`` column."""
    return stratified_split(spark, cleaned_records(spark, data_dir, spec, columns=columns), spec.label, seed)


def fitted_on_train(split: DataFrame, spec: TableSpec) -> tuple[DataFrame, EncoderModel]:
    """Attribute frame of every split and the encoders fitted on train."""
    frame = attribute_frame(split, spec, keep=("split",))
    model = fit_encoders(frame.filter(frame["split"] == "train"), spec)
    return frame, model
