"""Jobs of the preparation stage, each over a folder of registry tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; the folder
holds ``death_records`` and ``column_roles`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.functions import strip_ws
from tabselect.operators.clean import ROW_KEY, dedup_rows as _dedup, drop_incomplete as _drop
from tabselect.operators.clean import filter_labels as _filter
from tabselect.operators.encode import attribute_frame, fit_frequency
from tabselect.plans.common import cleaned_records, raw_records, split_records
from tabselect.session import stored
from tabselect.spec import REGISTRY


def minimum_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean scaled age and mean facility frequency per split and class.

    The smallest end-to-end check of preparation: clean, split 70/15/15,
    fit the age range and the facility shares on training rows only, and
    apply them to every split.
    """
    spec = REGISTRY
    split = split_records(spark, data_dir, spec, columns=(spec.age, "CODESTAB"))
    frame = attribute_frame(split, spec, keep=("split",)).select(
        "split", spec.label, spec.age, "CODESTAB"
    )
    train = frame.filter(F.col("split") == "train")
    rng = train.agg(F.min(spec.age).alias("lo"), F.max(spec.age).alias("hi")).first()
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = hi - lo if hi != lo else 1.0
    shares = fit_frequency(train, ("CODESTAB",)).select(F.col("value").alias("CODESTAB"), "share")
    scaled = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col(spec.age) - lo) / F.lit(width)))
    return (
        frame.join(shares, "CODESTAB", "left")
        .groupBy("split", F.col(spec.label).alias("label"))
        .agg(
            F.count("*").alias("rows"),
            F.avg(scaled).alias("mean_scaled_age"),
            F.avg(F.coalesce(F.col("share"), F.lit(0.0))).alias("mean_facility_frequency"),
        )
    )


def _per_raw_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, raw_text, rows)``: distinct canonical texts of the
    columns with their row counts; later rules run on this small table."""
    from tabselect.operators.profile import text_long

    present = [c for c in columns if c in df.columns]
    return (
        text_long(df, present)
        .groupBy("column_name", F.col("value").alias("raw_text"))
        .agg(F.count("*").alias("rows"))
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each raw row, all columns compared exactly."""
    return _dedup(raw_records(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have an age at death and a label."""
    return _drop(raw_records(spark, data_dir), REGISTRY.clean_required)


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the allowed classes, label stripped of white space."""
    return _filter(raw_records(spark, data_dir), REGISTRY.label, REGISTRY.classes)


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows restricted to the columns whose role keeps them."""
    from tabselect.operators.clean import prune_columns as _prune
    from tabselect.session import read_table
    from tabselect.spec import kept_columns

    raw = raw_records(spark, data_dir)
    keep = kept_columns(read_table(spark, data_dir, "column_roles"), raw.columns, REGISTRY.keep_roles)
    return _prune(raw, keep)


def clean_dmy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first parse of each distinct raw date text."""
    from tabselect.functions import dmy_date

    texts = _per_raw_text(raw_records(spark, data_dir), list(REGISTRY.dates))
    return texts.select("column_name", "raw_text", dmy_date(F.col("raw_text")).alias("parsed_date"), F.col("rows").cast("bigint"))


def clean_ymd_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-first parse of each distinct raw date text."""
    from tabselect.functions import ymd_date

    texts = _per_raw_text(raw_records(spark, data_dir), list(REGISTRY.dates))
    return texts.select("column_name", "raw_text", ymd_date(F.col("raw_text")).alias("parsed_date"), F.col("rows").cast("bigint"))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year (numeric) and month (unpadded text) derived from each raw date text."""
    from tabselect.functions import dmy_date

    texts = _per_raw_text(raw_records(spark, data_dir), list(REGISTRY.dates))
    d = dmy_date(F.col("raw_text"))
    return texts.select(
        "column_name", "raw_text", F.year(d).cast("double").alias("year"), F.month(d).cast("string").alias("month"),
        F.col("rows").cast("bigint"),
    )


def code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit occupation group of each distinct raw occupation code."""
    from tabselect.functions import code_group

    (source,) = list(REGISTRY.codes)
    texts = _per_raw_text(raw_records(spark, data_dir), [source])
    return texts.select("raw_text", code_group(F.col("raw_text")).alias("occupation_group"), F.col("rows").cast("bigint"))


# Coded categories normalised by the category rule (months excluded).
NORMALIZED_COLUMNS = [
    "RACACOR", "ESTCIV", "ESC", "LOCOCOR", "ASSISTMED", "EXAME", "CIRURGIA", "NECROPSIA",
    "res_SIGLA_UF", "res_REGIAO", "ocor_SIGLA_UF", "ocor_REGIAO",
    "NATURAL", "CODMUNNATU", "CODMUNRES", "CODMUNOCOR", "CODESTAB",
]


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical category text of each distinct raw value."""
    from tabselect.functions import normalize_category

    texts = _per_raw_text(raw_records(spark, data_dir), NORMALIZED_COLUMNS)
    return texts.select("column_name", "raw_text", normalize_category(F.col("raw_text")).alias("normalized"), F.col("rows").cast("bigint"))


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric value of each distinct raw yes/no flag text."""
    from tabselect.functions import flag_value

    texts = _per_raw_text(raw_records(spark, data_dir), list(REGISTRY.flags))
    return texts.select("column_name", "raw_text", flag_value(F.col("raw_text")).alias("value"), F.col("rows").cast("bigint"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class of the seeded 70/15/15 split."""
    split = split_records(spark, data_dir, REGISTRY, columns=())
    return split.groupBy("split", F.col(REGISTRY.label).alias("label")).agg(F.count("*").cast("bigint").alias("rows"))


# Seeds of the 20 repeated experiments and the size of their training sample.
EXPERIMENT_SEEDS = list(range(42, 62))
SAMPLE_ROWS = 4_000


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows drawn per seed and class by the stratified training sample."""
    from tabselect.operators.sampling import stratified_sample_flags

    split = split_records(spark, data_dir, REGISTRY, columns=())
    train = split.filter(F.col("split") == "train")
    sample, _ = stratified_sample_flags(spark, train, REGISTRY.label, EXPERIMENT_SEEDS, SAMPLE_ROWS)
    return sample.groupBy(F.col("seed").cast("int").alias("seed"), F.col(REGISTRY.label).alias("label")).agg(
        F.count("*").cast("bigint").alias("rows")
    )


def _all_cleaned_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of all cleaned rows, derived once and stored.

    They come without the row key, which costs more to make and to store than they do.
    """
    cleaned = cleaned_records(spark, data_dir, REGISTRY, stable=False).drop(ROW_KEY)
    return stored(attribute_frame(cleaned, REGISTRY), "attributes")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each numeric attribute over all cleaned rows, and the nulls
    it fills."""
    from tabselect.operators.encode import fit_numeric

    frame = _all_cleaned_frame(spark, data_dir)
    return fit_numeric(frame, REGISTRY.numeric).select("attribute", "median", "nulls")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of each numeric attribute and the mean of its scaled values."""
    from tabselect.operators.encode import fit_encoders

    frame = _all_cleaned_frame(spark, data_dir)
    model = fit_encoders(frame, REGISTRY)
    means = frame.agg(*[F.avg(model.numeric_expr(a)).alias(a) for a in REGISTRY.numeric]).first()
    rows = [(a, float(model.numeric[a]["min"]), float(model.numeric[a]["max"]), means[a]) for a in REGISTRY.numeric]
    return spark.createDataFrame(rows, "attribute string, min double, max double, mean_scaled double")


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each one-hot attribute over all cleaned rows."""
    from tabselect.operators.encode import fit_vocabulary

    return fit_vocabulary(_all_cleaned_frame(spark, data_dir), REGISTRY.onehot).select(
        "attribute", "value", "position", F.col("rows").cast("bigint")
    )


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned rows of each place and facility code."""
    return fit_frequency(_all_cleaned_frame(spark, data_dir), REGISTRY.frequency).select(
        "attribute", "value", F.col("rows").cast("bigint"), "share"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels present after cleaning, numbered in text order."""
    from tabselect.operators.encode import encode_labels as _labels, label_id_expr

    cleaned = cleaned_records(spark, data_dir, REGISTRY, stable=False)
    counts = stored(cleaned.groupBy(F.col(REGISTRY.label).alias("label")).agg(F.count("*").cast("bigint").alias("rows")), "labels")
    return counts.select("label", label_id_expr("label", _labels(counts, "label")).alias("label_id"), "rows")


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded feature with its name and owning attribute."""
    from tabselect.operators.encode import fit_encoders

    model = fit_encoders(_all_cleaned_frame(spark, data_dir), REGISTRY)
    return model.catalog(spark)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector and label id per cleaned row (encoders fitted on
    all cleaned rows)."""
    from tabselect.operators.encode import encode_labels as _labels, fit_encoders, label_id_expr

    frame = _all_cleaned_frame(spark, data_dir)
    model = fit_encoders(frame, REGISTRY)
    mapping = _labels(frame, REGISTRY.label)
    encoded = model.transform(frame.withColumn("label_id", label_id_expr(REGISTRY.label, mapping)), keep=["label_id"])
    return encoded.select("label_id", "features")


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, and class counts overall and per split."""
    from tabselect.operators.prepare import report_counts

    raw = raw_records(spark, data_dir)
    split = split_records(spark, data_dir, REGISTRY, columns=())
    return report_counts(raw, split, REGISTRY)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the registry for the search and store it; returns rows and
    encoded width per split and class."""
    from tabselect.plans.modelling import prepared_registry

    return prepared_registry(spark, data_dir).summary()
