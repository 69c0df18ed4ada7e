"""Encoders fitted on training rows and applied to every split.

``attribute_frame`` turns cleaned rows into the 29 canonical attributes:
numbers as doubles, flags as numbers, categories as normalised text.
``fit_encoders`` learns, from training rows only, the medians and ranges of
the numeric attributes, the one-hot vocabularies and the frequency shares;
``EncoderModel.transform`` emits one ``features`` array per row.

Fitted state is tiny except the frequency tables, which stay DataFrames and
are joined; Spark broadcasts those that are small.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabselect.functions import MONTH_EXEMPT_TOKENS, bare_category, flag_value, known_category, value_text
from tabselect.operators.clean import ROW_KEY, derive_attributes
from tabselect.operators.stats import percentile_aggs, value_counts, with_running_counts
from tabselect.session import compile_in_parts, stored
from tabselect.spec import TableSpec

# Largest one-hot vocabulary accepted for one attribute.
MAX_VOCABULARY = 5_000


def attribute_frame(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical attributes of cleaned rows, plus the label, the row key and
    any ``keep`` columns present."""
    compile_in_parts(df.sparkSession)
    derived = derive_attributes(df, spec)
    # Texts get a step of their own, so that each is made once and not for every rule that looks at it.
    categories = spec.onehot + spec.frequency
    texts = {a: value_text(derived, a) if a in derived.columns else F.lit(None).cast("string") for a in spec.flags + categories}
    derived = derived.withColumns({a: bare_category(text) if a in categories else text for a, text in texts.items()})
    cols: list[Column] = []
    for a in spec.numeric:
        if a in derived.columns:
            c = F.col(a).try_cast("double")
            cols.append(F.when(~F.isnan(c), c).alias(a))
        else:
            cols.append(F.lit(None).cast("double").alias(a))
    for a in spec.flags:
        cols.append(flag_value(F.col(a)).alias(a))
    for a in categories:
        # In a month column 9 is September.
        cols.append(known_category(F.col(a), exempt=MONTH_EXEMPT_TOKENS if a in spec.months else ()).alias(a))
    extra = [c for c in (ROW_KEY, spec.label) + tuple(keep) if c in derived.columns]
    return derived.select(*extra, *cols)


def _long_categories(frame: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    pairs = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    )
    return frame.select(pairs.alias("_p")).select("_p.attribute", "_p.value")


def fit_numeric(frame: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Per attribute: median of non-null values, nulls filled, min and max.

    An all-null attribute has a null median; it is filled with 0.
    """
    spark = frame.sparkSession
    long = frame.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("_p")
    ).select("_p.attribute", "_p.value")
    nulls = long.groupBy("attribute").agg(F.count_if(F.col("value").isNull()).alias("nulls"))
    present = long.filter(F.col("value").isNotNull())
    counts = with_running_counts(value_counts(present, ["attribute"], "value"), ["attribute"], "value")
    stats = counts.groupBy("attribute").agg(
        *percentile_aggs("value", {"median": 0.5}),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = spark.createDataFrame([(a, i) for i, a in enumerate(attributes)], "attribute string, _i int")
    return (
        names.join(nulls, "attribute", "left")
        .join(stats, "attribute", "left")
        .select(
            "attribute",
            "median",
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce("min", F.lit(0.0)).alias("min"),
            F.coalesce("max", F.lit(0.0)).alias("max"),
            "_i",
        )
        .orderBy("_i")
        .drop("_i")
    )


def fit_vocabulary(frame: DataFrame, attributes: tuple[str, ...], max_size: int = MAX_VOCABULARY) -> DataFrame:
    """``(attribute, value, position, rows)``: each attribute's values sorted
    as text, numbered from 0."""
    counts = _long_categories(frame, attributes).groupBy("attribute", "value").agg(F.count("*").alias("rows"))
    w = Window.partitionBy("attribute").orderBy("value")
    return counts.withColumn("position", (F.row_number().over(w) - 1).cast("int")).select(
        "attribute", "value", "position", "rows"
    )


def fit_frequency(frame: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """``(attribute, value, rows, share)`` with share = rows / all rows given."""
    total = frame.count()
    counts = _long_categories(frame, attributes).groupBy("attribute", "value").agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / total)


@dataclass
class EncoderModel:
    """Fitted state of the registry encoders."""

    spec: TableSpec
    numeric: dict[str, dict]
    vocabulary: dict[str, list[str]]
    frequency: DataFrame
    frequency_rows: int = 0
    catalog_rows: list[tuple] = field(default_factory=list)

    @property
    def n_features(self) -> int:
        return len(self.catalog_rows)

    def catalog(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.catalog_rows,
            "feature_index int, feature_name string, attribute string, attribute_index int, role string",
        )

    def numeric_expr(self, a: str) -> Column:
        st = self.numeric[a]
        fill = st["median"] if st["median"] is not None else 0.0
        lo, hi = st["min"], st["max"]
        rng = hi - lo if hi != lo else 1.0
        x = F.coalesce(F.col(a), F.lit(float(fill)))
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), (x - F.lit(float(lo))) / F.lit(float(rng))))

    def transform(self, frame: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns plus ``label``-free ``features`` (array<double>)."""
        spec = self.spec
        keep = [c for c in (keep or []) if c in frame.columns]
        joined = frame
        freq_cols = []
        for a in spec.frequency:
            table = self.frequency.filter(F.col("attribute") == a).select(
                F.col("value").alias(a), F.col("share").alias(f"_{a}_freq")
            )
            joined = joined.join(table, a, "left")
            freq_cols.append(F.coalesce(F.col(f"_{a}_freq"), F.lit(0.0)))
        head = [self.numeric_expr(a) for a in spec.numeric] + [F.col(a).cast("double") for a in spec.flags]
        blocks = [F.array(*head)]
        for a in spec.onehot:
            vocab = self.vocabulary.get(a, [])
            if vocab:
                blocks.append(onehot_block(F.col(a), vocab))
        blocks.append(F.array(*freq_cols))
        return joined.select(*keep, F.concat(*blocks).alias("features"))

    def save(self, path: str) -> None:
        """Store the fitted state as JSON and Parquet under ``path``."""
        spark = self.frequency.sparkSession
        meta = {"numeric": self.numeric, "vocabulary": self.vocabulary, "frequency_rows": self.frequency_rows}
        spark.createDataFrame([(json.dumps(meta),)], "state string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "state")
        )
        self.frequency.write.mode("overwrite").parquet(os.path.join(path, "frequency"))

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: TableSpec) -> "EncoderModel":
        meta = json.loads(spark.read.text(os.path.join(path, "state")).first()[0])
        freq = spark.read.parquet(os.path.join(path, "frequency"))
        model = cls(spec, meta["numeric"], meta["vocabulary"], freq, meta["frequency_rows"])
        model.catalog_rows = build_catalog(spec, model.vocabulary)
        return model


def onehot_block(c: Column, vocabulary: list[str]) -> Column:
    """Indicator array over ``vocabulary``: 1.0 at the value's position,
    all zeros for an unseen value.

    It is cut out of one constant array with a single 1.0, which takes one
    lookup per row however wide the vocabulary.
    """
    size = len(vocabulary)
    place = F.coalesce(F.array_position(F.array(*map(F.lit, vocabulary)), c), F.lit(0)).cast("int")
    pattern = F.array(*[F.lit(float(i == size)) for i in range(1, 2 * size + 1)])
    return F.slice(pattern, size + 1 - place, size)


def build_catalog(spec: TableSpec, vocabulary: dict[str, list[str]]) -> list[tuple]:
    """Feature catalog rows in block order: numeric, flag, one-hot, frequency."""
    rows = []
    idx = 0
    for ai, a in enumerate(spec.attributes):
        role = spec.role_of(a)
        if role in ("numeric", "flag"):
            names = [a]
        elif role == "onehot":
            names = [f"{a}_{v}" for v in vocabulary.get(a, [])]
        else:
            names = [f"{a}_freq"]
        for n in names:
            rows.append((idx, n, a, ai, role))
            idx += 1
    return rows


def fit_encoders(train_frame: DataFrame, spec: TableSpec, max_vocabulary: int = MAX_VOCABULARY) -> EncoderModel:
    """Learn every encoder from the training rows of ``train_frame``."""
    numeric_rows = fit_numeric(train_frame, spec.numeric).collect()
    numeric = {
        r["attribute"]: {"median": r["median"], "nulls": r["nulls"], "min": r["min"], "max": r["max"]}
        for r in numeric_rows
    }
    vocab_df = stored(fit_vocabulary(train_frame, spec.onehot), "vocabulary")
    sizes = vocab_df.groupBy("attribute").count().collect()
    too_big = [r["attribute"] for r in sizes if r["count"] > max_vocabulary]
    if too_big:
        raise ValueError(
            f"one-hot vocabulary above {max_vocabulary} values for: {', '.join(too_big)}; "
            "encode them by frequency instead"
        )
    vocabulary: dict[str, list[str]] = {a: [] for a in spec.onehot}
    for r in vocab_df.orderBy("attribute", "position").collect():
        vocabulary[r["attribute"]].append(r["value"])
    freq = stored(fit_frequency(train_frame, spec.frequency), "frequency")
    freq_rows = freq.count()
    model = EncoderModel(spec, numeric, vocabulary, freq, freq_rows)
    model.catalog_rows = build_catalog(spec, vocabulary)
    return model


def encode_labels(df: DataFrame, label: str) -> dict[str, int]:
    """Labels present, sorted as text, numbered from 0 (bounded by the
    allowed classes)."""
    labels = sorted(r[0] for r in df.select(label).distinct().limit(10_001).collect())
    if len(labels) > 10_000:
        raise ValueError("too many labels")
    return {lab: i for i, lab in enumerate(labels)}


def label_id_expr(label: str, mapping: dict[str, int]) -> Column:
    expr = F.lit(None).cast("int")
    for lab, i in mapping.items():
        expr = F.when(F.col(label) == F.lit(lab), F.lit(i)).otherwise(expr)
    return expr.cast("int")
