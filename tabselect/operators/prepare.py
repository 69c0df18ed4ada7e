"""The whole preparation chain, from raw registry rows to stored splits.

Clean, derive, split 70/15/15, fit the encoders on training rows only,
encode every split, and store the encoded rows partitioned by split, with
the feature catalog, the class mapping, the fitted encoders and a report.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.operators.clean import ROW_KEY, clean_rows, conform_columns, row_digests
from tabselect.operators.encode import (
    EncoderModel,
    attribute_frame,
    encode_labels,
    fit_encoders,
    label_id_expr,
)
from tabselect.operators.sampling import stratified_split
from tabselect.session import path_exists, stored
from tabselect.spec import REGISTRY, TableSpec, kept_columns, spec_from_roles


SPLITS = ("train", "val", "test")
STORED_PARTS = (*(f"encoded/split={name}" for name in SPLITS), "catalog", "classes", "columns", "encoders/state", "encoders/frequency", "report", "meta")
# What preparation does with columns of these roles; all others are removed.
FATES = {
    "target": "target", "date_dmy": "replaced", "code": "replaced", "numeric": "attribute", "flag": "attribute",
    "categorical": "attribute", "categorical_month": "attribute", "frequency": "attribute",
}


def column_report(columns: list[str], roles: DataFrame, catalog: DataFrame, spec: TableSpec) -> DataFrame:
    """Role, fate and number of encoded features of each raw column and derived attribute."""
    derived = [a for pair in spec.dates.values() for a in pair] + list(spec.codes.values())
    names = roles.sparkSession.createDataFrame([(name,) for name in dict.fromkeys([*columns, *derived])], "column_name string")
    features = catalog.groupBy(F.col("attribute").alias("column_name")).agg(F.count("*").cast("int").alias("n_features"))
    fate = F.coalesce(*[F.when(F.col("role") == role, F.lit(what)) for role, what in FATES.items()], F.lit("removed"))
    return names.join(roles, "column_name", "left").join(features, "column_name", "left").select(
        "column_name", "role", fate.alias("fate"), "reason", "derived_from", F.coalesce("n_features", F.lit(0)).alias("n_features")
    )


def report_counts(raw: DataFrame, split: DataFrame, spec: TableSpec) -> DataFrame:
    """``(stage, label, rows)``: raw and deduplicated totals, then cleaned,
    train, val and test rows per class and in all."""
    spark = raw.sparkSession
    n_raw = raw.count()
    n_dedup = raw.select(*row_digests(raw)).distinct().count()
    head = spark.createDataFrame([("raw", "all", n_raw), ("deduplicated", "all", n_dedup)], "stage string, label string, rows bigint")
    per = split.groupBy("split", F.col(spec.label).alias("label")).agg(F.count("*").alias("rows"))
    rolled = per.rollup("split", "label").agg(F.sum("rows").alias("rows"))
    split_rows = rolled.filter(F.col("split").isNotNull()).select(
        F.col("split").alias("stage"), F.coalesce(F.col("label"), F.lit("all")).alias("label"), "rows"
    )
    cleaned_all = rolled.filter(F.col("split").isNull()).select(F.lit("cleaned").alias("stage"), F.lit("all").alias("label"), "rows")
    cleaned_by_label = per.groupBy("label").agg(F.sum("rows").alias("rows")).select(F.lit("cleaned").alias("stage"), "label", "rows")
    body = cleaned_all.unionByName(cleaned_by_label).unionByName(split_rows)
    return head.unionByName(body.select("stage", "label", F.col("rows").cast("bigint")))


@dataclass
class PreparedDataset:
    """Handle on a stored preparation: paths and fitted state."""

    path: str
    spec: TableSpec
    classes: dict[str, int]
    n_features: int
    spark: SparkSession

    @property
    def encoded_path(self) -> str:
        return os.path.join(self.path, "encoded")

    def encoded(self, split: str | None = None) -> DataFrame:
        """Encoded rows (``row_key``, ``label_id``, ``features``), optionally of
        one split; the filter prunes partitions."""
        df = self.spark.read.parquet(self.encoded_path)
        return df if split is None else df.filter(F.col("split") == split)

    def catalog(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, "catalog"))

    def columns(self) -> DataFrame:
        """What became of each raw column and derived attribute."""
        return self.spark.read.parquet(os.path.join(self.path, "columns"))

    def label(self) -> Column:
        """The label that ``label_id`` stands for."""
        names = sorted(self.classes, key=self.classes.get)
        return F.get(F.array(*map(F.lit, names)), F.col("label_id"))

    def encoders(self) -> EncoderModel:
        return EncoderModel.load(self.spark, os.path.join(self.path, "encoders"), self.spec)

    def summary(self) -> DataFrame:
        """Rows per split and class with the encoded width."""
        return (
            self.encoded()
            .groupBy("split", "label_id")
            .agg(F.count("*").cast("bigint").alias("rows"))
            .select("split", self.label().alias("label"), F.col("label_id").cast("int"), "rows", F.lit(self.n_features).cast("int").alias("n_features"))
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str, spec: TableSpec = REGISTRY) -> "PreparedDataset":
        missing = [part for part in STORED_PARTS if not path_exists(spark, os.path.join(path, part, "_SUCCESS"))]
        if missing:
            raise FileNotFoundError(f"the prepared dataset {path} lacks {', '.join(missing)}")
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return cls(path, spec, meta["classes"], meta["n_features"], spark)


def prepare_dataset(
    spark: SparkSession,
    raw: DataFrame,
    roles: DataFrame,
    out_dir: str,
    spec: TableSpec = REGISTRY,
    seed: int = 42,
) -> PreparedDataset:
    """Run the preparation chain and store its outputs under ``out_dir``.

    Fails naming the missing required columns.  Stores ``encoded/``
    partitioned by split, ``catalog/``, ``classes/``, ``columns/``, ``encoders/``,
    ``report/`` and ``meta``.
    """
    spec = spec_from_roles(roles, spec)
    raw = conform_columns(raw)
    missing = [c for c in spec.required if c not in raw.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    keep = kept_columns(roles, raw.columns, spec.keep_roles)
    cleaned = clean_rows(raw, spec).select(*dict.fromkeys([ROW_KEY, spec.label, *keep]))
    # Cleaned and derived in one pass and stored: the split, the encoder fits and the transform all read it.
    split = stratified_split(spark, stored(attribute_frame(cleaned, spec), "attributes"), spec.label, seed)
    model = fit_encoders(split.filter(F.col("split") == "train"), spec)
    classes = encode_labels(split, spec.label)
    labelled = split.withColumn("label_id", label_id_expr(spec.label, classes))
    for name in SPLITS:
        # One at a time: Spark would sort all encoded rows, which are wide, to write the splits together.
        encoded = model.transform(labelled.where(F.col("split") == name), keep=[ROW_KEY, "label_id"])
        encoded.write.mode("overwrite").parquet(os.path.join(out_dir, "encoded", f"split={name}"))
    model.catalog(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "catalog"))
    spark.createDataFrame(sorted(classes.items()), "label string, label_id int").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "classes")
    )
    model.save(os.path.join(out_dir, "encoders"))
    columns = column_report(raw.columns, roles, model.catalog(spark), spec)
    columns.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "columns"))
    report = report_counts(raw, split, spec)
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    dropped = [c for c in raw.columns if c not in set(keep)]
    derived = [a for pair in spec.dates.values() for a in pair] + list(spec.codes.values())
    per_role: dict[str, int] = {}
    for _, _, _, _, role in model.catalog_rows:
        per_role[role] = per_role.get(role, 0) + 1
    meta = {
        "classes": classes,
        "n_features": model.n_features,
        "removed_columns": dropped,
        "derived_columns": derived,
        "features_per_role": per_role,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "meta"))
    return PreparedDataset(out_dir, spec, classes, model.n_features, spark)
