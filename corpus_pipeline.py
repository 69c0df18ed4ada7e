"""Cleaning a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.llm import line_dedup, queries, secrets, simhash, toxicity
from tabselect.llm.common import stored
from tabselect.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = queries.toxicity_model(docs.select("doc_id", "text"), read_table(spark, folder, "labels"))
    return toxicity.score(docs.select(F.struct("*").alias("doc")), model, text="doc.text").where("score < 0.5").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sources show."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Ids may be null or repeated, so each row gets a key of its own, in the order of the ids.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("row"))
    found = simhash.near_duplicates(docs.select(F.struct("*").alias("doc"), key.alias("key"), "text"), doc_id="key")
    return found.where(F.equal_null("key", "component_id")).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets blotted out."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([secrets.redact(text, own) for text, own in zip(texts, spans, strict=True)])

    found = secrets.find_secrets(docs)
    live = F.filter("secrets", lambda s: s["live"])
    text = F.when(F.size(live) > 0, redacted("text", live)).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the documents with its place in a training sequence."""
    return queries.packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
