"""Whole-table jobs over a folder of Parquet tables.

``documents`` has doc_id, text, lang and source; ``labels`` marks some of the
documents as toxic; ``embeddings`` has vec_id and embedding.  The models learn
from four fifths of the documents; the rest, told by a hash of the id, is held
out to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabselect.llm import (
    bpe,
    divergence,
    exact_search,
    graph_search,
    katz,
    language,
    line_dedup,
    packing,
    resampling,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from tabselect.session import read_table


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, digests of its ids and of the bytes they decode to."""
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = F.col("token_ids")
    return bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2,048 tokens."""
    return packed_digest(read_table(spark, folder, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, file, end_id=1).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources show."""
    return line_dedup.drop_boilerplate(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, of equal row counts, and its slot there."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shard(sizes, 8).withColumn("grown_shard", F.lit(None).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, with how many of them look live."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != "token")

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    live = F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"), live)


def search_graph(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return graph_search.nearest(vectors, F.col("vec_id") % 100 == 0, 10)


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its offending sentences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from the labelled documents that aren't held out."""
    return toxicity.train(toxicity.labelled_sample(docs.where(~_held_out()), labels))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector."""
    vector = F.col("embedding").cast("array<double>")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite)
    whole = F.transform(vector, lambda x: F.floor(x * 256))
    return exact_search.top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = katz.score(docs.select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audit_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.audit(read_table(spark, folder, "documents"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document against the benchmark's texts, and the twentieth part drawn by it."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
