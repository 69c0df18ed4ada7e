"""Importance resampling of documents towards a target distribution.

Runs of one to three words are hashed into buckets.  How much more often a
bucket comes up in the target's texts than in the corpus is its gain; the gains
of a document add up to its weight.  Adding Gumbel noise to the weights and
taking the highest draws documents in proportion to their importance, without
replacement.

Words come from bytes: a table of 256 bytes puts letters in lower case and
blanks what separates words, which leaves other UTF-8 characters whole.  The
hash of a run is the hash of the run without its last word, carried on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, stored, word_table
from tabselect.session import ship_package

_WORDS = word_table("abcdefghijklmnopqrstuvwxyz0123456789")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    longest: int = 3,
    buckets: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Weight, score and rank of every row of ``docs``; the drawn ones have a rank.

    ``target`` needs only the column ``text``.  Of the rows with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down:
    those with the highest scores, ties going to the smaller id.  A null text
    has no words and weighs nothing.  A null id gets the noise of an empty one
    and comes first among ties; repeated rows have equal scores and ranks of
    their own.

    Columns: the id, ``n_features`` (runs of up to ``longest`` words, repeats
    included), ``weight``, ``score`` and ``rank`` (from 1; null if not drawn).
    """
    ship_package(docs.sparkSession)
    corpus = feature_counts(docs.select(docs[text]), longest, buckets)
    gain = gains(feature_counts(target.select(target[text]), longest, buckets), corpus)
    rows = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    long = T.LongType()
    fields = [T.StructField(name, long) for name in ("words", "n_features", "weight")]
    weighed = rows.mapInArrow(
        lambda batches: _weigh(batches, gain, longest), T.StructType([T.StructField("id", rows.schema["id"].dataType), *fields])
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "resampling-scores")
    ranks = _highest(scored.where(F.col("words") >= least_words), percent)
    return scored.join(ranks, "row", "left").select(F.col("id").alias(doc_id), "n_features", "weight", "score", "rank")


def _highest(rows: DataFrame, percent: int) -> DataFrame:
    """``row`` and ``rank`` of the share of rows with the highest scores.

    Rows are dealt out by ranges of the order, so that each task ranks only its
    own and adds the number of rows in the ranges before.
    """
    order = [F.desc("score"), F.asc("id"), F.asc("row")]
    ranges = rows.select("row", "id", "score").repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = stored(ranges, "resampling-order")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = sizes.select("range", before.alias("before"), drawn.alias("drawn")).where("before < drawn")
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + place)
    return ranked.where("rank <= drawn").select("row", "rank")


def feature_counts(texts: DataFrame, longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of the only column fall into each bucket."""
    ship_package(texts.sparkSession)
    parts = texts.toDF("text").mapInArrow(lambda batches: _count(batches, longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down.

    Every bucket counts once more than seen, so none is impossible.
    """
    likelier = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def words(text: str | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(_WORDS).split()


def run_hashes(text_words: list[bytes], longest: int) -> list[int]:
    """CRC-32 of every run of up to ``longest`` words, joined by single spaces."""
    found = last = list(map(crc32, text_words))
    for size in range(1, longest):
        last = list(map(crc32, [b" " + word for word in text_words[size:]], last))
        found = found + last
    return found


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in in_slices(batches, 200):
        runs: Counter[int] = Counter()
        for text in batch.column("text").to_pylist():
            runs.update(run_hashes(words(text), longest))
        hashes = np.fromiter(runs.keys(), np.int64, len(runs))
        np.add.at(total, hashes % buckets, np.fromiter(runs.values(), np.int64, len(runs)))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        n_words, n_features, weight = [], [], []
        for text in batch.column("text").to_pylist():
            own = words(text)
            hashes = np.array(run_hashes(own, longest), np.int64)
            n_words.append(len(own))
            n_features.append(len(hashes))
            weight.append(int(gain[hashes % len(gain)].sum()))
        columns = [pa.array(values, pa.int64()) for values in (n_words, n_features, weight)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "words", "n_features", "weight"])
