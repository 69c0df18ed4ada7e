"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic.
Each sentence gets a probability from the subwords at the start of its words;
noisy-or combines them: a document is clean if all its sentences are.  Training
on document labels alone thereby teaches which sentences offend.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, sampled, stored
from tabselect.llm.subwords import letters, subwords, words
from tabselect.session import ship_package

_SIZES = range(4, 10)
_BUCKETS = 1 << 18
_DOUBT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    scale: float
    shift: float
    """The last two turn the noisy-or's log-odds into those of the label."""


@dataclass(frozen=True)
class _Bags:
    """Texts as sentences of words of subwords."""

    row: np.ndarray
    bucket: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text_of: np.ndarray
    texts: int
    distinct: pa.StringArray

    def sentences(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Log-odds of each sentence."""
        by_word = np.bincount(self.row, weights[self.bucket], len(self.distinct))
        return np.bincount(self.sentence, by_word[self.word], len(self.text_of)) + bias

    def clean(self, odds: np.ndarray, doubt: float = 0.0) -> np.ndarray:
        """Log-probability that no sentence of a text offends.

        Sentences of a probability below ``doubt`` count as clean; else a long
        text would be toxic for its length."""
        each = np.minimum(0, -np.logaddexp(0, odds) - np.log1p(-doubt))
        return np.bincount(self.text_of, each, self.texts)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """``text`` and ``toxic`` of about ``sample`` documents of each label, for ``train``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  The sample is drawn from the ids, so no other text is moved.
    All rows of a repeated id belong to it.
    """
    ids = docs.where("text is not null").select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id").distinct()
    chosen = sampled(ids.where("toxic = 0"), sample).union(sampled(ids.where("toxic = 1"), sample))
    return stored(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-sample")


def train(
    docs: DataFrame, sample: int = 4000, steps: int = 80, rate: float = 0.05, decay: float = 1e-3
) -> ToxicityModel:
    """Learn from the columns ``text`` and ``toxic`` (0 or 1); rows with a null in either are ignored.

    At most ``sample`` texts of each label are used, those that hash lowest.
    Without both labels every score is 0.
    """
    usable = docs.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    parts = [sampled(usable.where(F.col("toxic") == y), sample).toArrow() for y in (0, 1)]
    if not all(part.num_rows for part in parts):
        return ToxicityModel(np.zeros(_BUCKETS), -50.0, 1.0, 0.0)
    table = pa.concat_tables(parts).combine_chunks()
    label = table["toxic"].to_numpy() == 1
    held = np.arange(len(label)) % 5 == 0
    fitted = _bags(table["text"].combine_chunks().filter(pa.array(~held)))
    weights, bias = _fit(fitted, label[~held], steps, rate, decay)
    checked = _bags(table["text"].combine_chunks().filter(pa.array(held)))
    odds = _log_odds(checked.clean(checked.sentences(weights, bias), _DOUBT))
    return ToxicityModel(weights, bias, 1.0, -_best_cut(odds, label[held]))


def _fit(bags: _Bags, label: np.ndarray, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Gradient descent with Adam's step sizes over all texts at once."""
    values, mean, square = (np.zeros(_BUCKETS + 1) for _ in range(3))
    values[-1] = -4.0
    # A subword of a few texts only would be learnt by heart.
    common = _texts_with_subwords(bags) >= max(4, 0.002 * len(label))
    balance = np.where(label, 0.5 / label.sum(), 0.5 / (~label).sum()) * len(label)
    for step in range(1, steps + 1):
        odds = bags.sentences(values[:-1], values[-1])
        clean = np.exp(bags.clean(odds))
        pull = balance * np.where(label, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = pull[bags.text_of] * np.exp(-np.logaddexp(0, -odds))
        by_word = np.bincount(bags.word, by_sentence[bags.sentence], len(bags.distinct))
        slope = np.append(np.bincount(bags.bucket, by_word[bags.row], _BUCKETS), by_sentence.sum()) / len(label)
        slope[:-1] = common * (slope[:-1] + decay * np.sign(values[:-1]))
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return values[:-1], float(values[-1])


def _texts_with_subwords(bags: _Bags, at_once: int = 250) -> np.ndarray:
    """The number of texts that each subword occurs in, counted for a few texts at a time to save memory."""
    words_of_texts = np.unique(bags.text_of[bags.sentence] * len(bags.distinct) + bags.word)
    buckets = bags.bucket[np.argsort(bags.row, kind="stable")]
    count = np.bincount(bags.row, minlength=len(bags.distinct))
    first = np.cumsum(count) - count
    texts = np.zeros(_BUCKETS, np.int64)
    cuts = np.searchsorted(words_of_texts, np.arange(0, bags.texts + at_once, at_once) * len(bags.distinct))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        text, word = np.divmod(words_of_texts[begin:end], max(1, len(bags.distinct)))
        times = count[word]
        at = np.arange(times.sum()) + np.repeat(first[word] - (np.cumsum(times) - times), times)
        texts += np.bincount(np.unique(np.repeat(text, times) * _BUCKETS + buckets[at]) % _BUCKETS, minlength=_BUCKETS)
    return texts


def _log_odds(clean: np.ndarray) -> np.ndarray:
    """Of being toxic, from the log-probability of being clean."""
    return np.log(-np.expm1(np.minimum(clean, -1e-12))) - clean


def _best_cut(odds: np.ndarray, label: np.ndarray) -> float:
    """The middle of the gap that separates held-back texts with the fewest errors."""
    order = np.argsort(odds)
    odds, label = odds[order], label[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((~label)[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    # Equal odds can't be told apart, so no cut runs between them.
    gaps = np.diff(edges)
    gaps[errors > errors[gaps > 0].min()] = 0
    at = gaps.argmax()
    return float(edges[at : at + 2].mean())


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``offending`` sentences.

    ``offending`` holds the sentences that are more likely toxic than not, their
    words joined by single spaces.  A sentence ends at a word that ends in a full
    stop, exclamation or question mark.  A text without words, or null, has no
    sentences and scores lowest.  Input columns with the new names are replaced.
    ``text`` may name a field of a struct column.
    """
    ship_package(docs.sparkSession)
    new = [T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))]
    kept = [docs[c] for c in docs.columns if c not in [f.name for f in new]]
    # Texts reach the workers once, as part of their rows.
    rows = docs.select(F.struct(F.lit(0).alias(" "), *kept).alias("row"))
    path = text.split(".")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = functools.reduce(pa.StructArray.field, path, batch.column("row"))
            scores, offending = _score(texts, shared.value)
            columns = [batch.column("row"), pa.array(scores), pa.array(offending, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "score", "offending"])

    return rows.mapInArrow(scored, T.StructType([rows.schema["row"], *new])).select("row.*", "score", "offending").drop(" ")


def _score(texts: pa.StringArray, model: ToxicityModel) -> tuple[np.ndarray, list[list[str]]]:
    bags = _bags(texts)
    odds = bags.sentences(model.weights, model.bias)
    scores = 1 / (1 + np.exp(-np.clip(model.scale * _log_odds(bags.clean(odds, _DOUBT)) + model.shift, -500, 500)))
    offending: list[list[str]] = [[] for _ in range(len(texts))]
    starts = np.searchsorted(bags.sentence, np.arange(len(odds) + 1))
    for i in np.flatnonzero(odds > 0):
        own = bags.distinct.take(pa.array(bags.word[starts[i] : starts[i + 1]]))
        offending[bags.text_of[i]].append(" ".join(own.to_pylist()))
    return scores, offending


def _bags(texts: pa.StringArray) -> _Bags:
    found = words(texts)
    row, bucket = subwords(letters(found.distinct), _SIZES, _BUCKETS, prefixes=True)
    last = pc.match_substring_regex(found.distinct, r"[.!?]$").to_numpy(zero_copy_only=False)[found.word]
    begins = np.ones(len(found.word), bool)
    begins[1:] = last[:-1] | (np.diff(found.text) > 0)
    sentence = np.cumsum(begins) - 1
    return _Bags(row, bucket, found.word, sentence, found.text[begins], len(texts), found.distinct)
