"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords; a linear softmax turns
that into a probability for each language.  Embeddings and classifier are
trained together by stochastic gradient descent on a bounded sample of texts.
A part of the sample is held back to calibrate the probabilities and to find
the one below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, sampled, sampled_by
from tabselect.llm.subwords import letters, subwords, words
from tabselect.session import ship_package

UNDETERMINED = "und"
_SIZES = range(2, 5)
_BUCKETS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """Embeddings times classifier: for each subword its share in each language's logit."""
    bias: np.ndarray
    rejects_below: float


def train(
    docs: DataFrame, sample: int = 4000, dimensions: int = 16, epochs: int = 4, precision: float = 0.99, least: int = 100
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are ignored.

    The ``sample`` texts that hash lowest are used, and of each language at least
    ``least``, or all if it has fewer, so that a rare one is learnt too.  A
    prediction is to be rejected below the lowest probability at which a share
    of ``precision`` of the held-back texts is right.  Without any text the
    model knows no language.
    """
    labelled = docs.select("text", "lang", F.xxhash64(*docs.columns).alias("order")).dropna(subset=["text", "lang"])
    table = sampled(labelled, sample).union(sampled_by(labelled, "lang", least)).distinct().orderBy("order").toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros(0), 0.0)
    labels = np.searchsorted(names, table["lang"].to_pylist())
    bags = _bags(table["text"].combine_chunks())
    known = [i for i, (buckets, _) in enumerate(bags) if len(buckets)]
    held, fitted = known[::5], [i for n, i in enumerate(known) if n % 5] or known

    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (_BUCKETS, dimensions))
    classifier, bias = np.zeros((dimensions, len(names))), np.zeros(len(names))
    steps = epochs * len(fitted)
    for step in range(steps):
        i = fitted[rng.integers(len(fitted))]
        rate = 1 - step / steps
        buckets, shares = bags[i]
        average = shares @ embeddings[buckets]
        error = _softmax(average @ classifier + bias)
        error[labels[i]] -= 1
        # Shares are small, so the embeddings take a larger step.
        embeddings[buckets] -= 20 * rate * shares[:, None] * (classifier @ error)
        classifier -= rate * np.outer(average, error)
        bias -= 0.1 * rate * error

    weights = embeddings @ classifier
    logits = np.array([shares @ weights[buckets] + bias for buckets, shares in (bags[i] for i in held)])
    truth = labels[held]
    scale = min(np.geomspace(0.1, 10, 41), key=lambda s: -np.log(_softmax(s * logits)[np.arange(len(held)), truth] + 1e-12).mean())
    chances = _softmax(scale * logits)
    return LanguageModel(names, weights * scale, bias * scale, _threshold(chances.max(1), chances.argmax(1) == truth, precision))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` in place of ``text``.

    A text that is null or has no letter is ``und`` with score 0, and rejected.
    Whole texts count.  Input columns with the new names are replaced.
    """
    ship_package(docs.sparkSession)
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
    kept = [docs[c] for c in docs.columns if c not in (text, *[f.name for f in new])]
    rows = docs.select(F.struct(F.lit(0).alias(" "), *kept).alias("row"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            names, scores = _predict(batch.column("text"), shared.value)
            rejected = (scores < shared.value.rejects_below) | (names == UNDETERMINED)
            columns = [batch.column("row"), pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "rejected"])

    return rows.mapInArrow(predicted, T.StructType([rows.schema["row"], *new])).select(
        "row.*", *[f.name for f in new]
    ).drop(" ")


def _predict(texts: pa.StringArray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    row, bucket = subwords(letters(found.distinct), _SIZES, _BUCKETS)
    columns = []
    for values in [None, *model.weights.T]:
        by_word = np.bincount(row, None if values is None else values[bucket], len(found.distinct))
        columns.append(np.bincount(found.text, by_word[found.word], len(texts)))
    count, sums = columns[0], np.array(columns[1:]).reshape(len(model.languages), len(texts)).T
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    known = np.flatnonzero(count)
    if len(known) and model.languages:
        chances = _softmax(sums[known] / count[known, None] + model.bias)
        names[known] = np.array(model.languages, object)[chances.argmax(1)]
        scores[known] = chances.max(1)
    return names, scores


def _bags(texts: pa.StringArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and their shares among all its subwords."""
    bags = []
    for i in range(len(texts)):
        found = words(texts[i : i + 1])
        row, bucket = subwords(letters(found.distinct), _SIZES, _BUCKETS)
        sums = np.bincount(bucket, np.bincount(found.word, minlength=len(found.distinct))[row])
        buckets = np.flatnonzero(sums)
        bags.append((buckets, sums[buckets] / max(1, sums.sum())))
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _threshold(chances: np.ndarray, right: np.ndarray, precision: float) -> float:
    order = np.argsort(-chances)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(share >= precision)
    return float(chances[order][enough[-1]]) if len(enough) else 1.0
