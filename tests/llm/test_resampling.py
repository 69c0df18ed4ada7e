"""Weights, scores and ranks against a plain version that follows the definitions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest

from tabselect.llm import queries, resampling

SCHEMA = "doc_id long, text string, weight string, rank string"


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs, target, percent, least_words):
    of_docs = [bucket for _, text in docs for bucket in _features(text)[1]]
    of_target = [bucket for text in target for bucket in _features(text)[1]]

    def gain(bucket):
        ratio = (of_target.count(bucket) + 1) * (len(of_docs) + 10_000) / ((of_docs.count(bucket) + 1) * (len(of_target) + 10_000))
        return math.floor(1000 * math.log(ratio))

    rows = []
    for doc_id, text in docs:
        words, buckets = _features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, score, None, words])
    able = sorted((row for row in rows if row[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)


def test_equals_plain_version(spark):
    texts = ["The cat, the CAT\tand the dog 42", "", None, "É été ÀB c x\u0000y", "dog " * 30, "a b c d e f g", "!?", "cat the"]
    docs = [(i, text) for i, text in enumerate(texts * 6)] + [(3, texts[3])] * 2 + [(None, "the cat sat")]
    target = ["the cat sat on the mat", None, "a b c"]
    rows = spark.createDataFrame([(i, text, "x", "y") for i, text in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampling.resample(rows, wanted, percent=40, least_words=3).collect()
    assert sorted(map(tuple, got), key=str) == _expected(docs, target, 40, 3)


@pytest.mark.parametrize("texts", [[], [None, "few words"]])
def test_nothing_to_draw(spark, texts):
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)
    got = resampling.resample(docs, docs.where("false")).collect()
    assert len(got) == len(texts) and all(row["rank"] is None for row in got)


def test_draws_what_resembles_the_target(spark, small_dir):
    rows = queries.resample_documents(spark, small_dir).collect()
    drawn = [row for row in rows if row["rank"]]
    rest = [row for row in rows if not row["rank"] and row["n_features"] >= 57]
    assert len(drawn) == (len(drawn) + len(rest)) * 5 // 100
    assert min(row["score"] for row in drawn) >= max(row["score"] for row in rest)
