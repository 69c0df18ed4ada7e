"""Scoring texts with a bigram model that backs off to single words (Katz).

A pair of words seen in training keeps a Good-Turing discounted share of its
first word's occurrences.  What the discounts leave is spread over the words
that never followed, in proportion to their own probabilities; these are
discounted too, which leaves a share for unknown words.  The weight of each
backoff is exact, so the probabilities after every word add up to 1.

Neither the vocabulary nor the pairs fit one machine.  Texts are cut into
blocks, and each block sends its distinct words, and later its distinct pairs,
to the partitions that count them.  A partition holds all pairs that begin with
its words, so it also scores them and sends each block back what they add to
its documents.  Numbers travel as compressed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, stored
from tabselect.session import ship_package

# The end of a text is a token; it also stands before each text's first word.
_END = 0
_LONG = np.int64
# For arrays with an entry per token of a block, which hold places within the block.
_PLACE = np.int32


class WordModel(NamedTuple):
    """Discounted probabilities of single words."""

    tokens: int
    words: int
    slope: float
    unknown: float

    def probability(self, n: np.ndarray) -> np.ndarray:
        """Of words seen ``n`` times; a word never seen gets what all unknown ones share."""
        return np.where(n > 0, discounted(n, self.slope) / max(1, self.tokens), self.unknown)

    def added_one(self, n: np.ndarray) -> np.ndarray:
        """Log10 probabilities without a model of pairs, each count raised by one."""
        return np.log10((n + 1) / (self.tokens + self.words + 1))


def score(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", block_tokens: int = 2_000_000, part_tokens: int = 2_000_000
) -> DataFrame:
    """Log10 probability of each text under a model of the rows where ``training`` is true.

    Words are lower-cased from A to Z and end at ASCII white space.  A null text is
    empty: only its end is scored.  Repeated rows are scored and counted each time,
    and a null in ``training`` is false.  ``block_tokens`` and ``part_tokens``
    bound the memory of a task.

    Columns: the id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``
    (in all), ``base_score`` (single words with counts raised by one) and ``score``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    ids = T.ArrayType(rows.schema["id"].dataType)
    fields = [T.StructField("ids", ids), T.StructField("lengths", T.ArrayType(T.LongType()))]
    fields += [T.StructField(name, T.BinaryType()) for name in ("training", "tokens", "words", "counts")]
    blocks = rows.mapInArrow(lambda batches: _cut(batches, block_tokens), T.StructType(fields))
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = 1 + tokens // part_tokens

    dealt = blocks.select("block", "words", "counts").mapInArrow(
        lambda batches: _deal_words(batches, parts), "part long, block long, words binary, counts binary"
    )
    words = dealt.groupBy("part").applyInArrow(
        lambda table: _number_words(table, parts), "part long, block long, words binary, counts binary, seen array<long>, times array<long>"
    )
    words = stored(words, "word-counts")
    model = _word_model(words)

    pairs = (
        blocks.groupBy("block")
        .cogroup(words.where("block is not null").groupBy("block"))
        .applyInArrow(lambda block, own: _deal_pairs(block, own, parts, part_tokens, model), _PAIRS)
    )
    scored = stored(pairs.groupBy("part").applyInArrow(lambda table: _score_pairs(table, part_tokens, model), _SCORED), "pair-scores")
    # Only words with over part_tokens occurrences are split over partitions, so these are few.
    sums = scored.select(F.explode("split").alias("s")).groupBy("s.word").agg(F.sum("s.kept"), F.sum("s.lower")).collect()
    backoff = {word: float(np.log10((1 - kept) / (1 - lower))) for word, kept, lower in sums}
    added = scored.groupBy("block").applyInArrow(
        lambda table: _add_up(table, backoff), "block long, place long, n_known long, base_score double, score double"
    )
    named = blocks.select("block", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "doc"))
    return named.join(added, ["block", "place"]).select(
        F.col("doc.ids").alias(doc_id), F.col("doc.lengths").alias("n_tokens"), "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


_PAIRS = "part long, block long, first binary, second binary, first_n binary, second_n binary, trained binary, uses binary, places binary, known binary, base binary"
_SCORED = "block long, places binary, scores binary, waiting binary, words binary, known binary, base binary, split array<struct<word:long,kept:double,lower:double>>"


def discounted(n: np.ndarray, slope: float) -> np.ndarray:
    """Good-Turing counts, if the number of things seen n times falls as n to the power of ``slope``."""
    n = np.maximum(n, 1).astype(float)
    return (n + 1) * ((n + 1) / n) ** slope


def fitted_slope(n: np.ndarray, things: np.ndarray) -> float:
    """From how many ``things`` were seen ``n`` times, averaged over ranges of n that double in width.

    Above -1 nothing would be left for what wasn't seen.  With a single range
    there is no line to fit, and -2 is usual for words.
    """
    octave = np.log2(n).astype(int)
    mean = np.bincount(octave, things) / 2.0 ** np.arange(octave.max(initial=0) + 1)
    used = np.flatnonzero(mean)
    return min(-1.1, float(np.polyfit(used, np.log2(mean[used]), 1)[0])) if len(used) > 1 else -2.0


def _word_model(words: DataFrame) -> WordModel:
    """Different counts are at most about the root of the number of tokens, so the driver can hold them."""
    pairs = words.select(F.explode(F.arrays_zip("seen", "times")).alias("s")).groupBy("s.seen").agg(F.sum("s.times")).collect()
    n, things = np.array(sorted(map(tuple, pairs)), _LONG).reshape(-1, 2).T
    total, slope = int((n * things).sum()), fitted_slope(n, things)
    kept = float((discounted(n, slope) * things).sum()) / max(1, total)
    return WordModel(total, int(things.sum()), slope, 1 - kept)


def _packed(array: np.ndarray) -> bytes:
    """First bytes first, then second ones and so on: the high bytes of small numbers take no room."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, dtype: type = _LONG) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([_unpacked(data) for data in table[column].to_pylist()])


def _cut(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: tokens as places in the block's distinct words, and each word's count in training."""
    ids, training, words, lengths, held = [], [], [], [], 0
    for batch in in_slices(batches, 1000):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
        ids += batch.column("id").to_pylist()
        training.append(batch.column("training").to_numpy(zero_copy_only=False))
        words.append(lists.flatten())
        lengths.append(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        held += len(words[-1])
        if held >= most:
            yield _block(ids, batch.schema.field("id").type, training, words, lengths)
            ids, training, words, lengths, held = [], [], [], [], 0
    if ids:
        yield _block(ids, batch.schema.field("id").type, training, words, lengths)


def _block(ids: list, id_type: pa.DataType, training: list, words: list, lengths: list) -> pa.RecordBatch:
    coded, lengths = pa.concat_arrays(words).dictionary_encode(), np.concatenate(lengths)
    distinct = coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in distinct] + [_END], np.uint64).view(_LONG)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves empty words.
    whole = codes != (distinct.index("") if "" in distinct else -1)
    size = np.bincount(np.repeat(np.arange(len(ids)), lengths)[whole], minlength=len(ids))
    tokens = np.insert(codes[whole].astype(_PLACE), np.cumsum(size), len(distinct))
    size = size + 1
    trained = np.concatenate(training).astype(bool)
    counts = np.bincount(tokens[np.repeat(trained, size)], minlength=len(hashes))
    arrays = [pa.array([ids], pa.list_(id_type)), pa.array([size], pa.list_(pa.int64()))]
    arrays += [pa.array([_packed(a)], pa.binary()) for a in (trained, tokens, hashes, counts)]
    return pa.RecordBatch.from_arrays(arrays, ["ids", "lengths", "training", "tokens", "words", "counts"])


def _deal_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, counts = _unpacked(row["words"]), _unpacked(row["counts"])
            part = words % parts
            found = [{"part": p, "block": row["block"], "words": _packed(words[part == p]), "counts": _packed(counts[part == p])} for p in np.unique(part)]
            yield pa.RecordBatch.from_pylist(found, batch.schema.insert(0, pa.field("part", pa.int64())))


def _number_words(table: pa.Table, parts: int) -> pa.Table:
    """Gives each block its words' numbers and total counts; one more row says how many words were seen how often."""
    part, lists = table["part"][0].as_py(), [_unpacked(data) for data in table["words"].to_pylist()]
    _, number = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(number, _joined(table, "counts")).astype(_LONG)
    ends = np.cumsum([len(words) for words in lists])[:-1]
    seen, times = np.unique(total[total > 0], return_counts=True)
    rows = [
        {"part": part, "block": block, "words": _packed(own * parts + part), "counts": _packed(total[own])}
        for block, own in zip(table["block"].to_pylist(), np.split(number, ends), strict=True)
    ]
    rows.append({"part": part, "seen": seen.tolist(), "times": times.tolist()})
    longs = pa.list_(pa.int64())
    return pa.Table.from_pylist(rows, table.schema.append(pa.field("seen", longs)).append(pa.field("times", longs)))


def _deal_pairs(block: pa.Table, own: pa.Table, parts: int, part_tokens: int, model: WordModel) -> pa.Table:
    """The block's distinct pairs with the documents that use them, by the partition of the first word.

    A word that occurs too often for one partition is spread over several by the
    word that follows.
    """
    row = block.to_pylist()[0]
    own = own.sort_by("part")
    order = np.argsort(_unpacked(row["words"]) % parts, kind="stable")
    number, count = np.empty(len(order), _LONG), np.empty(len(order), _LONG)
    number[order], count[order] = _joined(own, "words"), _joined(own, "counts")

    tokens, lengths = _unpacked(row["tokens"], _PLACE), np.array(row["lengths"])
    texts = np.cumsum(lengths) - lengths
    known = _packed(np.add.reduceat((count > 0).astype(_LONG)[tokens], texts))
    base = _packed(np.add.reduceat(model.added_one(count)[tokens], texts))

    second = tokens
    first = np.concatenate([second[-1:], second[:-1]])
    place = np.repeat(np.arange(len(lengths), dtype=_PLACE), lengths)
    trained = _unpacked(row["training"], bool)[place]
    order = np.argsort(first.astype(_LONG) * len(number) + second)
    first, second, place, trained = (a[order] for a in (first, second, place, trained))
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(first) != 0) | (np.diff(second) != 0)]))
    uses, n = np.diff(np.append(starts, len(first))), np.add.reduceat(trained.astype(_LONG), starts)
    first, second = first[starts], second[starts]
    part = (number[first] + number[second] % (1 + count[first] // part_tokens)) % parts
    order = np.argsort(part, kind="stable")
    first, second, part, starts, uses, n = (a[order] for a in (first, second, part, starts, uses, n))
    ends = np.cumsum(uses)
    place = place[np.repeat(starts - ends + uses, uses) + np.arange(len(place))]

    rows, cuts = [], np.flatnonzero(np.concatenate([[True], np.diff(part) != 0]))
    for a, b in zip(cuts, np.append(cuts[1:], len(part)), strict=True):
        arrays = {
            "first": number[first[a:b]], "second": number[second[a:b]], "first_n": count[first[a:b]], "second_n": count[second[a:b]],
            "trained": n[a:b], "uses": uses[a:b], "places": place[ends[a] - uses[a] : ends[b - 1]],
        }
        rows.append({"part": int(part[a]), "block": row["block"]} | {name: _packed(array) for name, array in arrays.items()})
    rows[0] |= {"known": known, "base": base}
    names = [field.split()[0] for field in _PAIRS.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, pa.int64() if i < 2 else pa.binary()) for i, name in enumerate(names)]))


def _score_pairs(table: pa.Table, part_tokens: int, model: WordModel) -> pa.Table:
    """What the partition's pairs add to each document's score.

    For a word whose pairs are spread over partitions, the weight of its backoff
    has to wait for the others' sums.
    """
    first, second, first_n, second_n, trained = (_joined(table, c) for c in ("first", "second", "first_n", "second_n", "trained"))
    words, first = np.unique(first, return_inverse=True)
    followers, second = np.unique(second, return_inverse=True)
    _, at, pair = np.unique(first * len(followers) + second, return_index=True, return_inverse=True)
    n = np.bincount(pair, trained).astype(_LONG)
    seen = n > 0
    slope = fitted_slope(*np.unique(n[seen], return_counts=True))
    share = np.where(seen, discounted(n, slope) / np.maximum(first_n[at], 1), 0.0)
    lower = model.probability(second_n[at])
    kept = np.bincount(first[at], share, len(words))
    below = np.bincount(first[at], np.where(seen, lower, 0.0), len(words))
    occurrences = np.zeros(len(words), _LONG)
    occurrences[first] = first_n
    split = occurrences >= part_tokens
    weight = np.log10(np.where(split, 1.0, (1 - kept) / (1 - below)))
    value = np.log10(np.where(seen, share, lower)) + np.where(seen, 0.0, weight[first[at]])
    waits = ~seen & split[first[at]]

    rows, begin = [], 0
    for row in table.select(["block", "uses", "places", "known", "base"]).to_pylist():
        uses, places = _unpacked(row["uses"]), _unpacked(row["places"], _PLACE)
        used = np.repeat(pair[begin : begin + len(uses)], uses)
        begin += len(uses)
        documents, document = np.unique(places, return_inverse=True)
        waiting = waits[used]
        rows.append(
            {
                "block": row["block"], "places": _packed(documents), "scores": _packed(np.bincount(document, value[used])),
                "waiting": _packed(places[waiting]), "words": _packed(words[first[at[used[waiting]]]]),
                "known": row["known"], "base": row["base"],
            }
        )
    rows[0]["split"] = [{"word": int(words[i]), "kept": kept[i], "lower": below[i]} for i in np.flatnonzero(split)]
    fields = [("block", pa.int64())] + [(name, pa.binary()) for name in ("places", "scores", "waiting", "words", "known", "base")]
    sums = pa.list_(pa.struct([("word", pa.int64()), ("kept", pa.float64()), ("lower", pa.float64())]))
    return pa.Table.from_pylist(rows, pa.schema([*fields, ("split", sums)]))


def _add_up(table: pa.Table, backoff: dict[int, float]) -> pa.Table:
    rows = table.drop_columns("split").to_pylist()
    described = next(row for row in rows if row["known"])
    known, base = _unpacked(described["known"]), _unpacked(described["base"], float)
    total = np.zeros(len(known))
    for row in rows:
        total[_unpacked(row["places"], _PLACE)] += _unpacked(row["scores"], float)
        np.add.at(total, _unpacked(row["waiting"], _PLACE), [backoff[word] for word in _unpacked(row["words"]).tolist()])
    block = np.full(len(known), rows[0]["block"])
    return pa.table({"block": block, "place": np.arange(len(known)), "n_known": known, "base_score": base, "score": total})
