"""Byte-level BPE encoding and decoding.

A regular expression splits a text into words.  Spark's higher-order functions
encode a word by folding ranked merges over its bytes, with the rank table as a
literal of the plan; decoding joins the byte strings of the ids.

Encoding a corpus takes two passes.  The first counts the distinct words and
encodes the most frequent ones into a dictionary of bounded size.  The second
looks up the words of every document there and folds the rare ones that are
left where they stand.  The dictionary saves time only; no id depends on it.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, stored
from tabselect.session import ship_package

# White space as Unicode defines it; Java's \s covers ASCII only.
_SPACE = r"\t-\r\x{85}\p{Z}"
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_BUCKETS = 1 << 18
_PAIR = 1 << 24


def load_ranks(path: str) -> dict[bytes, int]:
    """Ids by byte string, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", dictionary_words: int = 1 << 20
) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``token_ids``, an array of ids.

    A null text counts as empty and gives an empty array.  A column of the
    input that is named ``token_ids`` is replaced; all others stay, and so do
    repeated rows.  ``ranks`` must hold every single byte.

    At most ``dictionary_words`` of the most frequent words are sent to the
    tasks that assemble documents.
    """
    ship_package(docs.sparkSession)
    merges, single = _merge_table(ranks), _byte_ids(ranks)
    words = split_words(F.coalesce(text, F.lit("")))
    known = _frequent_words(docs.select(F.explode(words).alias("word")), dictionary_words)
    known = known.select("word", F.get(_encode_words(F.array("word"), merges, single), F.lit(0)).alias("ids"))
    dictionary = docs.sparkSession.sparkContext.broadcast(known.toArrow().combine_chunks())

    rows = docs.select(
        F.struct(F.lit(0).alias(" "), *[docs[c] for c in docs.columns if c not in (text, "token_ids")]).alias("row"),
        words.alias("words"),
    )
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("runs", T.ArrayType(T.ArrayType(T.IntegerType()))),
            T.StructField("rare", T.ArrayType(T.StringType())),
        ]
    )
    looked_up = rows.mapInArrow(lambda batches: _look_up(batches, dictionary.value), schema)
    none = F.array().cast("array<int>")
    joined = F.flatten(
        F.zip_with(
            "runs", _encode_words(F.col("rare"), merges, single), lambda run, ids: F.concat(run, F.coalesce(ids, none))
        )
    )
    ids = F.when(F.size("rare") == 0, F.get("runs", F.lit(0))).otherwise(joined)
    return looked_up.select("row.*", ids.alias("token_ids")).drop(" ")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for; ids without a byte string add none."""
    pieces = [""] * (max(ranks.values(), default=0) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def split_words(text: Column) -> Column:
    """The words of a text in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def _frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The distinct words that occur at least 2^k times, for the smallest k
    that leaves no more than ``most`` words."""
    counts = stored(words.groupBy("word").count(), "word-counts")
    level = F.floor(F.log2("count")).cast("int")
    sizes = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    lowest = next(k for k in range(65) if sum(n for at, n in sizes.items() if at >= k) <= most)
    return counts.filter(level >= lowest)


def _look_up(batches: Iterator[pa.RecordBatch], dictionary: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each document the ids of its runs of known words, and the rare words between the runs."""
    known = dictionary["word"].combine_chunks()
    lists = dictionary["ids"].combine_chunks()
    all_ids = lists.flatten().to_numpy(zero_copy_only=False)
    firsts = np.asarray(lists.offsets)[:-1].astype(np.int64) - (lists.offsets[0].as_py() if len(lists) else 0)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    for batch in in_slices(batches, 1000):
        lists = batch.column("words")
        ends = np.asarray(lists.offsets).astype(np.int64)
        words, ends = lists.flatten(), ends - ends[0]
        coded = words.dictionary_encode()
        entry = pc.fill_null(pc.index_in(coded.dictionary, value_set=known), -1).to_numpy(zero_copy_only=False)
        entry = entry[coded.indices.to_numpy(zero_copy_only=False)]
        rare = np.flatnonzero(entry < 0)
        length = np.zeros(len(entry), np.int64)
        found = entry >= 0
        length[found] = sizes[entry[found]]
        before = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(firsts[entry[found]] - before[:-1][found], length[found]) + np.arange(before[-1])
        # A run ends before each rare word and at the end of its document.
        order = np.argsort(np.concatenate([rare, ends[1:] - 0.5]), kind="stable")
        cuts = np.concatenate([[0], np.concatenate([before[rare], before[ends[1:]]])[order]])
        rare_ends = np.searchsorted(rare, ends)
        runs = pa.ListArray.from_arrays(
            pa.array(rare_ends + np.arange(len(ends)), pa.int32()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(all_ids[source], pa.int32())),
        )
        left = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), words.take(pa.array(rare)))
        yield pa.RecordBatch.from_arrays([batch.column("row"), runs, left], ["row", "runs", "rare"])


def _merge_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: what two adjacent ids merge into, by the pair.

    Spark searches a map literal entry by entry, so this is an array of small
    maps, found by the key's remainder.
    """
    buckets: list[dict[int, int]] = [{} for _ in range(_BUCKETS)]
    for piece, merged in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                key = left * _PAIR + right
                buckets[key % _BUCKETS][key] = merged
    text = json.dumps(buckets, separators=(",", ":"))
    return F.from_json(F.lit(text), "array<map<string,int>>").cast("array<map<bigint,int>>")


def _byte_ids(ranks: dict[bytes, int]) -> Column:
    """The id of each single byte, as a literal."""
    return F.split(F.lit(",".join(str(ranks[bytes([b])]) for b in range(256))), ",").cast("array<int>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _encode_words(words: Column, merges: Column, single: Column) -> Column:
    """The ids of each of an array of words."""

    def byte_ids(word: Column) -> Column:
        pairs = F.regexp_extract_all(F.hex(word), F.lit(".."), F.lit(0))
        return F.transform(pairs, lambda b: F.get(single, F.conv(b, 16, 10).cast("int")))

    # The table is bound once: each further copy of so large a literal costs
    # the optimiser seconds.
    return _let(merges, lambda table: F.transform(words, lambda word: _let(byte_ids(word), lambda ids: _fold(ids, table))))


def _fold(word: Column, table: Column) -> Column:
    """Merges adjacent ids until no pair has a rank: the lowest rank first, the
    leftmost of equals."""
    none = F.array().cast("array<int>")

    def merged(left: Column, right: Column) -> Column:
        key = left.cast("bigint") * _PAIR + right
        return F.get(table, (key % _BUCKETS).cast("int"))[key]

    def step(state: Column, _: Column) -> Column:
        ids, pairs = state["ids"], state["pairs"]
        new, rest = F.array_min(pairs), F.size(ids)

        def merge(at: Column) -> Column:
            left = F.when(at > 1, F.array(merged(F.get(ids, at - 2), new))).otherwise(none)
            right = F.when(at < rest - 1, F.array(merged(new, F.get(ids, at + 1)))).otherwise(none)
            return F.struct(
                F.concat(F.slice(ids, 1, at - 1), F.array(new), F.slice(ids, at + 2, rest)).alias("ids"),
                F.concat(
                    F.slice(pairs, 1, F.greatest(at - 2, F.lit(0))), left, right, F.slice(pairs, at + 2, rest)
                ).alias("pairs"),
            )

        return F.when(new.isNull(), state).otherwise(_let(F.array_position(pairs, new).cast("int"), merge))

    count = F.size(word) - 1
    pairs = F.zip_with(F.slice(word, 1, count), F.slice(word, 2, count), merged)
    return F.when(count < 1, word).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), count),
            F.struct(word.alias("ids"), pairs.alias("pairs")),
            step,
            lambda state: state["ids"],
        )
    )
