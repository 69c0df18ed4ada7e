"""Near duplicates by SimHash fingerprints.

Two fingerprints are linked when few of their bits differ.  Links are found by
anchor points: the codewords of a perfect code, which lie so that every bit
pattern has exactly one of them near by.  A fingerprint goes to the anchor next
to it and is copied to every other anchor that one of its possible partners may
be next to, so each link shows at one anchor.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import components, stored
from tabselect.session import ship_package


# The binary Golay code: words of 23 bits, each within 3 bits of one codeword.
_BITS, _RADIUS, _PARITY, _GENERATOR = 23, 3, 11, 0b110001110101


def near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with the columns ``fingerprint`` and ``component_id``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included; null if none of them has an id.  Every row stays, repeated
    ones too.  Input columns of these two names are replaced, and ``text`` goes.

    Equal fingerprints are compared once.  No fingerprint can have more than
    2,080 others within two bits, so a large group of near copies has few links
    for its size.
    """
    marked = stored(fingerprints(docs.drop("component_id"), shingle, text), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "fingerprint-classes")
    members = components(stored(links(classes.select("fingerprint"), distance), "fingerprint-links"))
    joined = classes.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = joined.groupBy("root").agg(F.min("first").alias("linked"))
    found = joined.join(smallest, "root").select("fingerprint", "linked")
    roots = classes.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked", "first").alias("component_id")
    )
    return marked.join(roots, "fingerprint").select(*marked.columns, "component_id")


def links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the column ``fingerprint`` that differ in at most ``distance`` bits.

    A fingerprint has dozens of anchors, which Spark's estimate of sizes does
    not know; so the join is told to sort both sides and to broadcast neither.
    """

    def at_anchors(name: str, reach: int) -> DataFrame:
        schema = f"anchor long, {name} long"
        return distinct.select("fingerprint").mapInArrow(lambda batches: _anchors(batches, reach, name), schema)

    pairs = at_anchors("a", 0).join(at_anchors("b", distance).hint("merge"), "anchor")
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select(
        "a", "b"
    )


def _anchors(batches: Iterator[pa.RecordBatch], reach: int, name: str) -> Iterator[pa.RecordBatch]:
    """For each fingerprint the anchors next to any bit pattern within ``reach`` bits of it.

    An anchor is a pair of codewords, one for each of the two lowest blocks of
    23 bits.
    """
    firsts, counts, moves, costs = _reachable(reach)
    mask = (1 << _BITS) - 1
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 5000):
            part = prints[at : at + 5000]
            low, high = part & mask, part >> _BITS & mask
            of_low, of_high = _remainder(low), _remainder(high)
            row, entry = _spread(firsts[of_low], counts[of_low])
            pair, other = _spread(firsts[of_high][row], counts[of_high][row])
            row, entry = row[pair], entry[pair]
            near = costs[entry] + costs[other] <= reach
            row, entry, other = row[near], entry[near], other[near]
            anchor = low[row] ^ moves[entry] | (high[row] ^ moves[other]) << _BITS
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", name])


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers, and the entries ``first`` to ``first + count`` of each row."""
    row = np.repeat(np.arange(len(first)), count)
    return row, np.arange(len(row)) + np.repeat(first - (np.cumsum(count) - count), count)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of the division by the code's generator; words with equal ones lie alike to the code."""
    rest = words.copy()
    for bit in range(_BITS - 1, _PARITY - 1, -1):
        rest ^= (rest >> bit & 1) * (_GENERATOR << bit - _PARITY)
    return rest


def _patterns(most: int) -> np.ndarray:
    """All words with at most ``most`` bits set, those with fewer bits first."""
    sets = (c for n in range(most + 1) for c in itertools.combinations(range(_BITS), n))
    return np.array([sum(1 << bit for bit in c) for c in sets], np.int64)


@functools.lru_cache
def _reachable(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By remainder: what to add to a word to get to each codeword that is the
    nearest of some pattern within ``reach`` bits, and the fewest bits it takes."""
    nearest = _patterns(_RADIUS)
    leader = np.zeros(1 << _PARITY, np.int64)
    leader[_remainder(nearest)] = nearest
    changes = _patterns(reach)
    every = np.arange(1 << _PARITY)[:, None]
    move = changes ^ leader[every ^ _remainder(changes)]
    # Changes are in order of their cost, so the first of equal moves is the cheapest.
    _, kept = np.unique((every << _BITS | move).ravel(), return_index=True)
    counts = np.bincount(kept // len(changes), minlength=1 << _PARITY)
    return np.cumsum(counts) - counts, counts, move.ravel()[kept], np.bitwise_count(changes)[kept % len(changes)]


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``, 64 bits as a long, in place of ``text``.

    Words are what ASCII white space separates, in lower case as far as A to Z.
    A bit is 1 if more than half of the hashes of the shingles have it set.  A
    text of fewer words is one shingle; a text without words, or null, has
    fingerprint 0.
    """
    ship_package(docs.sparkSession)
    kept = [docs[c] for c in docs.columns if c not in ("fingerprint", text)]
    rows = docs.select(F.struct(F.lit(0).alias(" "), *kept).alias("row"), docs[text].cast("binary").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            column = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), column], ["row", "fingerprint"])

    return rows.mapInArrow(hashed, schema).select("row.*", "fingerprint").drop(" ")


def fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")
