"""Packing of tokenised documents into training sequences of one length.

Documents are dealt out to bins that each fill a few hundred sequences.  Within
a bin, whole sequences are cut off long documents; the rest is cut into short
pieces, which Karmarkar-Karp differencing spreads over near-equal sequences.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabselect.llm.common import in_slices
from tabselect.session import ship_package

_CACHED_WORDS = 1 << 18


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    piece: int = 256,
    bin_bytes: int = 2_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is the ids of its text followed by ``end_id``; a null or empty
    text is ``end_id`` alone, and a repeated row is packed again.  No sequence
    is longer than ``capacity``.  Longer documents give whole sequences first;
    what remains of them is cut every ``piece`` ids.

    Columns: the id of the document, ``start`` (its ids before the piece),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence.  Other columns of the
    input are left out.  The tokenizer must split at white space.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    bins = max(1, round(size / bin_bytes))
    rows = docs.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(bins)).alias("bin"),
        docs[doc_id].alias("doc_id"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    key = T.StructField("doc_id", docs.schema[doc_id].dataType)
    long = T.LongType()
    tokens = rows.mapInArrow(
        lambda batches: _tokenise(batches, tokenizer.value, end_id),
        T.StructType([T.StructField("bin", long), key, T.StructField("token_ids", T.BinaryType())]),
    )
    placed = T.StructType(
        [
            key,
            T.StructField("start", long),
            T.StructField("length", long),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("doc_tokens", long),
            T.StructField("sequence_id", long),
            T.StructField("offset", long),
        ]
    )
    packed = tokens.groupBy("bin").applyInArrow(lambda table: _pack_bin(table, capacity, piece), placed)
    return packed.withColumnRenamed("doc_id", doc_id)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer and the words that this process has encoded with it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    built = Tokenizer.from_str(tokenizer)
    built.encode_special_tokens = True
    return built, {}


def _tokenise(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, known = _encoder(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    for batch in in_slices(batches):
        # A mark after a letter or digit begins a new token anyway, so setting
        # it apart changes no id and leaves fewer distinct words.
        apart = pc.replace_substring_regex(batch.column("text"), r"([a-z0-9])([.,;:!?|*%&#$]+)", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        ends = np.asarray(words.offsets)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(known) > _CACHED_WORDS:
            known.clear()
        new = [word for word in distinct if word not in known]
        for word, encoding in zip(new, encoder.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = np.array(encoding.ids, "<u4").tobytes()
        ids = np.empty(len(distinct), object)
        ids[:] = [known[word] for word in distinct]
        place, first = coded.indices.to_numpy(zero_copy_only=False), ends[0]
        tokens = [b"".join(ids[place[a - first : b - first]]) + end for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("bin"), batch.column("doc_id"), pa.array(tokens, pa.binary())], ["bin", "doc_id", "token_ids"]
        )


def _pack_bin(table: pa.Table, capacity: int, piece: int) -> pa.Table:
    document, start, length, total = [], [], [], []
    tokens = table["token_ids"].to_pylist()
    for number, ids in enumerate(tokens):
        count = len(ids) // 4
        whole = count // capacity * capacity
        starts = [*range(0, whole, capacity), *range(whole, count, piece)]
        document += [number] * len(starts)
        start += starts
        length += np.diff([*starts, count]).tolist()
        total += [count] * len(starts)
    sizes = np.array(length)
    full = sizes == capacity
    sequence = np.zeros(len(sizes), np.int64)
    sequence[full] = np.arange(full.sum())
    rest = near_equal(sizes[~full], capacity)
    sequence[~full] = full.sum() + rest
    order = np.lexsort((start, document, sequence))
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.concatenate([[True], np.diff(sequence[order]) > 0])
    offset = before - np.maximum.accumulate(np.where(first, before, 0))
    number = table["bin"][0].as_py()
    pieces = [tokens[document[i]][4 * start[i] : 4 * (start[i] + length[i])] for i in order]
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pa.array(np.array(document)[order])),
            "start": pa.array(np.array(start)[order], pa.int64()),
            "length": pa.array(sizes[order], pa.int64()),
            "token_ids": pa.array(pieces, pa.binary()),
            "doc_tokens": pa.array(np.array(total)[order], pa.int64()),
            "sequence_id": pa.array((number << 32) + sequence[order], pa.int64()),
            "offset": pa.array(offset, pa.int64()),
        }
    )


def near_equal(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A part for each size, the parts' sums near equal and at most ``capacity``.

    Starts from the fewest parts that could hold everything and takes one more
    while the fullest exceeds the capacity.
    """
    parts = -(-int(sizes.sum()) // capacity)
    while True:
        assigned = difference(sizes, parts)
        if np.bincount(assigned, sizes, parts).max(initial=0) <= capacity:
            return assigned
        parts += 1


def difference(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Karmarkar-Karp differencing into ``parts`` parts.

    Each size starts as a partition of its own.  The two partitions with the
    largest spread merge, the fullest part of one with the emptiest of the
    other, until one partition is left.
    """
    if parts <= 1:
        return np.zeros(len(sizes), np.int64)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(parts, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, one, a = heapq.heappop(heap)
        _, two, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((one, two, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    # From the last merge back, follow which part each partition's parts went to.
    place = {heap[0][1]: np.arange(parts)}
    for i in range(len(merges) - 1, -1, -1):
        one, two, order = merges[i]
        into = np.empty(parts, np.int64)
        into[order] = place.pop(len(sizes) + i)
        place[one], place[two] = into, into[::-1]
    return np.array([place[i][0] for i in range(len(sizes))])
