"""Words and hashed subwords of whole batches of texts, for the text models."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The white-space separated words of some texts."""

    distinct: pa.StringArray
    """Each different word once, as written."""
    word: np.ndarray
    """For each word of each text, its number in ``distinct``."""
    text: np.ndarray
    """And the number of its text."""


def words(texts: pa.StringArray) -> Words:
    """A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.repeat(np.arange(len(texts)), counts))


def letters(distinct: pa.StringArray) -> pa.StringArray:
    """The words in lower case without anything that isn't a letter."""
    return pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\p{L}]+", ""))


def subwords(
    distinct: pa.StringArray, sizes: range, buckets: int, prefixes: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte sequences of these sizes in each word between < and >.

    Returns the number of the word and the bucket of each sequence; with
    ``prefixes``, only sequences at the start of a word.  Empty words have none.
    """
    marked = pc.binary_join_element_wise("<", distinct, ">", "")
    ends = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8).astype(np.uint64)
    length = np.diff(ends)
    length[length == 2] = 0
    if prefixes:
        row, at = np.flatnonzero(length), ends[:-1][length > 0]
    else:
        row = np.repeat(np.arange(len(length)), length)
        at = np.arange(len(row)) + np.repeat(ends[:-1] - (np.cumsum(length) - length), length)
    found_rows, found = [], []
    for size in sizes:
        fits = at + size <= ends[1:][row]
        start = at[fits]
        hashed = np.full(len(start), size, np.uint64)
        for k in range(size):
            hashed = (hashed ^ data[start + k]) * np.uint64(0x100000001B3)
        found_rows.append(row[fits])
        found.append(((hashed ^ (hashed >> np.uint64(29))) % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(found_rows), np.concatenate(found)
