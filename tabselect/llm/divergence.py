"""How far the sources of each language differ in the terms they use.

The terms kept of a language are those in enough of its documents.  Each
language's kept terms are split into shards, and each shard gets a minimal
perfect hash: a function that gives its n terms the slots 0 to n - 1.  Shards
are broadcast, and a second pass over the texts adds up occurrences in one dense
array of slots for each source.  The term stored in a slot is compared before
anything is counted there, as other terms hash into slots too.

Shares are whole numbers of billionths, so all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabselect.llm.common import in_slices, stored, word_table
from tabselect.session import ship_package

_TERMS = word_table("abcdefghijklmnopqrstuvwxyz")
_SHARD_TERMS = 1 << 14
_BROADCAST_BYTES = 64 << 20
# What a task holds at most before it passes it on: terms with their counts, and slots.
_HELD_TERMS = 1 << 19
_HELD_SLOTS = 1 << 22
# Sources of a language that one task compares with as many others.
_BLOCK_SOURCES = 64


def audit(
    docs: DataFrame, least_documents: int = 30, terms: int = 50, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Distances between the sources of a language, and the terms that mark each source.

    A null text, language or source reads as ''.  Every source of a language
    takes part, even without any term, and repeated rows count each time.  A
    share is ``1 + floor(10**9 * (n + 5) / (N + 5 * V))``, with n the term's
    occurrences, N those of all kept terms and V the number of kept terms.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  For
    the part ``pair``, the item is another source of the language and the value
    the sum of the differences between their shares.  For ``term``, it is a term
    that the source uses more than its language does, and the value the
    difference; the first ``terms`` are listed.  Ranks start at 1 for the highest
    value, ties go to the smaller item.
    """
    ship_package(docs.sparkSession)
    named = ((lang, "lang"), (source, "source"), (text, "text"))
    rows = docs.select(*[F.coalesce(docs[column], F.lit("")).alias(name) for column, name in named])
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    hashes = stored(perfect_hashes(rows, least_documents), "perfect-hashes")
    counts = stored(recount(rows, hashes), "term-counts")

    # One row for each source of a language, so all that is known of either joins the counts at once.
    whole = Window.partitionBy("lang")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).select(
        "*", F.sum("total").over(whole).alias("lang_total"), F.ceil(F.count("*").over(whole) / _BLOCK_SOURCES).alias("blocks")
    )
    kept = hashes.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    counts = counts.join(sources.join(kept, "lang"), ["lang", "source"])
    parts = _pairs(counts).union(_terms(counts.where("n > 0"), hashes))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = parts.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= terms))


class PerfectHash(NamedTuple):
    """Gives each of its terms a slot of its own."""

    seeds: list[int]
    """For each bucket of terms the seed that spreads them over free slots."""
    terms: list[bytes]
    """The term of each slot."""

    def slot(self, term: bytes) -> int | None:
        """The term's slot, or None if it isn't one of the terms."""
        if not self.terms:
            return None
        seed = self.seeds[xxhash.xxh64_intdigest(term) % len(self.seeds)]
        slot = xxhash.xxh64_intdigest(term, seed) % len(self.terms)
        return slot if self.terms[slot] == term else None


def perfect_hash(terms: list[bytes]) -> PerfectHash:
    """The largest buckets choose their slots first, while most are free."""
    buckets: list[list[bytes]] = [[] for _ in range(len(terms) // 3 + 1)]
    for term in terms:
        buckets[xxhash.xxh64_intdigest(term) % len(buckets)].append(term)
    seeds, placed = [0] * len(buckets), [b""] * len(terms)
    taken = [False] * len(terms)
    for number in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
        for seed in count(1):
            slots = {xxhash.xxh64_intdigest(term, seed) % len(terms): term for term in buckets[number]}
            if len(slots) == len(buckets[number]) and not any(taken[slot] for slot in slots):
                break
        seeds[number] = seed
        for slot, term in slots.items():
            taken[slot], placed[slot] = True, term
    return PerfectHash(seeds, placed)


def perfect_hashes(rows: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``shard``, ``shards`` (how many there are), ``seeds`` and ``terms``.

    A language without any kept term has one shard without terms.
    """
    found = rows.mapInArrow(_documents_of_terms, "lang string, term binary, n long")
    kept = found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where((F.col("n") >= least_documents) | (F.length("term") == 0))
    kept = stored(kept.drop("n"), "kept-terms")
    dealt = kept.withColumn("shards", F.lit(1 + kept.count() // _SHARD_TERMS).cast("long"))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    return dealt.groupBy("lang", "shard").applyInArrow(
        _build, "lang string, shard long, shards long, seeds array<long>, terms array<binary>"
    )


def recount(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """``n`` occurrences in each source of the term in each slot, if any.

    Each source of a language has a row with slot -1 for each shard, whose
    ``size`` is the shard's number of terms.  Shards are broadcast in bundles of
    limited size, with one pass over the rows for each bundle.
    """
    size = F.lit(100) + F.size("terms") * 80 + F.aggregate("terms", F.lit(0), lambda total, term: total + F.length(term))
    bundles = 1 + (hashes.agg(F.sum(size)).first()[0] or 0) // _BROADCAST_BYTES
    parts = []
    for number in range(bundles):
        bundle: dict[str, tuple[int, dict[int, PerfectHash]]] = {}
        for row in hashes.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(bundles)) == number).collect():
            own = PerfectHash(row["seeds"], [bytes(term) for term in row["terms"]])
            bundle.setdefault(row["lang"], (row["shards"], {}))[1][row["shard"]] = own
        shared = rows.sparkSession.sparkContext.broadcast(bundle)
        counted = rows.mapInArrow(
            lambda batches, shared=shared: _occurrences(batches, shared.value),
            "lang string, source string, shard long, size long, slot long, n long",
        )
        parts.append(counted)
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.groupBy("lang", "source", "shard", "size", "slot").agg(F.sum("n").alias("n"))


def _pairs(counts: DataFrame) -> DataFrame:
    """Distance of each source to each other one of its language.

    Sources are dealt into blocks, and each pair of blocks is compared in a task
    of its own, shard by shard.
    """
    placed = counts.drop("lang_total").withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("one", F.least("block", "met")).withColumn("two", F.greatest("block", "met")).drop("met", "blocks")
    apart = met.groupBy("lang", "shard", "one", "two").applyInArrow(
        _distances, "lang string, source string, item string, value long"
    )
    summed = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _terms(counts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does."""
    place = ["lang", "shard", "slot"]
    whole = counts.groupBy(*place).agg(F.sum("n").alias("lang_n"))
    terms = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "term"))
    joined = counts.join(whole, place).join(terms, place)
    over = _share(F.col("n"), F.col("total")) - _share(F.col("lang_n"), F.col("lang_total"))
    marking = joined.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), over.alias("value"))
    return marking.where("value > 0")


def _share(n: Column, total: Column) -> Column:
    """Billionths, rounded down, plus 1; whole decimals hold the product."""
    parts = (n + 5).cast("decimal(20)") * F.lit(10**9).cast("decimal(10)")
    return F.call_function("div", parts, (total + 5 * F.col("kept")).cast("decimal(20)")) + 1


def shares(n: np.ndarray, total: int, kept: int) -> np.ndarray:
    """As above for an array; three digits at a time, so that nothing overflows."""
    rest, whole = n + 5, total + 5 * kept
    found = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _documents_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term occurs; the empty term stands for the language itself."""
    held: dict[str, Counter[bytes]] = defaultdict(Counter)
    for batch in in_slices(batches, 200):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            held[lang].update({b"", *text.translate(_TERMS).split()})
        if sum(map(len, held.values())) > _HELD_TERMS:
            yield from _counted(held)
            held.clear()
    yield from _counted(held)


def _counted(held: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
    for lang, terms in held.items():
        columns = [pa.array([lang] * len(terms)), pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])


def _build(table: pa.Table) -> pa.Table:
    first = table.select(["lang", "shard", "shards"]).slice(0, 1)
    built = perfect_hash([term for term in table["term"].to_pylist() if term])
    first = first.append_column("seeds", pa.array([built.seeds], pa.list_(pa.int64())))
    return first.append_column("terms", pa.array([built.terms], pa.list_(pa.binary())))


def _occurrences(
    batches: Iterator[pa.RecordBatch], hashes: dict[str, tuple[int, dict[int, PerfectHash]]]
) -> Iterator[pa.RecordBatch]:
    slots: dict[tuple[str, str], dict[int, np.ndarray]] = {}
    # Where terms met before count: their shard and slot, or None for other terms.
    places: dict[str, dict[bytes, tuple[int, int] | None]] = defaultdict(dict)
    # Terms are added up over many texts before their slots are looked up.
    found: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

    def place_found() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in found.items():
            shards, own = hashes[lang]
            known = places[lang]
            if (lang, source) not in slots:
                slots[lang, source] = {shard: np.zeros(len(h.terms), np.int64) for shard, h in own.items()}
            dense = slots[lang, source]
            for term in terms.keys() - known.keys():
                # The hash as a signed number, as it was when terms were dealt into shards.
                shard = ((xxhash.xxh64_intdigest(term, 42) ^ 1 << 63) - (1 << 63)) % shards
                slot = own[shard].slot(term) if shard in own else None
                known[term] = None if slot is None else (shard, slot)
            for term, n in terms.items():
                if place := known[term]:
                    dense[place[0]][place[1]] += n
            if sum(map(len, places.values())) > _HELD_TERMS:
                places.clear()
            if sum(len(array) for dense in slots.values() for array in dense.values()) > _HELD_SLOTS:
                yield from _filled(slots)
                slots.clear()
        found.clear()

    for batch in in_slices(batches, 1000):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            if lang in hashes:
                found[lang, source].update(text.translate(_TERMS).split())
        if sum(map(len, found.values())) > _HELD_TERMS:
            yield from place_found()
    yield from place_found()
    yield from _filled(slots)


def _filled(slots: dict[tuple[str, str], dict[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), dense in slots.items():
        for shard, array in dense.items():
            used = np.flatnonzero(array)
            rows = len(used) + 1
            columns = [pa.array([value] * rows) for value in (lang, source, shard, len(array))]
            columns += [pa.array(np.append(used, -1)), pa.array(np.append(array[used], 0))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "shard", "size", "slot", "n"])


def _distances(table: pa.Table) -> pa.Table:
    """Sums of the differences between the shares in one shard, for each source of one block and of the other."""
    names = table["source"].dictionary_encode().combine_chunks()
    number = names.indices.to_numpy(zero_copy_only=False)
    slot, n, total, block = (table[c].to_numpy() for c in ("slot", "n", "total", "block"))
    size, kept = table["size"][0].as_py(), table["kept"][0].as_py()
    one, two = table["one"][0].as_py(), table["two"][0].as_py()
    rows, blocks = [], []
    for source in range(len(names.dictionary)):
        at = np.flatnonzero((number == source) & (slot >= 0))
        first = np.argmax(number == source)
        counts = np.zeros(size, np.int64)
        counts[slot[at]] = n[at]
        rows.append(shares(counts, int(total[first]), kept))
        blocks.append(int(block[first]))
    found = [
        (a, b, int(np.abs(rows[a] - rows[b]).sum()))
        for a in range(len(rows))
        for b in range(len(rows))
        if a != b and {blocks[a], blocks[b]} == {one, two}
    ]
    a, b, value = (pa.array([pair[i] for pair in found], pa.int64()) for i in range(3))
    lang = pa.array([table["lang"][0].as_py()] * len(found), pa.string())
    return pa.table({"lang": lang, "source": names.dictionary.take(a), "item": names.dictionary.take(b), "value": value})
