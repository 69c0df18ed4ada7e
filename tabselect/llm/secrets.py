"""Secret scanning with corpus-wide ownership frequency.

A credential in use belongs to one owner; an example from a manual is copied by
many.  Patterns find candidates in every text, and the hash of each candidate's
value is counted over the distinct repositories and owners that hold it.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabselect.llm.common import in_slices, stored
from tabselect.session import ship_package

KINDS = ("assign", "access", "hex", "token")
# Assignments to a telling name, access key ids, long hexadecimal strings, and
# other long strings that may be credentials.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_SPANS = "array<struct<start:int,end:int,kind:int,value:int,value_hash:bigint,place:int>>"


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", text: str = "text", example_owners: int = 3
) -> DataFrame:
    """``docs`` with ``secrets``: spans in order of start, then kind.

    A span has ``start``, ``end`` (code points, exclusive), ``kind`` (one of
    ``KINDS``), ``value`` (start of the secret itself), ``repositories`` and
    ``owners`` that hold the value, and ``live``: fewer than ``example_owners``
    owners do.  Spans of kind ``token`` are kept only if they are live and apart
    from all others.  A null text has no spans, a null owner or repository is
    not counted, repeated rows each keep their spans and count once, and an input column named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = [docs[c] for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(F.lit(0).alias(" "), *kept).alias("row"), docs[text].alias("text"))
    element = T._parse_datatype_string(_SPANS)
    added = [T.StructField("spans", element), T.StructField("same_values", T.BinaryType())]
    spotted = rows.mapInArrow(_spot, T.StructType([rows.schema["row"], *added]))
    spotted = stored(spotted, "secret-spans")

    holders = spotted.select(
        F.col(f"row.`{owner}`").alias("owner"),
        F.col(f"row.`{repository}`").alias("repository"),
        F.explode("spans.value_hash").alias("value_hash"),
    ).distinct()
    by_owner = holders.groupBy("value_hash", "owner").agg(F.count("repository").alias("n"))
    values = by_owner.groupBy("value_hash").agg(F.sum("n").alias("repositories"), F.count("owner").alias("owners"))

    # Texts with the same values share one list of counts, in the order of the
    # values' hashes, and each span knows its place there.
    counts = (
        spotted.select("same_values", F.explode("spans.value_hash").alias("value_hash"))
        .distinct()
        .join(values, "value_hash")
        .groupBy("same_values")
        .agg(F.sort_array(F.collect_list(F.struct("value_hash", "repositories", "owners"))).alias("counts"))
    )
    found = spotted.where(F.size("spans") > 0).join(counts, "same_values")

    def judged(span):
        held = F.get(F.col("counts"), span["place"])
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.get(F.array(*map(F.lit, KINDS)), span["kind"]).alias("kind"),
            span["value"].alias("value"),
            held["repositories"].alias("repositories"),
            held["owners"].alias("owners"),
            (held["owners"] < example_owners).alias("live"),
        )

    secrets = F.filter(F.transform("spans", judged), lambda s: (s["kind"] != "token") | s["live"])
    found = found.select("row.*", secrets.alias("secrets"))
    none = F.array().cast(found.schema["secrets"].dataType)
    return spotted.where(F.size("spans") == 0).select("row.*", none.alias("secrets")).union(found).drop(" ")


def redact(text: str | None, spans: list) -> str | None:
    """The text with each span's secret replaced by ``[secret]``; null stays null."""
    if text is None:
        return None
    done, parts = 0, []
    for start, end in sorted((s["value"], s["end"]) for s in spans):
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _spot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = ("start", "end", "kind", "value")
    element = pa.struct([*[(name, pa.int32()) for name in numbers], ("value_hash", pa.int64()), ("place", pa.int32())])
    for batch in in_slices(batches):
        column, same_values = [], []
        for text in batch.column("text").to_pylist():
            spans = []
            for start, end, kind, value in candidates(text or ""):
                digest = xxhash.xxh64_intdigest(text[value:end].encode()) - (1 << 63)
                spans.append({"start": start, "end": end, "kind": kind, "value": value, "value_hash": digest})
            digests = sorted({span["value_hash"] for span in spans})
            same_values.append(hashlib.sha256(array("q", digests)).digest())
            places = {digest: i for i, digest in enumerate(digests)}
            for span in spans:
                span["place"] = places[span["value_hash"]]
            column.append(spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(column, pa.list_(element)), pa.array(same_values, pa.binary())],
            ["row", "spans", "same_values"],
        )


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Start, end, number of the kind and start of the value, in order."""
    spans = [(*m.span(), 0, m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        spans += [(*m.span(), kind, m.start()) for m in pattern.finditer(text)]
    spans.sort(key=lambda s: (s[0], s[2]))
    others, passed, reached = [], 0, 0
    for m in _TOKEN.finditer(text):
        # The furthest end of all spans that start before this one ends.
        while passed < len(spans) and spans[passed][0] < m.end():
            reached = max(reached, spans[passed][1])
            passed += 1
        if reached <= m.start() and _random_looking(m[0]):
            others.append((*m.span(), 3, m.start()))
    return sorted(spans + others, key=lambda s: (s[0], s[2]))


def _random_looking(value: str) -> bool:
    """Digits and letters, and over 3.5 bits a character."""
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) > 3.5
