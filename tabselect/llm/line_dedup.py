"""Removal of boilerplate lines by the number of sites that show them.

Copies of a text are no sign of boilerplate: a group of near duplicates counts
for one of its sites only, however many hold a copy.

Sites are counted with one HyperLogLog sketch for each line; sketches merge, so
a line on very many pages takes no more memory than a rare one.  Lines whose
estimate is too close to the limit to tell get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabselect.llm import simhash
from tabselect.llm.common import components, stored

_SKETCH_SIZE = 12
_DOUBT = 3 * 1.04 / 2 ** (_SKETCH_SIZE / 2)


def drop_boilerplate(docs: DataFrame, sites: int = 10, site: str = "source", text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``sites`` sites show; ``removed_lines`` counts them.

    Lines end at a line feed and are compared without white space at their
    ends; blank lines stay.  A null site is not counted, and a group of near
    duplicates counts for one site.  Every row stays: a null text stays null,
    and a text of boilerplate alone becomes empty.  An input column named
    ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    key = F.xxhash64(text)
    hashed = docs.select(
        key.alias("text_key"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        _hashes(F.split(text, "\n")).alias("lines"),
        F.col(text).alias("text"),
    )
    pages = stored(simhash.fingerprints(hashed), "pages")
    boilerplate = stored(common_lines(stored(_one_site_a_group(pages), "lines"), sites), "boilerplate")

    # What to remove depends on the text alone, so copies of a text share one entry.
    found = pages.select("text_key", F.posexplode("lines").alias("place", "line")).join(boilerplate, "line")
    found = found.groupBy("text_key").agg(F.collect_set("place").alias("common"))
    joined = docs.select(F.struct("*").alias("doc"), key.alias("text_key")).join(found, "text_key", "left")
    whole = F.col(f"doc.`{text}`")
    kept = F.filter(F.split(whole, "\n"), lambda _, place: ~F.array_contains("common", place))
    cleaned = F.when(F.col("common").isNull(), whole).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.array_size("common"), F.lit(0)).alias("removed_lines"))


def _one_site_a_group(pages: DataFrame) -> DataFrame:
    """``line`` and ``site``: for each group of near duplicates one of the sites that show the line.

    The choice differs from group to group, so a line on many pages of
    mirrored sites still counts for all of them.
    """

    def one_site(rows: DataFrame, group: str) -> DataFrame:
        return rows.groupBy("line", group).agg(F.min_by("site", F.xxhash64("site", group)).alias("site"))

    lines = pages.select("fingerprint", "site", F.explode("lines").alias("line")).dropna()
    links = stored(simhash.links(pages.select("fingerprint").distinct()), "copy-links")
    groups = components(links).toDF("fingerprint", "root")
    joined = one_site(lines, "fingerprint").join(groups, "fingerprint", "left")
    return one_site(joined.withColumn("group", F.coalesce("root", "fingerprint")), "group").select("line", "site")


def common_lines(lines: DataFrame, sites: int) -> DataFrame:
    """The values of ``line`` with at least ``sites`` distinct values of ``site``."""
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_SIZE))).alias("sites")),
        "line-sites",
    )
    sure = spread.where(F.col("sites") > sites * (1 + _DOUBT) + 1).select("line")
    near = spread.where(F.col("sites").between(sites * (1 - _DOUBT) - 1, sites * (1 + _DOUBT) + 1)).select("line")
    exact = lines.join(near, "line").distinct().groupBy("line").count().where(F.col("count") >= sites).select("line")
    return sure.union(exact)


def _hashes(lines: Column) -> Column:
    """A hash of each line, null for a blank one."""
    bare = F.transform(lines, lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))
