"""Boilerplate lines against an exact count of sites."""

from __future__ import annotations

import random
from collections import defaultdict

from tabselect.llm import line_dedup


def test_equals_exact_counts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        site = f"s{rng.randrange(30)}" if i % 50 else None
        lines = [f"own {i} {n}" for n in range(3)] + [f"shared {n}" for n in range(20) if rng.random() < n / 150]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), site, 5))
    rows += [(600, None, "s1", 5), (601, "", "s1", 5), (602, "shared 19 \n\n  shared 19", "s2", 5), (603, "\n" * 9, "s1", 5)]
    rows += rows[:5]
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if site:
                sites[line.strip()].add(site)
    common = {line for line, held in sites.items() if line and len(held) >= 10}
    assert 3 < len(common) < 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")
    found = line_dedup.drop_boilerplate(docs, 10).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _, _ in rows}
    for row in found:
        if texts[row.doc_id] is None:
            assert row.text is None and row.removed_lines == 0
            continue
        lines = texts[row.doc_id].split("\n")
        kept = [line for line in lines if line.strip() not in common]
        assert row.text == "\n".join(kept) and row.removed_lines == len(lines) - len(kept)


def test_copies_of_a_text_are_one_site(spark):
    rng = random.Random(5)

    def prose(n):
        return [" ".join(f"w{rng.randrange(5000)}" for _ in range(100)) for _ in range(n)]

    exact, near = prose(3), prose(20)
    rows = [(i, "\n".join(["menu", *exact]), f"s{i}") for i in range(15)]
    rows += [(100 + i, "\n".join(["menu", *near, f"copy{i}"]), f"s{i}") for i in range(15)]
    # Each of these texts is mirrored on all sites, which share a footer.
    mirrored = [prose(1)[0] for _ in range(60)]
    rows += [(1000 + 100 * i + n, f"{text}\nfooter", f"s{i}") for i in range(15) for n, text in enumerate(mirrored)]
    rows += [(200 + i, f"menu\n{prose(1)[0]}", f"s{i}") for i in range(15)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), 10)
    texts = {i: "\n".join(line for line in text.split("\n") if line not in ("menu", "footer")) for i, text, _ in rows}
    assert {r.doc_id: r.text for r in found.collect()} == texts


def test_empty_table(spark):
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
