"""Shared lines equal exact counting of sites; copies and odd rows stay whole."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from basketry.llm import line_dedup


def clean(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shared string, line string")
    return line_dedup.remove_shared_lines(docs.repartition(3), **options)


def test_equals_exact_counts(spark):
    draw = random.Random(4)
    menu = [f"menu entry {i}" for i in range(40)]
    rows = []
    for i in range(300):
        own = [f"own sentence number {i} {j} with enough words to outweigh the menu" for j in range(8)]
        rows.append((i, "\n".join(own + draw.sample(menu[: 1 + i % 40], 1)), f"site{draw.randrange(12)}", "x", "y"))
    sites = defaultdict(set)
    for _, text, site, _, _ in rows:
        for line in text.split("\n"):
            sites[line].add(site)
    want = {(i, "\n".join(x for x in text.split("\n") if len(sites[x]) < 5)) for i, text, *_ in rows}
    got = clean(spark, rows, min_sites=5).collect()
    assert {(r.doc_id, r.text) for r in got} == want and len(got) == 300
    assert 0 < sum(r.lines_removed for r in got) < 300


def test_odd_rows(spark):
    body = "a long line that only this document has, so that it weighs most"
    rows = [(i, f"{body} {i}\n  Imprint\t\n\n", f"s{i}", None, "") for i in range(12)]
    rows += [(None, f"{body}\nImprint", None, None, ""), (50, None, "s1", None, ""), (51, "", "s1", None, "")]
    rows += [(i, "copied text\nof two lines", f"s{i}", None, "") for i in range(60, 75)]
    rows += [(0, f"again {body}\nImprint", "s0", None, ""), (80, "Once\n" * 50, "s1", None, "")]
    got = sorted((r.doc_id or -1, r.text or "", r.lines_removed) for r in clean(spark, rows).collect())
    want = [(i, f"{body} {i}\n\n", 1) for i in range(1, 12)] + [(0 or -1, f"{body} 0\n\n", 1)]
    want += [(-1, body, 1), (50, "", 0), (51, "", 0), (-1, f"again {body}", 1), (80, "Once\n" * 50, 0)]
    want += [(i, "copied text\nof two lines", 0) for i in range(60, 75)]
    assert got == sorted(want)
    assert clean(spark, rows).filter(F.lit(False)).count() == 0
    assert clean(spark, []).count() == 0


def test_short_pages_lose_their_menu(spark):
    menu = "Home and news\nContact and imprint\nAll rights reserved by the owners"
    rows = [(i, f"{menu}\n" + f"a long report of page {i} " * 9, f"s{i}", None, "") for i in range(12)]
    rows += [(i, f"{menu}\nshort {i}", f"s{i % 12}", None, "") for i in range(20, 40)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in clean(spark, rows).collect()}
    assert got == {i: (text.removeprefix(f"{menu}\n"), 3) for i, text, *_ in rows}


def test_changed_copies_leave_one_whole(spark):
    article = "\n".join(f"sentence {i} of an article that many sites took over" for i in range(9))
    rows = [(i, f"{article}\nseen on site {i}", f"s{i}", None, "") for i in range(15)]
    got = {r.doc_id: r.text for r in clean(spark, rows).collect()}
    assert got == {i: text if i == 0 else f"seen on site {i}" for i, text, *_ in rows}
