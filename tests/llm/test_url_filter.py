"""Rules, templates and verdicts on small hosts with known labels."""

from __future__ import annotations

from urllib.parse import urlsplit

from basketry.llm import url_filter

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def judge(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean, shape string")
    return url_filter.judge_urls(pages.repartition(3), BLOCK, ALLOW, **options)


def test_rules_and_parts(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/y#z": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/enx": ("example.net", "/enx", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://www.example.com/de/a://b": ("www.example.com", "/de/a://b", "example.com/de/", "block"),
        "http://wiki.org/fr/É?q": ("wiki.org", "/fr/É", "org/fr/", "allow"),
        "//no.scheme/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://É.com#a://b/c": ("É.com", "", None, "allow"),
        "http://x.com/a\nb/c/d/e/f": ("x.com", "/a\nb/c/d/e/f", None, "allow"),
    }
    rows = [(i, url, None, "s") for i, url in enumerate(cases)] * 2
    got = judge(spark, rows).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r
        if r.url and r.url.isascii() and "\n" not in r.url and r.url.startswith("http"):
            assert r.path == urlsplit(r.url).path


def test_templates_learn_from_labels(spark):
    rows = []
    for i in range(400):  # a clean section, a bad one, and two alike languages
        rows.append((i, f"http://a.com/news/title{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 40]}/{i}", i % 20 > 0, None))
        rows.append((i, f"http://a.com/win/{i}.html", i % 20 == 0 if i % 2 else None, None))
        rows.append((i, f"http://b.com/{'en' if i % 2 else 'fr'}/{i}", i % 10 > 3, None))
    got = {}
    for r in judge(spark, rows).collect():
        got.setdefault(r.template, [set(), 0])
        got[r.template][0].add(r.verdict)
        got[r.template][1] += 1
    assert got == {"a.com/news/*/#": [{"allow"}, 400], "a.com/win/#.html": [{"block"}, 400], "b.com/*/#": [{"allow"}, 400]}


def test_empty_table(spark):
    assert judge(spark, []).count() == 0


def test_deep_branches_are_told_apart(spark):
    rows = [(i, f"http://a.com/a/b/c/d/{'news' if i % 2 else 'spam'}/{i}", i % 2 == 1, None) for i in range(200)]
    rows += [(i, f"http://a.com/a/{i}", True, None) for i in range(200, 300)]
    got = {(r.template, r.verdict) for r in judge(spark, rows).collect()}
    assert got == {("a.com/a/b/c/d/news/#", "allow"), ("a.com/a/b/c/d/spam/#", "block"), ("a.com/a/#", "allow")}
