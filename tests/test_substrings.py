"""Searches with the index of three-letter sequences find what a scan finds, and read little."""

from __future__ import annotations

import random

from basketry.operators import catalog, substrings
from basketry.plans import derived as derived_jobs
from basketry.sources.tables import SHOP_PRODUCTS, read_table


def ids(df):
    return sorted(r.product_id for r in df.select("product_id").collect())


def test_equals_scan_for_any_term(spark, odd):
    products = read_table(spark, odd, "shop_products")
    texts = ["Caméra", "CAMÉRA", "straße", "STRASSE", "Æther", "aether", "50% off_", "ŁÓDŹ", "a b", "ab", "", None, "İzmir", "日本語テスト", "ca­mera"]
    made_up = spark.createDataFrame([(-i, None, t, texts[i - 3], None, None) for i, t in enumerate(texts)], SHOP_PRODUCTS)
    products = products.unionByName(made_up).persist()
    index = substrings.build_substring_index(products).persist()
    draw = random.Random(6)
    stored = [t for r in products.collect() for t in (r.name, r.description) if t]
    terms = ["camera", "strasse", "ß", "aether", "% o", "f_", "a", "", "lodz", "izmir", "本語テ", "zzzz", "a b"]
    for _ in range(20):
        text = draw.choice(stored)
        begin = draw.randrange(len(text))
        terms.append(draw.choice([str.lower, str.upper, str])(text[begin : begin + draw.randint(2, 9)]))
    for term in terms:
        assert ids(substrings.search_contains_indexed(products, index, term)) == ids(catalog.search_contains(products, term)), term


def test_rare_term_reads_few_postings(spark, sf001, scratch_dir):
    derived_jobs.run_search_contains_from_index(spark, sf001, output_dir=scratch_dir).count()
    postings = spark.read.parquet(scratch_dir)
    rare = postings.groupBy("sequence").count().orderBy("count", "sequence").first()
    plan = postings.filter(postings.sequence == rare.sequence)
    assert "PushedFilters: [IsNotNull(sequence), EqualTo(sequence" in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.count() * 100 < postings.count()
