"""The corpus jobs run over stored tables and return one row per record."""

from __future__ import annotations

import pytest

from basketry.llm import queries

JOBS = {
    queries.tokenized_documents: "documents",
    queries.document_languages: "documents",
    queries.simhash_groups: "documents",
    queries.documents_without_boilerplate: "documents",
    queries.page_verdicts: "pages",
    queries.sharded_documents: "documents",
    queries.benchmark_overlap: "documents",
}


def test_reports_on_some_records(spark, odd):
    assert queries.leaked_credentials(spark, odd).count() > 0
    best = queries.related_documents(spark, odd).filter("rank = 1")
    assert best.filter("query = doc_id").count() > 0.8 * best.count() > 0


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_record(spark, odd, job):
    table = spark.read.parquet(f"{odd}/{JOBS[job]}.parquet")
    key = table.columns[0]
    got = sorted((r[0] for r in job(spark, odd).select(key).collect()), key=str)
    assert got == sorted((r[0] for r in table.select(key).collect()), key=str)
