"""Fetching with an injected transport (no network), replay policies and the request log."""

import pytest

from litcrawl.operators.extract import abstract_paragraphs, join_paragraphs
from litcrawl.plans import reports
from litcrawl.sources.tables import SchemaMismatch, read_table
from tests import fixtures


def test_joined_paragraphs_equal_article_text(spark, scratch):
    import os

    from litcrawl.plans.extraction import extract_articles

    root = os.path.join(scratch, "landed")
    fixtures.build(spark, root, queue=[
        {"pmid": p, "url": f"https://lit.example/{p}/", "term": "t", "ranyn": False} for p in fixtures.ARTICLES])
    paragraphs = abstract_paragraphs(read_table(spark, root, "article_pages"))
    joined = {r.url: r.text for r in join_paragraphs(paragraphs).collect()}
    texts = {r.website_url: r.text for r in extract_articles(spark, root).collect()}
    assert joined == {u: t for u, t in texts.items() if u in joined}
    assert joined["https://lit.example/101/"] == "One.  Two: three."


def test_tables_of_another_schema_are_refused(spark, scratch):
    spark.sql("SELECT 't' AS term").write.parquet(f"{scratch}/stored_terms.parquet")
    spark.sql("SELECT 'c' AS code, 1 AS url, 'd' AS description").write.parquet(f"{scratch}/stored_codes.parquet")
    for name in ("stored_terms", "stored_codes"):
        with pytest.raises(SchemaMismatch):
            read_table(spark, scratch, name)


def test_good_fetches_pass_the_quarantine_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    bad = {r.fetch_id for r in reports.quarantine_bad_fetches(spark, root, f"{scratch}/out").collect()}
    every = read_table(spark, root, "article_pages").distinct()
    good = read_table(spark, f"{scratch}/out", "article_pages")
    assert sorted(map(repr, good.collect())) == sorted(repr(r) for r in every.collect() if r.fetch_id not in bad)
    assert bad and good.count() == good.select("fetch_id").distinct().count()
