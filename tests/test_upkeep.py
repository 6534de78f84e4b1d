"""Repairs of the store and the published data set, against plain Python."""

import os

import pytest

from litcrawl.plans import upkeep
from litcrawl.sources.tables import read_table


@pytest.fixture()
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return root, {n: [r.asDict() for r in read_table(spark, root, n).collect()]
                  for n in ("stored_articles", "stored_links", "stored_authors", "article_queue")}


def test_published_records(spark, tables):
    root, old = tables
    found = {r.pmid: r for r in upkeep.publish_article_dataset(spark, root).collect()}
    last = lambda v: (v is None, v or "")
    names = {r["authorid"]: r["authorname"] for r in old["stored_authors"]}
    terms = {r["pmid"]: r["term"] for r in old["article_queue"]}
    assert set(found) == {r["pmid"] for r in old["stored_articles"] if r["title"] is not None or r["abstract"] is not None}
    for pmid, record in found.items():
        own = [r for r in old["stored_articles"] if r["pmid"] == pmid and (r["title"] is not None or r["abstract"] is not None)]
        first = min(own, key=lambda r: [last(r[c]) for c in ("abstract", "title", "joi", "website_url")])
        assert all(record[c] == first[c] for c in first) and record.term == terms.get(pmid)
        ids = sorted({r["authorid"] for r in old["stored_links"] if r["pmid"] == pmid and r["authorid"] in names})
        assert [tuple(a) for a in record.authors] == [(i, names[i]) for i in ids]
