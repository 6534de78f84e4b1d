"""HTML stays where it is read: no shuffle, sort or aggregate carries it."""

import os
import re

import pytest

from litcrawl.operators import pages as P
from litcrawl.plans import extraction
from litcrawl.sources.tables import read_table


@pytest.fixture()
def many_splits(spark):
    """Splits so small that the test's files count as large ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("job", [extraction.extract_articles, extraction.extract_search_hits, extraction.select_elements,
                                 extraction.all_search_hits])
def test_no_exchange_or_sort_with_html(spark, data_dir, many_splits, job):
    plan = job(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    moved = [line for line in plan.splitlines() if re.search(r"Exchange|Sort|Aggregate", line)]
    assert plan.count("MapInArrow") <= 1
    assert not [line for line in moved if "html#" in line]


def test_too_many_ids_to_tell_give_the_same_rows(spark, data_dir, monkeypatch):
    from litcrawl.operators import extract

    root = os.path.join(data_dir, "sf0.001")
    few = sorted(map(repr, extraction.extract_articles(spark, root).collect()))
    good = sorted(map(repr, P.successful_pages(read_table(spark, root, "article_pages")).collect()))
    monkeypatch.setattr(extract, "MOST_TOLD", 0)
    monkeypatch.setattr(P, "MOST_TOLD", 0)
    assert sorted(map(repr, extraction.extract_articles(spark, root).collect())) == few
    assert sorted(map(repr, P.successful_pages(read_table(spark, root, "article_pages")).collect())) == good
    want = read_table(spark, root, "article_pages").where(P.ok()).select("fetch_id", "pmid", "url", "fetched_at", "html").distinct()
    assert good == sorted(map(repr, want.collect()))
