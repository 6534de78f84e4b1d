"""Physical-plan properties the jobs rely on at scale."""

import os

from litcrawl.operators import keywords as K
from litcrawl.operators import text as T
from litcrawl.operators.pages import latest_fetch
from litcrawl.sources.tables import read_table, read_where


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_read_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(read_where(spark, os.path.join(data_dir, "sf0.01"), "article_queue", "ranyn", False))
    pushed = plan[plan.index("PushedFilters"):]
    assert "IsNotNull(ranyn)" in pushed and "EqualTo(ranyn," in pushed


def test_latest_fetch_combines_before_the_shuffle(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.01"), "article_pages")
    plan = _plan(latest_fetch(pages.select("url", "fetch_id", "fetched_at", "status")))
    assert "partial_max" in plan
    assert plan.index("Exchange") < plan.index("partial_max")  # the partial step sits below the exchange
    assert "Window" not in plan


def test_keyword_scoring_adds_no_shuffle_after_the_documents(spark, data_dir):
    docs = T.documents(read_table(spark, os.path.join(data_dir, "sf0.01"), "stored_articles"))
    plan = _plan(K.keyword_occurrences(T.tokenize(T.split_sentences(docs)), K.default_stopwords(spark)))
    # one exchange to combine copies per pmid, one to spread documents over tasks
    assert plan.count("Exchange hashpartitioning(pmid") == 2
    assert plan.count("Exchange") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
