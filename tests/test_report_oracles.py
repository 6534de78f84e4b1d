"""Report jobs against the same reports written as DuckDB statements over the same tables."""

import os

import pytest

from litcrawl.plans import extraction as X
from litcrawl.plans import reports as R
from tests.helpers import assert_same, duck

CASES = [
    (R.queue_status_counts, R.QUEUE_STATE_COUNTS_SQL),
    (R.duplicate_stored_articles, R.REPEATED_STORED_ARTICLES_SQL),
    (R.author_publication_counts, R.AUTHOR_ARTICLE_COUNTS_SQL),
    (R.coauthor_pairs, R.COAUTHOR_SHARED_ARTICLES_SQL),
    (R.term_article_coverage, R.TERM_QUEUE_COVERAGE_SQL),
    (R.orphan_links, R.ORPHAN_LINKS_SQL),
    (R.flag_mismatches, R.FLAG_MISMATCHES_SQL),
    (R.pending_articles, R.PENDING_ARTICLES_SQL),
    (R.next_batch, R.NEXT_PENDING_ARTICLE_SQL),
    (R.read_store_table, R.STORED_ARTICLES_SQL),
    (R.read_where_flag, R.QUEUE_NOT_DOWNLOADED_SQL),
    (R.fetch_outcome_summary, R.DAILY_FETCH_OUTCOMES_SQL),
    (R.refetch_hotspots, R.MOST_FETCHED_URLS_SQL),
    (R.latest_page_per_url, R.LATEST_FETCH_PER_URL_SQL),
    (R.first_fetch_per_article, R.FIRST_SUCCESSFUL_FETCH_SQL),
    (R.successful_pages, R.SUCCESSFUL_FETCHES_SQL),
    (R.revised_articles, R.REVISED_PAGES_SQL),
    (R.stuck_queue_items, R.REPEATEDLY_FETCHED_QUEUE_ITEMS_SQL),
    (R.quarantine_bad_fetches, R.BAD_FETCH_REASONS_SQL),
    (R.replay_fetch_lenient, R.QUEUE_URLS_REPLAYED_SQL),
    (R.replay_fetch_strict, R.GLOSSARY_PAGES_REPLAYED_SQL),
    (R.fetch_request_log, R.SEARCH_REQUEST_LOG_SQL),
    (X.build_search_urls, X.TERM_SEARCH_URLS_SQL),
    (X.encoded_search_urls, X.ENCODED_SEARCH_URLS_SQL),
    (R.pending_backlog, R.PENDING_BACKLOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir), folder)
    assert_same(job(spark, root), duck(root), sql)
