"""Incremental loads: landed pages into the store's catalog and article tables.

Each load reads landed pages and the store, computes the rows that are new,
appends them and returns them.  Inserts skip keys already stored, so running a
load again appends nothing.  Failure rules are checked with one small
aggregate before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.operators import articles as A
from litcrawl.operators.crawl import code_hierarchy, deep_crawl
from litcrawl.operators.extract import extract_glossary, search_hits
from litcrawl.operators.pages import latest_fetch, ok
from litcrawl.operators.relational import first_per_key
from litcrawl.plans.extraction import search_url
from litcrawl.session import materialize, run_dir
from litcrawl.sources.store import Store
from litcrawl.sources.tables import read_table


HIT_ORDER = ["page_pos", "glossary_url", "term_pos", "pos"]  # the first hit of an article id queues it


class LoadFailed(RuntimeError):
    """A page the load depends on is missing or did not return status 200."""


def check_glossary(glossary_pages: DataFrame) -> None:
    """Fail if any glossary URL's latest fetch has a status other than 200."""
    latest = latest_fetch(glossary_pages.select("url", "fetch_id", "fetched_at", "status"))
    if latest.where(F.col("status").isNull() | (F.col("status") != 200)).limit(1).count():
        raise LoadFailed("a glossary page's latest fetch is not status 200")


def health_terms(glossary_pages: DataFrame, check: bool = True) -> DataFrame:
    """Glossary rows in load order (``page_pos, url, pos``), before de-duplication."""
    if check:
        check_glossary(glossary_pages)
    return extract_glossary(glossary_pages)


def load_health_terms(glossary_pages: DataFrame, store: Store, terms: DataFrame | None = None) -> DataFrame:
    """Glossary pages into ``stored_terms``: per exact term the first row wins;
    stored terms are skipped.  Returns ``term, definition`` appended."""
    rows = health_terms(glossary_pages) if terms is None else terms
    return store.insert_if_absent(rows.select("term", "definition", "page_pos", "url", "pos"), "stored_terms",
                                  ["term"], ["page_pos", "url", "pos"])


def load_medical_conditions(code_pages: DataFrame, store: Store) -> DataFrame:
    """The two-level code crawl into ``stored_codes``: a parent, then its children,
    then the next parent; per exact code the first row wins."""
    rows = code_hierarchy(code_pages)
    return store.insert_if_absent(rows, "stored_codes", ["code"], ["parent_pos", "child_pos"])


def search_results(glossary_pages: DataFrame, search_pages: DataFrame, n: int | None = None,
                   page: int = 1, terms: DataFrame | None = None, hits: DataFrame | None = None) -> DataFrame:
    """Hits for the first ``n`` glossary terms: ``pmid, url, term`` plus ordering columns.

    Each term's search URL resolves to its latest landed fetch; a missing,
    failed or empty page yields no hits.  ``terms`` may pass glossary rows
    already extracted (and checked) from ``glossary_pages``, and ``hits`` those of
    every search page ever landed, with its ``fetch_id``.
    """
    terms = health_terms(glossary_pages) if terms is None else terms
    if n is not None:
        terms = terms.orderBy("page_pos", "url", "pos").limit(n)
    wanted = terms.select("page_pos", F.col("url").alias("glossary_url"), F.col("pos").alias("term_pos"),
                          search_url(F.col("term"), page).alias("search_url"))
    # A term that several glossary pages define is searched once, for its first row.
    wanted = first_per_key(wanted, ["search_url"], ["page_pos", "glossary_url", "term_pos"])
    latest = latest_fetch(search_pages.select("url", "fetched_at", "fetch_id", ok().alias("usable"))).where("usable")
    asked = latest.join(wanted.select(F.col("search_url").alias("url")), "url", "left_semi")
    if hits is None:
        hits = search_hits(search_pages, chosen=asked.select("fetch_id"))
    else:
        hits = hits.join(asked.select("fetch_id"), "fetch_id", "left_semi").distinct()
    return hits.join(wanted, "search_url").select("pmid", "url", "term", "search_url", *HIT_ORDER)


def load_article_ids(glossary_pages: DataFrame, search_pages: DataFrame, store: Store, n: int | None = None,
                     page: int = 1, terms: DataFrame | None = None) -> DataFrame:
    """Search hits into ``article_queue``: per exact pmid the first hit (term
    order, then hit order); queued ids are skipped; new rows have ``ranyn``
    false.  Returns the rows appended."""
    hits = search_results(glossary_pages, search_pages, n, page, terms).withColumn("ranyn", F.lit(False))
    return store.insert_if_absent(hits, "article_queue", ["pmid"], HIT_ORDER)


def load_articles(article_pages: DataFrame, store: Store, n: int | None = None, keep_failed: bool = False,
                  queue: DataFrame | None = None) -> DataFrame:
    """Pending articles into ``stored_authors``, ``stored_links`` and ``stored_articles``.

    Pending rows (or the given ``queue`` rows that are still pending) are parsed
    once from their latest landed page and materialized.  Then new author
    names get checked ids, each article links once to each distinct name, and
    the article rows are appended last: an article row marks its id done, so a
    run that stops half-way is completed by running again.  Failed downloads
    stay pending unless ``keep_failed``, which stores them as rows of NULLs.
    ``article_pages`` may also be pages parsed before, as
    :func:`~litcrawl.operators.articles.parse_fetches` gives them.  Returns the article rows appended.
    """
    stored_articles = store.read("stored_articles")
    pending = A.pending_articles(store.read("article_queue") if queue is None else queue, stored_articles)
    if n is not None:
        pending = pending.orderBy("pmid").limit(n)
    with store.staging() as stage:
        parsed = stage(A.extract_articles(pending.select("pmid", "url"), article_pages), "parsed_articles")
        good = A.fetched(parsed)
        names = A.distinct_authors(good)
        ids = A.assign_author_ids(names, store.read("stored_authors"))
        ids = stage(ids.join(names, "authorname", "left_semi"), "author_ids")
        store.append(ids.where(F.col("is_new")), "stored_authors")
        links = A.link_publications(A.article_authors(good), ids)
        store.insert_if_absent(links, "stored_links", ["pmid", "authorid"])
        records = A.article_records(good)
        if keep_failed:
            failed = parsed.where(F.col("title").isNull()).select(
                F.lit(None).cast("string").alias("title"), "website_url", F.lit(None).cast("string").alias("abstract"),
                "pmid", F.lit(None).cast("string").alias("joi"))
            records = records.unionByName(failed)
        return store.append(records, "stored_articles")


# --- jobs over a folder of landed tables ------------------------------------------------

def _store(spark: SparkSession, root: str, name: str) -> Store:
    """A fresh store in the shared work folder, layered over the tables in ``root``."""
    return Store(spark, run_dir(spark, name), base=root)


def load_health_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed glossary pages into the terms table; returns the terms appended."""
    return load_health_terms(read_table(spark, root, "glossary_pages"), _store(spark, root, "health-terms"))


def load_medical_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed code pages into a new codes table; returns the codes written."""
    return load_medical_conditions(read_table(spark, root, "code_pages"), Store(spark, run_dir(spark, "conditions")))


def load_article_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Glossary terms searched on landed result pages; returns the ids queued."""
    return load_article_ids(read_table(spark, root, "glossary_pages"), read_table(spark, root, "search_pages"),
                            _store(spark, root, "article-ids"))


def load_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Pending articles from landed pages into the article, author and link tables."""
    return load_articles(read_table(spark, root, "article_pages"), _store(spark, root, "articles"))


def load_articles_keep_failed_job(spark: SparkSession, root: str) -> DataFrame:
    """As ``load_articles_job``, storing failed downloads as rows of NULLs."""
    return load_articles(read_table(spark, root, "article_pages"), _store(spark, root, "articles"),
                         keep_failed=True)


def crawl_code_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    """The two-level code crawl with parents and positions, repeats kept."""
    return code_hierarchy(read_table(spark, root, "code_pages"))


def crawl_code_hierarchy_deep_job(spark: SparkSession, root: str) -> DataFrame:
    """The code index crawled from its root to any depth."""
    return deep_crawl(read_table(spark, root, "code_pages"), materialize)


def merge_search_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Every id seen on a successful search fetch merged into the queue, written out."""
    from litcrawl.plans.extraction import all_search_hits, merged_queue

    merged = merged_queue(read_table(spark, root, "article_queue"), all_search_hits(spark, root))
    store = Store(spark, run_dir(spark, "merged-queue"))
    return store.append(merged, "article_queue")
