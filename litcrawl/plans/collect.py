"""One run of the whole collection: request pages, land the responses, load what they say.

Pages are requested by a fetcher, ``fetch(kind, urls) -> pages``.  ``kind`` is
``glossary``, ``code``, ``search`` or ``article``; ``urls`` has distinct ``url`` values
and maybe further columns, which come back with ``status, html, error, fetched_at``.
:func:`live_fetcher` requests them over HTTP and :func:`replay_fetcher` answers from
pages landed before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.operators.articles import pending_articles
from litcrawl.operators.crawl import CODE_INDEX_ROOT, code_hierarchy
from litcrawl.operators.extract import extract_code_entries, extract_glossary
from litcrawl.operators.relational import first_per_key
from litcrawl.plans import loads
from litcrawl.plans.extraction import search_url
from litcrawl.session import materialize, run_dir
from litcrawl.sources.fetch import check_outcomes, fetch_live, replay_fetch
from litcrawl.sources.store import Store
from litcrawl.sources.tables import read_table

Fetcher = Callable[[str, DataFrame], DataFrame]


def live_fetcher(**options) -> Fetcher:
    """Requests over HTTP; ``options`` are those of :func:`litcrawl.sources.fetch.fetch_live`."""
    return lambda kind, urls: fetch_live(urls, **options)


def replay_fetcher(spark: SparkSession, root: str) -> Fetcher:
    """Answers as the latest fetch landed in the page tables of ``root`` did, with 404 for other URLs."""
    def fetch(kind: str, urls: DataFrame) -> DataFrame:
        found = replay_fetch(urls, read_table(spark, root, f"{kind}_pages")).withColumn("fetched_at", F.current_timestamp())
        return urls.join(found, "url")

    return fetch


def land(kind: str, urls: DataFrame, fetch: Fetcher, landing: Store, policy: str = "lenient") -> DataFrame:
    """Request each URL once and append the responses to the landed pages; returns the new ones.

    The responses are stored whatever they are; then ``policy`` decides whether a
    failed request ends the run (see :mod:`litcrawl.sources.fetch`).
    """
    pages = fetch(kind, urls)
    if "fetch_id" not in pages.columns:
        pages = pages.withColumn("fetch_id", F.xxhash64("url", "fetched_at"))
    landed = landing.append(pages, f"{kind}_pages")
    check_outcomes(landed, policy)
    return landed


def collect(store: Store, landing: Store, glossary_urls: DataFrame, fetch: Fetcher, root_url: str = CODE_INDEX_ROOT) -> DataFrame:
    """Collect terms, codes, article ids and articles, in this order; returns ``kind, url, status, added``.

    ``glossary_urls`` has ``url`` and ``page_pos``.  Glossary and code pages must all
    return status 200; a failure ends the run before its stage writes to ``store``, and
    what earlier stages wrote stays.  Searches and articles may fail; such articles stay
    pending.  ``added`` counts the rows that came from a page.  A second run adds none.
    """
    def report(kind: str, pages: DataFrame, sources: DataFrame) -> DataFrame:
        added = sources.groupBy("url").agg(F.count(F.lit(1)).alias("added"))
        return materialize(pages.select("url", "status").join(added, "url", "left").select(
            F.lit(kind).alias("kind"), "url", "status", F.coalesce("added", F.lit(0)).alias("added")))

    glossary = land("glossary", glossary_urls, fetch, landing, "strict")
    terms = materialize(extract_glossary(glossary))
    new_terms = loads.load_health_terms(glossary, store, terms=terms)
    first_rows = first_per_key(terms, ["term"], ["page_pos", "url", "pos"])
    done = report("glossary", glossary, first_rows.join(new_terms.select("term"), "term"))

    index = land("code", store.spark.createDataFrame([(root_url,)], "url string"), fetch, landing, "strict")
    linked = extract_code_entries(index).select("url").where(F.col("url").isNotNull() & (F.col("url") != root_url)).distinct()
    codes = index.unionByName(land("code", linked, fetch, landing, "strict"))
    entries = materialize(code_hierarchy(codes, root_url))
    new_codes = store.insert_if_absent(entries, "stored_codes", ["code"], ["parent_pos", "child_pos"])
    # A chapter's entries stand on the page that its own entry links to.
    chapters = entries.where("level = 1").select("parent_pos", F.col("url").alias("page"))
    first_codes = first_per_key(entries, ["code"], ["parent_pos", "child_pos"]).join(new_codes.select("code"), "code").drop("url")
    done = done.unionByName(report("code", codes, first_codes.join(chapters, "parent_pos").select(
        F.when(F.col("level") == 1, F.lit(root_url)).otherwise(F.col("page")).alias("url"))))

    searches = land("search", terms.select(search_url(F.col("term")).alias("url")).distinct(), fetch, landing)
    hits = materialize(loads.search_results(glossary, searches, terms=terms))
    new_ids = store.insert_if_absent(hits.withColumn("ranyn", F.lit(False)), "article_queue", ["pmid"], loads.HIT_ORDER)
    first_hits = first_per_key(hits, ["pmid"], loads.HIT_ORDER).join(new_ids.select("pmid"), "pmid")
    done = done.unionByName(report("search", searches, first_hits.select(F.col("search_url").alias("url"))))

    pending = pending_articles(store.read("article_queue"), store.read("stored_articles"))
    articles = land("article", first_per_key(pending.select("url", "pmid"), ["url"], ["pmid"]), fetch, landing)
    new_articles = loads.load_articles(articles, store)
    return done.unionByName(report("article", articles, new_articles.select(F.col("website_url").alias("url"))))


def live_collection(spark: SparkSession, root: str, fetch: Fetcher | None = None, out: str | None = None) -> DataFrame:
    """Collect everything into a store layered over the tables in ``root``, from its glossary's URLs on.

    Without a fetcher, the pages landed in ``root`` answer.  Pass the folder ``out`` of an
    earlier run to go on with its store.
    """
    out = out or run_dir(spark, "collection")
    urls = first_per_key(read_table(spark, root, "glossary_pages").select("url", "page_pos"), ["url"], ["page_pos"])
    return collect(Store(spark, f"{out}/store", base=root), Store(spark, f"{out}/landed"), urls,
                   fetch or replay_fetcher(spark, root))
