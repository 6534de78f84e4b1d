"""Reports over the store tables and the landed fetch logs.

All of them are declarative: filters and projections reach the Parquet scan,
fetch copies are dropped on narrow projections (never on the HTML), and every
grouping combines map-side before it shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.functions.text import utc_day
from litcrawl.operators.extract import article_url
from litcrawl.operators.pages import keep_fetches, ok
from litcrawl.session import run_dir
from litcrawl.sources import fetch as S
from litcrawl.sources.store import Store
from litcrawl.sources.tables import read_table, read_where


def _t(spark, root, name):
    return read_table(spark, root, name)


def _stored_pmids(spark, root) -> DataFrame:
    return _t(spark, root, "stored_articles").select("pmid").where(F.col("pmid").isNotNull()).distinct()


# --- store tables -----------------------------------------------------------------

def read_store_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored articles with their declared schema, every row as stored."""
    return _t(spark, root, "stored_articles")


def read_where_flag(spark: SparkSession, root: str, value: bool = False) -> DataFrame:
    """Queue rows whose download flag equals ``value`` (NULL matches nothing)."""
    return read_where(spark, root, "article_queue", "ranyn", value)


def pending_articles(spark: SparkSession, root: str) -> DataFrame:
    """Queued articles that still need downloading."""
    from litcrawl.operators.articles import pending_articles as pending

    return pending(_t(spark, root, "article_queue"), _t(spark, root, "stored_articles")).select("pmid", "url", "term")


def next_batch(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The next ``n`` pending articles by smallest pmid."""
    from litcrawl.operators.articles import next_batch as nxt

    return nxt(pending_articles(spark, root), n)


def _queue_with_stored(spark, root) -> DataFrame:
    stored = _stored_pmids(spark, root).withColumn("is_stored", F.lit(True))
    return (_t(spark, root, "article_queue").join(stored, "pmid", "left")
            .withColumn("is_stored", F.coalesce(F.col("is_stored"), F.lit(False))))


def queue_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Queued articles counted by state: unknown, done, pending, stored_unflagged."""
    q = _queue_with_stored(spark, root)
    state = (F.when(F.col("ranyn").isNull(), F.lit("unknown"))
             .when(F.col("ranyn"), F.lit("done"))
             .when(~F.col("is_stored"), F.lit("pending"))
             .otherwise(F.lit("stored_unflagged")))
    return q.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("articles"))


def flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Queue rows whose done flag disagrees with the stored articles."""
    q = _queue_with_stored(spark, root)
    issue = (F.when(F.col("ranyn") & ~F.col("is_stored"), F.lit("flagged_not_stored"))
             .when(F.coalesce(~F.col("ranyn"), F.lit(True)) & F.col("is_stored"), F.lit("stored_not_flagged")))
    return q.select("pmid", "ranyn", issue.alias("issue")).where(F.col("issue").isNotNull())


def term_article_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per search term: queued articles, and how many are done, unknown and stored."""
    q = _queue_with_stored(spark, root)
    return q.groupBy("term").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count(F.when(F.col("ranyn"), 1)).alias("done"),
        F.count(F.when(F.col("ranyn").isNull(), 1)).alias("unknown"),
        F.count(F.when(F.col("is_stored"), 1)).alias("stored"))


def duplicate_stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles stored more than once: row count, distinct rows, failed-download rows."""
    sa = _t(spark, root, "stored_articles")
    counts = sa.groupBy("pmid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("title").isNull() & F.col("abstract").isNull(), 1)).alias("null_rows"))
    distinct = sa.distinct().groupBy("pmid").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (counts.where(F.col("rows") > 1).join(distinct, "pmid")
            .select("pmid", "rows", "distinct_rows", "null_rows"))


def author_publication_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored author: distinct linked articles and link rows (copies counted)."""
    links = _t(spark, root, "stored_links")
    per = links.groupBy("authorid").agg(F.countDistinct("pmid").alias("articles"),
                                        F.count(F.lit(1)).alias("links"))
    return (_t(spark, root, "stored_authors").join(per, "authorid", "left")
            .select("authorid", "authorname", F.coalesce("articles", F.lit(0)).alias("articles"),
                    F.coalesce("links", F.lit(0)).alias("links")))


def orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Links pointing at no stored article, no stored author, or both."""
    links = _t(spark, root, "stored_links").groupBy("pmid", "authorid").agg(F.count(F.lit(1)).alias("copies"))
    arts = _stored_pmids(spark, root).withColumn("has_article", F.lit(True))
    auths = _t(spark, root, "stored_authors").select("authorid").distinct().withColumn("has_author", F.lit(True))
    j = links.join(arts, "pmid", "left").join(auths, "authorid", "left")
    missing = (F.when(F.col("has_article").isNull() & F.col("has_author").isNull(), F.lit("both"))
               .when(F.col("has_article").isNull(), F.lit("article"))
               .when(F.col("has_author").isNull(), F.lit("author")))
    return j.select("pmid", "authorid", "copies", missing.alias("missing")).where(F.col("missing").isNotNull())


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of authors with the number of stored articles they share.

    The result is the co-occurrence set itself, so the pairs of each article are
    enumerated by an equi-join on ``pmid``; AQE splits an article with very many
    authors across tasks (skew join) and the pair counts combine map-side.
    """
    links = _t(spark, root, "stored_links").select("pmid", "authorid").distinct()
    a = links.select("pmid", F.col("authorid").alias("author_a"))
    b = links.select("pmid", F.col("authorid").alias("author_b"))
    return (a.join(b, "pmid").where(F.col("author_a") < F.col("author_b"))
            .groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared")))


# --- fetch logs -------------------------------------------------------------------

def _fetch_facts(pages: DataFrame, *extra) -> DataFrame:
    """One narrow row per fetch (copies dropped without touching the HTML)."""
    return pages.select("fetch_id", *extra, "status", "fetched_at",
                        F.col("html").isNotNull().alias("has_html")).distinct()


def _ok_fact():
    return (F.col("status") == 200) & F.col("has_html")


def fetch_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily (UTC) counts of fetch outcomes for search and article pages."""
    facts = (_fetch_facts(_t(spark, root, "search_pages")).withColumn("kind", F.lit("search"))
             .unionByName(_fetch_facts(_t(spark, root, "article_pages")).withColumn("kind", F.lit("article"))))
    return facts.groupBy("kind", utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(_ok_fact(), 1)).alias("ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("http_error"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("request_error"))


def _per_url(spark, root) -> DataFrame:
    facts = _fetch_facts(_t(spark, root, "article_pages"), "url")
    return facts.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(_ok_fact(), 1)).alias("ok_fetches"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("latest"))


def refetch_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` article URLs fetched most often (ties: smaller URL)."""
    per = _per_url(spark, root)
    top = per.orderBy(F.col("fetches").desc(), F.col("url")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("fetches").desc(), F.col("url"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "fetches", "ok_fetches",
                      "first_fetched", "last_fetched")


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of article pages: the latest fetch of each URL with fetch counts."""
    per = _per_url(spark, root)
    return per.select("url", F.col("latest.fetch_id").alias("fetch_id"), F.col("latest.status").alias("status"),
                      F.col("latest.fetched_at").alias("fetched_at"), "fetches", "ok_fetches")


def first_fetch_per_article(spark: SparkSession, root: str) -> DataFrame:
    """Each article's earliest successful fetch (ties: smaller fetch_id)."""
    pages = _t(spark, root, "article_pages").where(ok())
    return (pages.groupBy("pmid").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("f"))
            .select("pmid", F.col("f.fetch_id").alias("fetch_id"), F.col("f.fetched_at").alias("fetched_at")))


def successful_pages(spark: SparkSession, root: str) -> DataFrame:
    """Article fetches that returned a page, each fetch once."""
    from litcrawl.operators.pages import successful_pages as sp

    return sp(_t(spark, root, "article_pages"))


def revised_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose page content changed between successful fetches.

    Pages are compared by a 128-bit digest so no HTML is shuffled."""
    pages = (_t(spark, root, "article_pages").where(ok())
             .select("pmid", "fetch_id", "fetched_at", F.md5("html").alias("h")).distinct())
    per = pages.groupBy("pmid").agg(
        F.countDistinct("h").alias("versions"), F.count(F.lit(1)).alias("ok_fetches"),
        F.min(F.struct("fetched_at", "fetch_id", "h")).getField("h").alias("first_h"))
    changed = per.where(F.col("versions") >= 2)
    first_change = (pages.join(changed.select("pmid", "first_h"), "pmid")
                    .where(F.col("h") != F.col("first_h"))
                    .groupBy("pmid").agg(F.min("fetched_at").alias("first_change")))
    return changed.join(first_change, "pmid").select("pmid", "versions", "ok_fetches", "first_change")


def stuck_queue_items(spark: SparkSession, root: str) -> DataFrame:
    """Queued articles fetched successfully two or more times."""
    facts = _fetch_facts(_t(spark, root, "article_pages"), "url")
    okf = facts.where(_ok_fact()).groupBy("url").agg(F.count(F.lit(1)).alias("ok_fetches"))
    stored = _t(spark, root, "stored_articles").groupBy("pmid").agg(F.count(F.lit(1)).alias("stored_rows"))
    q = _t(spark, root, "article_queue")
    return (q.join(okf, "url").where(F.col("ok_fetches") >= 2).join(stored, "pmid", "left")
            .select("pmid", "ranyn", "ok_fetches", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows")))


def quarantine_split(pages: DataFrame, site: str = "https://lit.example/") -> tuple[DataFrame, DataFrame]:
    """Split article fetches into ``(good, bad)``; ``bad`` carries the first broken rule.

    Rules in order: ok_without_body, body_without_ok, error_without_text,
    bad_pmid (not only ASCII digits), url_mismatch.  Good fetches pass on
    unchanged; copies of a fetch count once.
    """
    reason = (F.when((F.col("status") == 200) & F.col("html").isNull(), F.lit("ok_without_body"))
              .when(F.coalesce(F.col("status") != 200, F.lit(True)) & F.col("html").isNotNull(),
                    F.lit("body_without_ok"))
              .when(F.col("status").isNull() & F.col("error").isNull(), F.lit("error_without_text"))
              .when(~F.coalesce(F.col("pmid").rlike(r"\A[0-9]+\z"), F.lit(False)), F.lit("bad_pmid"))
              .when(~F.coalesce(F.col("url") == article_url(F.col("pmid"), site), F.lit(False)),
                    F.lit("url_mismatch")))
    judged = pages.withColumn("reason", reason)
    good = judged.where(F.col("reason").isNull()).drop("reason")
    bad = judged.where(F.col("reason").isNotNull()).select("fetch_id", "pmid", "url", "reason").distinct()
    return good, bad


def quarantine_bad_fetches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Article fetches breaking the fetch-record rules, written to ``quarantine.parquet``.

    The good ones pass on to ``article_pages.parquet`` beside it, each fetch once.
    """
    good, bad = quarantine_split(_t(spark, root, "article_pages"))
    out = out or run_dir(spark, "quarantine")
    keep_fetches(good, good.select("fetch_id")).write.parquet(os.path.join(out, "article_pages.parquet"))
    bad.write.parquet(os.path.join(out, "quarantine.parquet"))
    return spark.read.parquet(os.path.join(out, "quarantine.parquet"))


def replay_fetch_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every queued URL resolved to its landed page; failures and misses give no body."""
    return S.replay_fetch(_t(spark, root, "article_queue"), _t(spark, root, "article_pages"), "lenient")


def replay_fetch_status_only(spark: SparkSession, root: str) -> DataFrame:
    """Queued URLs resolved to landed pages; a request error aborts the run."""
    return S.replay_fetch(_t(spark, root, "article_queue"), _t(spark, root, "article_pages"), "status_only")


def replay_fetch_strict(spark: SparkSession, root: str) -> DataFrame:
    """Glossary URLs resolved to landed pages; any latest fetch other than 200 aborts."""
    pages = _t(spark, root, "glossary_pages")
    got = S.replay_fetch(pages, pages, "strict", extra=("page_pos",))
    return got.select("url", "page_pos", "html", "fetched_at")


def fetch_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Request log records of the landed search fetches, appended to the log table."""
    facts = _t(spark, root, "search_pages").select("fetch_id", "url", "status", "error", "fetched_at").distinct()
    store = Store(spark, run_dir(spark, "request-log"))
    return store.append(S.request_log(facts), "request_log")


def approx_page_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of page sizes (code points) per page kind."""
    kinds = [("glossary", "glossary_pages"), ("code", "code_pages"), ("search", "search_pages"),
             ("article", "article_pages")]
    sizes = None
    for kind, table in kinds:
        s = (_t(spark, root, table).where(ok())
             .select("fetch_id", F.length("html").cast("long").alias("chars")).distinct()
             .withColumn("kind", F.lit(kind)))
        sizes = s if sizes is None else sizes.unionByName(s)
    qs = [0.5, 0.9, 0.99]
    agg = sizes.groupBy("kind").agg(F.percentile_approx("chars", qs, accuracy).alias("v"))
    return agg.select("kind", F.posexplode("v").alias("i", "chars")).select(
        "kind", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("chars").cast("long").alias("chars"))



def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Authors grouped into connected collaboration networks through shared stored articles."""
    from litcrawl.operators.graph import components
    from litcrawl.session import materialize

    links = _t(spark, root, "stored_links")
    nodes = _t(spark, root, "stored_authors").select("authorid").unionByName(links.select("authorid"))
    return components(nodes, links, materialize)


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Why each pending article is still pending, from its landed fetches.

    One row per pending article: ``pmid, url, term, fetches, ok_fetches,
    latest_status, latest_fetched_at, state`` where ``state`` is
    ``never_fetched`` (no fetch of its URL), ``request_error`` (latest fetch
    raised), ``http_error`` (latest status not 200) or ``ready`` (latest fetch
    returned a page: the next article load takes it).
    """
    pending = pending_articles(spark, root)
    per = _per_url(spark, root)
    j = pending.join(per, "url", "left")
    state = (F.when(F.col("fetches").isNull(), F.lit("never_fetched"))
             .when(F.col("latest.status").isNull(), F.lit("request_error"))
             .when(F.col("latest.status") != 200, F.lit("http_error"))
             .otherwise(F.lit("ready")))
    return j.select("pmid", "url", "term", F.coalesce("fetches", F.lit(0)).alias("fetches"),
                    F.coalesce("ok_fetches", F.lit(0)).alias("ok_fetches"),
                    F.col("latest.status").alias("latest_status"),
                    F.col("latest.fetched_at").alias("latest_fetched_at"), state.alias("state"))

# --- the reports above as DuckDB statements over the tables registered as views (used by the tests) --

QUEUE_STATE_COUNTS_SQL = """
SELECT CASE WHEN q.ranyn IS NULL THEN 'unknown' WHEN q.ranyn THEN 'done'
            WHEN s.pmid IS NULL THEN 'pending' ELSE 'stored_unflagged' END AS state,
       count(*) AS articles
FROM article_queue q LEFT JOIN (SELECT DISTINCT pmid FROM stored_articles) s ON s.pmid = q.pmid
GROUP BY 1
"""

REPEATED_STORED_ARTICLES_SQL = """
SELECT pmid, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT title, website_url, abstract, joi FROM stored_articles d
                              WHERE d.pmid = a.pmid)) AS distinct_rows,
       count(*) FILTER (WHERE title IS NULL AND abstract IS NULL) AS null_rows
FROM stored_articles a GROUP BY pmid HAVING count(*) > 1
"""

AUTHOR_ARTICLE_COUNTS_SQL = """
SELECT a.authorid, a.authorname, count(DISTINCT l.pmid) AS articles, count(l.pmid) AS links
FROM stored_authors a LEFT JOIN stored_links l ON l.authorid = a.authorid
GROUP BY a.authorid, a.authorname
"""

COAUTHOR_SHARED_ARTICLES_SQL = """
WITH l AS (SELECT DISTINCT pmid, authorid FROM stored_links)
SELECT a.authorid AS author_a, b.authorid AS author_b, count(*) AS shared
FROM l a JOIN l b ON a.pmid = b.pmid AND a.authorid < b.authorid
GROUP BY 1, 2
"""

TERM_QUEUE_COVERAGE_SQL = """
SELECT q.term, count(*) AS queued, count(*) FILTER (WHERE q.ranyn) AS done,
       count(*) FILTER (WHERE q.ranyn IS NULL) AS unknown, count(s.pmid) AS stored
FROM article_queue q LEFT JOIN (SELECT DISTINCT pmid FROM stored_articles) s ON s.pmid = q.pmid
GROUP BY q.term
"""

ORPHAN_LINKS_SQL = """
SELECT l.pmid, l.authorid, l.copies,
       CASE WHEN s.pmid IS NULL AND a.authorid IS NULL THEN 'both'
            WHEN s.pmid IS NULL THEN 'article' ELSE 'author' END AS missing
FROM (SELECT pmid, authorid, count(*) AS copies FROM stored_links GROUP BY 1, 2) l
LEFT JOIN (SELECT DISTINCT pmid FROM stored_articles) s ON s.pmid = l.pmid
LEFT JOIN (SELECT DISTINCT authorid FROM stored_authors) a ON a.authorid = l.authorid
WHERE s.pmid IS NULL OR a.authorid IS NULL
"""

FLAG_MISMATCHES_SQL = """
SELECT q.pmid, q.ranyn,
       CASE WHEN q.ranyn AND s.pmid IS NULL THEN 'flagged_not_stored' ELSE 'stored_not_flagged' END AS issue
FROM article_queue q LEFT JOIN (SELECT DISTINCT pmid FROM stored_articles) s ON s.pmid = q.pmid
WHERE (q.ranyn AND s.pmid IS NULL) OR (coalesce(NOT q.ranyn, true) AND s.pmid IS NOT NULL)
"""

PENDING_ARTICLES_SQL = """
SELECT pmid, url, term FROM article_queue
WHERE ranyn = false AND pmid NOT IN (SELECT pmid FROM stored_articles WHERE pmid IS NOT NULL)
"""

NEXT_PENDING_ARTICLE_SQL = """
SELECT pmid, url FROM article_queue
WHERE ranyn = false AND pmid NOT IN (SELECT pmid FROM stored_articles WHERE pmid IS NOT NULL)
ORDER BY pmid COLLATE "binary" LIMIT 1
"""

STORED_ARTICLES_SQL = "SELECT title, website_url, abstract, pmid, joi FROM stored_articles"

QUEUE_NOT_DOWNLOADED_SQL = "SELECT pmid, url, term, ranyn FROM article_queue WHERE ranyn = false"

DAILY_FETCH_OUTCOMES_SQL = """
WITH f AS (
  SELECT DISTINCT 'search' AS kind, fetch_id, status, html IS NOT NULL AS has_html, fetched_at FROM search_pages
  UNION ALL
  SELECT DISTINCT 'article', fetch_id, status, html IS NOT NULL, fetched_at FROM article_pages)
SELECT kind, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE status = 200 AND has_html) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS request_error
FROM f GROUP BY 1, 2
"""

MOST_FETCHED_URLS_SQL = """
WITH f AS (SELECT DISTINCT url, fetch_id, status, html IS NOT NULL AS has_html, fetched_at FROM article_pages),
u AS (SELECT url, count(*) AS fetches, count(*) FILTER (WHERE status = 200 AND has_html) AS ok_fetches,
             min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched FROM f GROUP BY url)
SELECT CAST(row_number() OVER (ORDER BY fetches DESC, url COLLATE "binary") AS INTEGER) AS rank,
       url, fetches, ok_fetches, first_fetched, last_fetched
FROM u ORDER BY fetches DESC, url COLLATE "binary" LIMIT 20
"""

LATEST_FETCH_PER_URL_SQL = """
WITH f AS (SELECT DISTINCT url, fetch_id, status, html IS NOT NULL AS has_html, fetched_at FROM article_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY url) AS fetches,
             count(*) FILTER (WHERE status = 200 AND has_html) OVER (PARTITION BY url) AS ok_fetches FROM f)
SELECT url, fetch_id, status, fetched_at, fetches, ok_fetches FROM r WHERE rn = 1
"""

FIRST_SUCCESSFUL_FETCH_SQL = """
SELECT pmid, fetch_id, fetched_at FROM (
  SELECT pmid, fetch_id, fetched_at, row_number() OVER (PARTITION BY pmid ORDER BY fetched_at, fetch_id) AS rn
  FROM article_pages WHERE status = 200 AND html IS NOT NULL) WHERE rn = 1
"""

SUCCESSFUL_FETCHES_SQL = """
SELECT DISTINCT fetch_id, pmid, url, fetched_at, html FROM article_pages WHERE status = 200 AND html IS NOT NULL
"""

REVISED_PAGES_SQL = """
WITH f AS (SELECT DISTINCT pmid, fetch_id, fetched_at, html FROM article_pages WHERE status = 200 AND html IS NOT NULL),
firsts AS (SELECT pmid, arg_min(html, (fetched_at, fetch_id)) AS first_html, count(DISTINCT html) AS versions,
                  count(*) AS ok_fetches FROM f GROUP BY pmid)
SELECT x.pmid, x.versions, x.ok_fetches, min(f.fetched_at) AS first_change
FROM firsts x JOIN f ON f.pmid = x.pmid AND f.html <> x.first_html
WHERE x.versions >= 2 GROUP BY 1, 2, 3
"""

REPEATEDLY_FETCHED_QUEUE_ITEMS_SQL = """
WITH ok AS (SELECT url, count(DISTINCT fetch_id) AS ok_fetches FROM article_pages
            WHERE status = 200 AND html IS NOT NULL GROUP BY url),
s AS (SELECT pmid, count(*) AS stored_rows FROM stored_articles GROUP BY pmid)
SELECT q.pmid, q.ranyn, ok.ok_fetches, coalesce(s.stored_rows, 0) AS stored_rows
FROM article_queue q JOIN ok ON ok.url = q.url LEFT JOIN s ON s.pmid = q.pmid
WHERE ok.ok_fetches >= 2
"""

BAD_FETCH_REASONS_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, pmid, url, status, html IS NOT NULL AS has_html, error IS NULL AS no_error
           FROM article_pages),
r AS (SELECT fetch_id, pmid, url,
        CASE WHEN status = 200 AND NOT has_html THEN 'ok_without_body'
             WHEN coalesce(status <> 200, true) AND has_html THEN 'body_without_ok'
             WHEN status IS NULL AND no_error THEN 'error_without_text'
             WHEN NOT regexp_full_match(pmid, '[0-9]+') THEN 'bad_pmid'
             WHEN url <> 'https://lit.example/' || pmid || '/' THEN 'url_mismatch' END AS reason FROM f)
SELECT * FROM r WHERE reason IS NOT NULL
"""

QUEUE_URLS_REPLAYED_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
                               AS rn FROM article_pages) WHERE rn = 1)
SELECT q.url, CASE WHEN l.url IS NULL THEN 404 ELSE l.status END AS status,
       CASE WHEN l.status = 200 THEN l.html END AS html, l.error, l.fetched_at
FROM (SELECT DISTINCT url FROM article_queue) q LEFT JOIN latest l ON l.url = q.url
"""

SEARCH_REQUEST_LOG_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, error, fetched_at FROM search_pages)
SELECT fetch_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS timestamp, 'INFO' AS level,
       'Fetching URL: ' || url AS message, 'root' AS logger_name, 'fetch' AS module, NULL::VARCHAR AS exception
FROM f
UNION ALL
SELECT fetch_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S'),
       CASE WHEN status = 200 THEN 'INFO' WHEN status IS NOT NULL THEN 'WARNING' ELSE 'ERROR' END,
       CASE WHEN status = 200 THEN 'URL fetched successfully: ' || url
            WHEN status IS NOT NULL THEN 'Failed to fetch URL: ' || url || ', Status code: ' || status
            ELSE 'Error fetching URL: ' || url || ', ' || coalesce(error, '') END,
       'root', 'fetch', NULL::VARCHAR
FROM f
"""

PENDING_BACKLOG_SQL = """
WITH f AS (SELECT DISTINCT url, fetch_id, status, html IS NOT NULL AS has_html, fetched_at FROM article_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY url) AS fetches,
             count(*) FILTER (WHERE status = 200 AND has_html) OVER (PARTITION BY url) AS ok_fetches FROM f),
latest AS (SELECT * FROM r WHERE rn = 1),
p AS (SELECT pmid, url, term FROM article_queue
      WHERE ranyn = false AND pmid NOT IN (SELECT pmid FROM stored_articles WHERE pmid IS NOT NULL))
SELECT p.pmid, p.url, p.term, coalesce(l.fetches, 0) AS fetches, coalesce(l.ok_fetches, 0) AS ok_fetches,
       l.status AS latest_status, l.fetched_at AS latest_fetched_at,
       CASE WHEN l.url IS NULL THEN 'never_fetched' WHEN l.status IS NULL THEN 'request_error'
            WHEN l.status <> 200 THEN 'http_error' ELSE 'ready' END AS state
FROM p LEFT JOIN latest l ON l.url = p.url
"""

GLOSSARY_PAGES_REPLAYED_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
                               AS rn FROM glossary_pages) WHERE rn = 1)
SELECT url, page_pos, html, fetched_at FROM latest
WHERE NOT EXISTS (SELECT 1 FROM latest b WHERE b.status IS DISTINCT FROM 200)
"""
