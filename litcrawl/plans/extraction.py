"""Jobs that turn landed pages into element and record tables.

Every job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litcrawl.operators import articles as A
from litcrawl.operators import extract as E
from litcrawl.operators.pages import latest_fetch, ok
from litcrawl.operators.relational import first_per_key
from litcrawl.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def select_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every link element of the current article pages with its text and raw href."""
    return E.select_elements(_t(spark, root, "article_pages"), tag="a")


def extract_glossary(spark: SparkSession, root: str) -> DataFrame:
    """Term-definition rows of every current glossary page, not de-duplicated."""
    return E.extract_glossary(_t(spark, root, "glossary_pages"))


def extract_code_entries(spark: SparkSession, root: str) -> DataFrame:
    """Code entries of every current code-index page."""
    return E.extract_code_entries(_t(spark, root, "code_pages"))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of the current code-index pages, made absolute."""
    return E.resolve_links(_t(spark, root, "code_pages"))


def extract_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Article-id hits of every current search result page."""
    return E.extract_search_hits(_t(spark, root, "search_pages"))


def abstract_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Stripped abstract paragraphs of every current article page."""
    return E.abstract_paragraphs(_t(spark, root, "article_pages"))


def seed_terms(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` glossary rows in scrape order (page, then paragraph)."""
    rows = E.extract_glossary(_t(spark, root, "glossary_pages"))
    firsts = rows.orderBy("page_pos", "url", "pos").limit(n)
    w = Window.orderBy("page_pos", "url", "pos")
    return firsts.select(F.row_number().over(w).cast("int").alias("rank"), "term", "definition")


def glossary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Terms with two or more distinct definitions across glossary pages."""
    rows = E.extract_glossary(_t(spark, root, "glossary_pages"))
    return (rows.groupBy("term")
            .agg(F.countDistinct("definition").alias("definitions"), F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("url").alias("pages"),
                 F.min(F.struct("page_pos", "url", "pos", "definition")).getField("definition")
                 .alias("first_definition"))
            .where(F.col("definitions") >= 2))


def term_changes(spark: SparkSession, root: str) -> DataFrame:
    """Published glossary vs stored terms: 'new', 'changed' and 'vanished' terms."""
    rows = E.extract_glossary(_t(spark, root, "glossary_pages"))
    published = first_per_key(rows.select("term", "definition", "page_pos", "url", "pos"), ["term"],
                              ["page_pos", "url", "pos"]).select("term", F.col("definition").alias("page_definition"))
    stored = _t(spark, root, "stored_terms").select("term", F.col("definition").alias("stored_definition"))
    both = published.join(stored, "term", "full_outer")
    change = (F.when(F.col("stored_definition").isNull(), F.lit("new"))
              .when(F.col("page_definition").isNull(), F.lit("vanished"))
              .when(F.col("page_definition") != F.col("stored_definition"), F.lit("changed")))
    return (both.select("term", "stored_definition", "page_definition", change.alias("change"))
            .where(F.col("change").isNotNull()))


def build_search_urls(spark: SparkSession, root: str, page: int = 1,
                      template_site: str = "https://lit.example/") -> DataFrame:
    """The search URL of each stored glossary term (only spaces are encoded)."""
    terms = _t(spark, root, "stored_terms")
    return terms.select("term", search_url(F.col("term"), page, template_site).alias("url"))


def search_url(term_col, page: int = 1, site: str = "https://lit.example/"):
    """``site?term={term}&page={page}`` with each space written ``%20`` and nothing else encoded."""
    return F.concat(F.lit(site + "?term="), F.replace(term_col, F.lit(" "), F.lit("%20")),
                    F.lit(f"&page={page}"))


def encoded_search_urls(spark: SparkSession, root: str, site: str = "https://lit.example/") -> DataFrame:
    """Each stored term's search URL with the term fully encoded, and what the plain URL gets wrong.

    ``misread`` tells whether the site reads another term from the URL of
    :func:`build_search_urls`, which encodes spaces only; ``queued`` counts the
    articles queued under the term.
    """
    queued = _t(spark, root, "article_queue").groupBy("term").agg(F.count(F.lit(1)).alias("queued"))
    # url_encode writes a form value: a plus for a space, an asterisk as it is, and a tilde encoded
    encoded = F.url_encode("term")
    for form, path in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form), F.lit(path))
    return _t(spark, root, "stored_terms").join(queued, "term", "left").select(
        "term", F.concat(F.lit(site + "?term="), encoded, F.lit("&page=1")).alias("url"),
        F.col("term").rlike("[&#+]|%[0-9A-Fa-f]{2}").alias("misread"), F.coalesce("queued", F.lit(0)).alias("queued"))


def search_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per search term: result pages, hits, distinct ids, and how many are queued and stored."""
    pages = _t(spark, root, "search_pages")
    latest = latest_fetch(pages.select("url", "fetched_at", "fetch_id", ok().alias("usable"))).where("usable")
    per_page = latest.select(E.search_term(F.col("url")).alias("term"), "url")
    hits = E.extract_search_hits(pages).groupBy("term", "pmid").agg(F.count(F.lit(1)).alias("n"))
    queued = _t(spark, root, "article_queue").select("pmid").distinct().withColumn("q", F.lit(1))
    stored = _t(spark, root, "stored_articles").select("pmid").distinct().withColumn("s", F.lit(1))
    ids = (hits.join(queued, "pmid", "left").join(stored, "pmid", "left")
           .groupBy("term").agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("pmids"),
                                F.count("q").alias("queued"), F.count("s").alias("stored")))
    base = per_page.groupBy("term").agg(F.countDistinct("url").alias("pages"))
    return (base.join(ids, "term", "left")
            .select("term", "pages", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                       for c in ("hits", "pmids", "queued", "stored")]))


def all_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits of every successful search fetch, each fetch once:
    ``fetch_id, fetched_at, search_url, pos, pmid, url, term``.

    Pages are parsed before copies are dropped, so no HTML goes through a
    shuffle; the hit rows of a copied fetch are then identical and collapse."""
    pages = _t(spark, root, "search_pages").where(ok()).select("fetch_id", "fetched_at", "url", "html")
    return E.search_hits(pages, keep=("fetch_id", "fetched_at", "url")).distinct()


def merged_queue(queue: DataFrame, hits: DataFrame) -> DataFrame:
    """The queue with new ids inserted: stored rows win; per new exact pmid the hit
    of the earliest fetch (then fetch_id, then position), with ``ranyn`` false."""
    first = first_per_key(hits.select("pmid", "url", "term", "fetched_at", "fetch_id", "pos"), ["pmid"],
                          ["fetched_at", "fetch_id", "pos"])
    new = first.join(queue.select("pmid"), "pmid", "left_anti").select(
        "pmid", "url", "term", F.lit(False).alias("ranyn"))
    return queue.unionByName(new)


def unqueued_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ids found on successful search pages that are not in the queue."""
    hits = all_search_hits(spark, root)
    queue = _t(spark, root, "article_queue").select("pmid")
    return (hits.join(queue, "pmid", "left_anti").groupBy("pmid")
            .agg(F.count(F.lit(1)).alias("hits"), F.min("fetched_at").alias("first_seen")))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """Each queued article's landed page parsed into title, authors, identifier and text."""
    return A.extract_articles(_t(spark, root, "article_queue"), _t(spark, root, "article_pages"))


def article_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed articles in the stored-article layout, failed downloads left out."""
    return A.article_records(extract_articles(spark, root))


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct exact author name on the parsed pages, with its article count."""
    return A.distinct_authors(extract_articles(spark, root))


def article_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors of each parsed article with first position and repeat count."""
    return A.article_authors(extract_articles(spark, root))


def assign_author_ids(spark: SparkSession, root: str) -> DataFrame:
    """One stable id per author name, stored ids kept, new ids checked for collisions."""
    names = A.distinct_authors(extract_articles(spark, root))
    return A.assign_author_ids(names, _t(spark, root, "stored_authors"))


def link_publications(spark: SparkSession, root: str) -> DataFrame:
    """Parsed articles linked to the stored ids of their authors."""
    pairs = A.article_authors(extract_articles(spark, root))
    return A.link_publications(pairs, _t(spark, root, "stored_authors"))


def approx_distinct_authors(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct author names on parsed pages.

    A sketch of ``2 ** lg_k`` entries has a standard error near 0.4% at 16.
    """
    names = extract_articles(spark, root).select(F.explode("authors").alias("authorname"))
    return names.agg(F.hll_sketch_estimate(F.hll_sketch_agg("authorname", lg_k)).alias("authors"))


# --- the same result as a DuckDB statement over the tables registered as views (used by the tests) --

TERM_SEARCH_URLS_SQL = """
SELECT term, 'https://lit.example/?term=' || replace(term, ' ', '%20') || '&page=1' AS url FROM stored_terms
"""

ENCODED_SEARCH_URLS_SQL = """
SELECT term, 'https://lit.example/?term=' || url_encode(term) || '&page=1' AS url,
       term != url_decode(replace(regexp_extract(replace(term, ' ', '%20'), '^[^&#]*'), '+', ' ')) AS misread,
       (SELECT count(*) FROM article_queue q WHERE q.term = t.term) AS queued
FROM stored_terms t
"""
