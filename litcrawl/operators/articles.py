"""Article operators: the work queue, parsed articles, authors, ids and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcrawl.operators.extract import parse_articles
from litcrawl.operators.pages import latest_fetch
from litcrawl.session import materialize


def pending_articles(queue: DataFrame, stored_articles: DataFrame) -> DataFrame:
    """Queue rows not yet downloaded: ``ranyn`` false (NULL is not pending) and
    the exact ``pmid`` absent from the stored articles (failed-download rows of
    NULLs count as stored)."""
    done = stored_articles.select("pmid").where(F.col("pmid").isNotNull()).distinct()
    return queue.where(F.col("ranyn") == F.lit(False)).join(done, "pmid", "left_anti")


def next_batch(pending: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` pending articles with the smallest ``pmid`` (string order)."""
    ordered = pending.select("pmid", "url").orderBy("pmid")
    return ordered if n is None else ordered.limit(n)


def parse_fetches(pages: DataFrame) -> DataFrame:
    """Every landed fetch with what its page says in place of the HTML:
    ``url, fetched_at, fetch_id, status, title, authors, joi, text``."""
    return parse_articles(pages, keep=("url", "fetched_at", "fetch_id", "status"))


def extract_articles(queue: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per queue row: ``pmid, website_url, title, authors, joi, text``.

    The page is the latest fetch of the queue URL.  A missing page or a status
    other than 200 gives NULL ``title``, ``joi`` and ``text`` and no authors; a
    status 200 without a body parses as an empty page.  ``pages`` are landed pages,
    or what :func:`parse_fetches` made of them.
    """
    outcomes = latest_fetch(pages.select("url", "fetched_at", "fetch_id", "status"))
    good = outcomes.where("status = 200").join(queue.select("url").distinct(), "url", "left_semi")
    if "html" in pages.columns:
        parsed = parse_articles(pages, chosen=good.select("fetch_id"))
    else:
        parsed = (pages.join(good.select("fetch_id"), "fetch_id", "left_semi")
                  .dropDuplicates(["fetch_id"]).select("url", "title", "authors", "joi", "text"))
    return (queue.select("pmid", F.col("url").alias("website_url"))
            .join(parsed, F.col("website_url") == parsed.url, "left")
            .select("pmid", "website_url", "title",
                    F.coalesce(F.col("authors"), F.array().cast("array<string>")).alias("authors"),
                    "joi", "text"))


def fetched(articles: DataFrame) -> DataFrame:
    """Parsed articles whose page was fetched with status 200."""
    return articles.where(F.col("title").isNotNull())


def article_records(articles: DataFrame) -> DataFrame:
    """Successful articles in the stored-article layout (authors dropped)."""
    return fetched(articles).select("title", "website_url", F.col("text").alias("abstract"), "pmid", "joi")


def article_authors(articles: DataFrame) -> DataFrame:
    """``(pmid, authorname, first_pos, occurrences)``: distinct exact names per article."""
    return (articles.select("pmid", F.posexplode("authors").alias("pos", "authorname"))
            .groupBy("pmid", "authorname")
            .agg(F.min("pos").cast("int").alias("first_pos"), F.count(F.lit(1)).alias("occurrences"))
            .withColumn("occurrences", F.col("occurrences").cast("int")))


def distinct_authors(articles: DataFrame) -> DataFrame:
    """``(authorname, articles)``: each distinct exact name and how many articles list it."""
    pairs = articles.select("pmid", F.explode(F.array_distinct("authors")).alias("authorname")).distinct()
    return pairs.groupBy("authorname").agg(F.count(F.lit(1)).alias("articles"))


def name_id(name_col, salt=0):
    """A 60-bit id from the MD5 of a name; ``salt`` > 0 re-draws for a taken id."""
    salt = F.lit(salt) if isinstance(salt, int) else salt
    text = F.when(salt == 0, name_col).otherwise(F.concat(name_col, F.lit("\u0000"), salt.cast("string")))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


class IdCollision(RuntimeError):
    """New author ids kept colliding after every re-draw."""


def assign_author_ids(names: DataFrame, stored: DataFrame, max_rounds: int = 8) -> DataFrame:
    """``(authorname, authorid, is_new)`` for stored names and the given names.

    Stored names keep their ids.  A new name draws an id from the MD5 of its
    text, so the same name gets the same id on every run and partitioning.  New
    ids are checked against the stored ids and against each other: when an id
    is taken by a stored author, or wanted by several new names, the smallest
    new name keeps it and the others draw again with the next salt.
    """
    todo = materialize(names.select("authorname").distinct()
                       .join(stored.select("authorname"), "authorname", "left_anti")
                       .withColumn("salt", F.lit(0)).withColumn("authorid", name_id(F.col("authorname"))))
    blocked = stored.select("authorid")
    settled = None
    for _ in range(max_rounds):
        free = todo.join(blocked, "authorid", "left_anti")
        winners = (free.groupBy("authorid").agg(F.min("authorname").alias("authorname"))
                   .select("authorname", "authorid"))
        settled = winners if settled is None else settled.unionByName(winners)
        losers = todo.join(winners, ["authorname", "authorid"], "left_anti")
        if losers.limit(1).count() == 0:
            break
        blocked = blocked.unionByName(winners.select("authorid"))
        todo = (losers.withColumn("salt", F.col("salt") + 1)
                .withColumn("authorid", name_id(F.col("authorname"), F.col("salt"))))
    else:
        raise IdCollision("new author ids still collide")
    return (stored.select("authorname", "authorid", F.lit(False).alias("is_new"))
            .unionByName(settled.select("authorname", "authorid", F.lit(True).alias("is_new"))))


def link_publications(pairs: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct ``(pmid, authorid)`` from article-author pairs joined to authors by exact
    name; names without an id are dropped.  AQE broadcasts the author side when
    its measured size is small and falls back to a shuffle join otherwise."""
    return pairs.join(authors.select("authorname", "authorid"), "authorname", "inner") \
        .select("pmid", "authorid").distinct()
