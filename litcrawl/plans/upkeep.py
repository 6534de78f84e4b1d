"""Jobs that keep the store in order: repairs after repeated loads, and the published data set.

Every job takes a session and the folder holding the stored tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.operators.relational import first_per_key
from litcrawl.session import run_dir
from litcrawl.sources.store import Store


def usable_articles(stored_articles: DataFrame) -> DataFrame:
    """One row per pmid that has a downloaded article; failed downloads, rows of NULLs, don't count.

    Of several different rows, the one with the smallest abstract is taken, then by
    title, identifier and URL, NULLs last.
    """
    downloaded = stored_articles.where("pmid IS NOT NULL AND (title IS NOT NULL OR abstract IS NOT NULL)")
    order = [key for c in ("abstract", "title", "joi", "website_url") for key in (F.col(c).isNull(), F.col(c))]
    return first_per_key(downloaded, ["pmid"], order)


def repair_store(store: Store) -> DataFrame:
    """Leave one row per article and each link once, and make the queue's done flags match.

    Links need a stored article and a stored author.  Articles that were lost or
    whose download failed are pending again.  Returns, per pmid, what that changed:
    ``pmid, stored, ranyn, articles_removed, links_removed``.  Only parts of tables
    that change are written, so a second run writes nothing.
    """
    articles, links, queue = (store.read(name) for name in ("stored_articles", "stored_links", "article_queue"))
    kept = usable_articles(articles)
    ids = kept.select("pmid")
    kept_links = (links.distinct().join(ids, "pmid", "left_semi")
                  .join(store.read("stored_authors").select("authorid"), "authorid", "left_semi"))
    flagged = queue.drop("ranyn").join(ids.withColumn("ranyn", F.lit(True)), "pmid", "left").fillna(False, ["ranyn"])
    # Every row of the four tables adds to the counts of its pmid.
    counted = [("articles", articles), ("kept", kept), ("links", links), ("kept_links", kept_links), ("queued", queue)]
    rows = [df.select("pmid", *[F.lit(int(name == other)).alias(other) for other, _ in counted]) for name, df in counted]
    totals = rows[0].union(rows[1]).union(rows[2]).union(rows[3]).union(rows[4]).groupBy("pmid").agg(
        *[F.sum(name).alias(name) for name, _ in counted])
    report = f"{store.root}/_reports/repairs-{uuid.uuid4().hex[:12]}"
    totals.select(
        "pmid", (F.col("kept") > 0).alias("stored"), F.when(F.col("queued") > 0, F.col("kept") > 0).alias("ranyn"),
        (F.col("articles") - F.col("kept")).alias("articles_removed"), (F.col("links") - F.col("kept_links")).alias("links_removed")
    ).write.parquet(report)
    # Articles come last: the others are found from them, so a run that stops half-way is completed by the next.
    for name, wanted in (("stored_links", kept_links), ("article_queue", flagged), ("stored_articles", kept)):
        store.replace(wanted, name)
    return store.spark.read.parquet(report)


def repair_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair a copy of the stored tables and report what changed."""
    return repair_store(Store(spark, run_dir(spark, "repaired"), base=root))


def article_dataset(store: Store) -> DataFrame:
    """One record per downloaded article: its fields, its search term and its authors by id."""
    authors = (store.read("stored_links").distinct().join(store.read("stored_authors"), "authorid")
               .groupBy("pmid").agg(F.array_sort(F.collect_list(F.struct("authorid", "authorname"))).alias("authors")))
    return (usable_articles(store.read("stored_articles"))
            .join(store.read("article_queue").select("pmid", "term"), "pmid", "left").join(authors, "pmid", "left")
            .select("pmid", "title", "website_url", "abstract", "joi", "term",
                    F.coalesce("authors", F.array().cast("array<struct<authorid: bigint, authorname: string>>")).alias("authors")))


def publish_article_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the records of :func:`article_dataset` as Parquet files to ``out``, a folder that doesn't exist yet."""
    path = os.path.join(out or run_dir(spark, "published"), "articles.parquet")
    article_dataset(Store(spark, run_dir(spark, "reading"), base=root)).write.parquet(path)
    return spark.read.parquet(path)
