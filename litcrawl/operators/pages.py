"""Operators over landed fetch logs (one row per fetch attempt).

A URL may be fetched many times and one URL may hold a large share of all
rows, so "latest fetch per URL" is an aggregate (partial per map task, then
final) rather than a window over the URL: a hot URL never lands whole in one
task.  It is found on narrow columns, and the HTML is fetched by ``fetch_id``
afterwards, where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litcrawl.session import materialize

MOST_TOLD = 1 << 21  # fetch ids sent to every task, some 100 MB there


def ok() -> Column:
    """A fetch that returned a page: status 200 with a body."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_fetch(pages: DataFrame, key: str = "url", order=("fetched_at", "fetch_id")) -> DataFrame:
    """Per ``key``, the fetch with the latest ``fetched_at`` (ties: larger ``fetch_id``).

    Computed as ``max(struct(order..., rest...))`` grouped by ``key``: Spark
    combines map-side, so a key fetched millions of times costs one row per map
    task in the shuffle.  Output columns keep the input order.
    """
    rest = [c for c in pages.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    latest = pages.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in pages.columns])


def latest_ids(pages: DataFrame, usable: Column | None = None) -> DataFrame:
    """The ``fetch_id`` of each URL's latest fetch, where that returned a page (or is ``usable``).

    No HTML is read for it, only whether there is any.
    """
    outcomes = pages.select("url", "fetched_at", "fetch_id", (ok() if usable is None else usable).alias("usable"))
    return latest_fetch(outcomes).where("usable").select("fetch_id")


def keep_fetches(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``pages`` with a ``fetch_id`` of ``chosen``, each fetch once.

    The ids are counted and, unless there are very many, told to every task, so that
    pages stay where they are read.  Only fetches that landed more than once are
    shuffled to drop their copies.
    """
    landed = pages.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("copies")).join(chosen.distinct(), "fetch_id", "left_semi")
    landed = materialize(landed)
    single, repeated = (landed.where(rule).select("fetch_id") for rule in ("copies = 1", "copies > 1"))
    once = pages.join(told(single), "fetch_id", "left_semi")
    if repeated.isEmpty():
        return once.select(*pages.columns)
    copies = pages.join(told(repeated), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return once.unionByName(copies).select(*pages.columns)


def told(ids: DataFrame) -> DataFrame:
    """Stored ids, marked for broadcast if there are few enough."""
    return F.broadcast(ids) if ids.count() <= MOST_TOLD else ids


def successful_pages(pages: DataFrame, columns=("fetch_id", "pmid", "url", "fetched_at", "html")) -> DataFrame:
    """Fetches that returned a page, each fetch once."""
    good = pages.where(ok())
    return keep_fetches(good, good.select("fetch_id")).select(*columns)


def current_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL, kept only when it returned a page."""
    return keep_fetches(pages, latest_ids(pages))
