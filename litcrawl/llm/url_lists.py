"""URL filtering against lists that change over time.

A list is a log of dated entries that add or remove a host.  Neighbouring
entries of a host bound the time in which it stood on the list, and an as-of
join judges every capture by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null if there is none.

    An IPv6 address keeps its brackets.  Blanks before the URL are ignored, as browsers do.
    """
    url = F.col(url) if isinstance(url, str) else url
    host = F.lower(F.regexp_extract(url, r"^\s*(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#@]*\]|[^/?#:@\[]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``list, host, listed, changed_at`` into ``list, host, valid_from, valid_to``.

    ``listed`` says whether the entry adds the host or removes it.  An interval
    includes its start and excludes its end, which is null while the host is
    still listed.  Entries at the same time count as one, which adds if any of
    them does.  Entries with a null in any column are ignored.
    """
    changes = (entries.select("list", F.lower("host").alias("host"), "listed", "changed_at").dropna()
               .groupBy("list", "host", "changed_at").agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("list", "host").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(following)).where("listed")
            .select("list", "host", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``matched_lists`` and ``allowed``.

    A listed host also covers its subdomains.  Entries are first joined with the
    distinct hosts of the captures, so each capture then meets one row, however
    many captures a host has; a hot host is split like any skewed join.  Captures
    without a host or fetch time match nothing and are allowed; repeated rows get
    equal results; existing columns of these names are replaced.
    """
    rows = (captures.drop("matched_lists", "allowed").withColumn("__host", host_of("url")))
    labels = F.split("__host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("__host").where("__host is not null").distinct().withColumn("host", F.explode(suffixes))
    active = (hosts.join(validity_intervals(entries), "host").groupBy("__host")
              .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("__spans")))
    matched = F.filter("__spans", lambda s: (s["valid_from"] <= F.col("fetched_at"))
                       & (s["valid_to"].isNull() | (F.col("fetched_at") < s["valid_to"])))
    lists = F.array_sort(F.array_distinct(F.transform(matched, lambda s: s["list"])))
    return (rows.join(active, "__host", "left")
            .withColumn("matched_lists", F.coalesce(lists, F.array().cast("array<string>")))
            .withColumn("allowed", F.size("matched_lists") == 0).drop("__host", "__spans"))
