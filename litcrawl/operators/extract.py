"""Extraction from page tables: HTML in, element rows out.

HTML parsing is the one step that needs Python.  Each operator projects the
few columns it needs, then runs a per-page rule from
:mod:`litcrawl.functions.extractors` over Arrow batches with ``mapInArrow``,
emitting one output row per element (position included).  Pages are parsed where
they are read; only what is found in them is shuffled.
Everything after that (splitting, filtering, URL building) is built-in
expressions.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from litcrawl.functions import extractors as X
from litcrawl.functions.text import strip_ws
from litcrawl.operators.pages import MOST_TOLD, latest_ids, ok
from litcrawl.session import has_few_splits, materialize, ship_package, spread

_ARROW = {
    StringType(): pa.string(), IntegerType(): pa.int32(), LongType(): pa.int64(),
    BooleanType(): pa.bool_(), TimestampType(): pa.timestamp("us", tz="UTC"),
    ArrayType(StringType()): pa.list_(pa.string()),
}


def _arrow_schema(schema: StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW[f.dataType]) for f in schema.fields])


def _explode_batches(batches, rule, inputs, keep, fields, arrow_schema, positions):
    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in inputs]
        kept = [batch.column(c).to_pylist() for c in keep]
        out = [[] for _ in range(len(keep) + positions + len(fields))]
        for i in range(batch.num_rows):
            recs = rule(*[c[i] for c in cols])
            for pos, rec in enumerate(recs):
                j = 0
                for k in kept:
                    out[j].append(k[i])
                    j += 1
                if positions:
                    out[j].append(pos)
                    j += 1
                for v in rec:
                    out[j].append(v)
                    j += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, type=arrow_schema.field(n).type)
                                          for n, c in zip(arrow_schema.names, out)], schema=arrow_schema)


def explode_pages(pages: DataFrame, rule, inputs, keep, fields: list[tuple], positions: bool = True,
                  chosen: DataFrame | None = None) -> DataFrame:
    """Apply ``rule(*inputs)`` to every row and emit one row per returned tuple.

    Output columns: ``keep`` columns, then ``pos`` (0-based index of the tuple
    within its row) when ``positions``, then ``fields``.  With ``chosen``, only
    fetches with a ``fetch_id`` of it count, each once.  Their ids are told to the
    tasks, or, where there are too many, joined to what was found in all pages.

    Small files that would leave cores idle are dealt out before parsing.
    """
    if chosen is not None:
        chosen = materialize(chosen)
        few = chosen.count() <= MOST_TOLD
        asked = pages.join(F.broadcast(chosen), "fetch_id", "left_semi") if few else pages
        found = explode_pages(asked, rule, inputs, list(dict.fromkeys(["fetch_id", *keep])), fields, positions)
        found = found if few else found.join(chosen, "fetch_id", "left_semi")
        return found.distinct().select(*keep, *(["pos"] if positions else []), *[name for name, _ in fields])
    ship_package(pages.sparkSession)
    in_schema = {f.name: f.dataType for f in pages.schema.fields}
    out = StructType([StructField(c, in_schema[c]) for c in keep]
                     + ([StructField("pos", IntegerType())] if positions else [])
                     + [StructField(n, t) for n, t in fields])
    arrow_schema = _arrow_schema(out)
    cols = list(dict.fromkeys(list(inputs) + list(keep)))
    key = next((c for c in ("fetch_id", "url") if c in pages.columns), cols[0])
    if has_few_splits(pages):
        pages = spread(pages, key)
    fn = partial(_explode_batches, rule=rule, inputs=list(inputs), keep=list(keep),
                 fields=fields, arrow_schema=arrow_schema, positions=positions)
    return pages.select(*cols).mapInArrow(fn, out)


def select_elements(pages: DataFrame, tag: str | None = "a", css_class: str | None = None,
                    within: tuple | None = None, first: bool = False) -> DataFrame:
    """Element table ``(url, pos, text, href)`` of the current pages.

    ``text`` is unstripped; ``href`` is ``NULL`` when absent.  ``within``
    restricts the search to the first ``(tag, class)`` container.
    """
    rule = partial(X.select, tag=tag, css_class=css_class, within=within, first=first)
    return explode_pages(pages, rule, ["html"], ["url"], [("text", StringType()), ("href", StringType())],
                         chosen=latest_ids(pages))


def _explode_kept(pages: DataFrame, every: bool, rule, inputs, keep, fields) -> DataFrame:
    """:func:`explode_pages` of each URL's latest page, or of ``every`` page with its ``fetch_id``."""
    if every:
        return explode_pages(pages.where(ok()), rule, inputs, ["fetch_id", *keep], fields)
    return explode_pages(pages, rule, inputs, keep, fields, chosen=latest_ids(pages))


def glossary_paragraphs(pages: DataFrame, container: tuple = X.GLOSSARY_CONTAINER, every: bool = False) -> DataFrame:
    """``(url, page_pos, pos, text)`` for each ``p`` of the first glossary container
    of each current glossary page."""
    rule = partial(X.container_paragraphs, container=container)
    return _explode_kept(pages, every, rule, ["html"], ["url", "page_pos"], [("text", StringType())])


def split_definitions(paragraphs: DataFrame, header: str = "Browse dictionary by letter") -> DataFrame:
    """Paragraphs ``term: definition`` split at the first colon, both sides stripped.

    Paragraphs without a colon are dropped, and so is the index header; the
    header test sees the unstripped term, so a header with a leading space
    survives.  Empty terms and definitions are kept.
    """
    parts = F.split(F.col("text"), ":", 2)
    return (paragraphs.where(F.col("text").contains(":"))
            .withColumn("_raw_term", parts.getItem(0))
            .withColumn("_raw_def", F.element_at(parts, 2))
            .where(F.col("_raw_term") != F.lit(header))
            .select(*[c for c in paragraphs.columns if c != "text"],
                    strip_ws("_raw_term").alias("term"), strip_ws("_raw_def").alias("definition")))


def extract_glossary(pages: DataFrame, every: bool = False) -> DataFrame:
    """``(url, page_pos, pos, term, definition)`` from every current glossary page,
    or from ``every`` page ever landed, with its ``fetch_id`` in front."""
    return split_definitions(glossary_paragraphs(pages, every=every))


def extract_code_entries(pages: DataFrame, every: bool = False) -> DataFrame:
    """``(page_url, pos, code, href, url, description)`` from the current code pages,
    or from ``every`` one ever landed, with its ``fetch_id`` in front."""
    rows = _explode_kept(pages, every, X.code_entries, ["html", "url"], ["url"],
                         [("code", StringType()), ("href", StringType()), ("entry_url", StringType()),
                          ("description", StringType())])
    return rows.select(*(["fetch_id"] if every else []), F.col("url").alias("page_url"), "pos", "code", "href",
                       F.col("entry_url").alias("url"), "description")


def resolve_links(pages: DataFrame) -> DataFrame:
    """``(page_url, pos, href, url)`` for each link with an ``href`` on the current pages."""
    rows = explode_pages(pages, X.page_links, ["html", "url"], ["url"],
                         [("href", StringType()), ("link_url", StringType())], chosen=latest_ids(pages))
    return rows.select(F.col("url").alias("page_url"), "pos", "href", F.col("link_url").alias("url"))


def search_term(url_col) -> F.Column:
    """The term of a search URL: text between ``?term=`` and ``&page=``, ``%20`` as space."""
    inner = F.split_part(F.split_part(url_col, F.lit("?term="), F.lit(2)), F.lit("&page="), F.lit(1))
    return F.replace(inner, F.lit("%20"), F.lit(" "))


def article_url(pmid_col, site: str = "https://lit.example/") -> F.Column:
    return F.concat(F.lit(site), pmid_col, F.lit("/"))


def search_hits(pages: DataFrame, keep=("url",), site: str = "https://lit.example/",
                chosen: DataFrame | None = None) -> DataFrame:
    """One row per hit element of each given (or chosen) search page: ``keep..., pos, pmid, url, term``.

    ``pmid`` is the element's whole text, unstripped.
    """
    rows = explode_pages(pages, X.search_hits, ["html"], list(keep), [("pmid", StringType())], chosen=chosen)
    return rows.select(*[F.col(c).alias("search_url") if c == "url" else F.col(c) for c in keep], "pos", "pmid",
                       article_url(F.col("pmid"), site).alias("url"), search_term(F.col("url")).alias("term"))


def extract_search_hits(pages: DataFrame) -> DataFrame:
    """``(search_url, pos, pmid, url, term)`` from every current search page."""
    return search_hits(pages, chosen=latest_ids(pages))


_ARTICLE_FIELDS = [("title", StringType()), ("authors", ArrayType(StringType())),
                   ("joi", StringType()), ("text", StringType())]


def _article_row(html):
    return [X.article_fields(html)]


def parse_articles(pages: DataFrame, keep=("url",), chosen: DataFrame | None = None) -> DataFrame:
    """``keep..., title, authors, joi, text`` for each given (or chosen) page; without HTML a page is empty."""
    return explode_pages(pages, _article_row, ["html"], list(keep), _ARTICLE_FIELDS, positions=False, chosen=chosen)


def join_paragraphs(paragraphs: DataFrame, keys=("url",)) -> DataFrame:
    """``keys..., text``: each page's paragraphs, stripped, joined in order by one space.

    An empty paragraph leaves a double space.  The paragraphs of one page are
    gathered into one row, which is bounded by the page.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "text")))
    return paragraphs.groupBy(*keys).agg(
        F.array_join(F.transform(ordered, lambda p: strip_ws(p.getField("text"))), " ").alias("text"))


def abstract_paragraphs(pages: DataFrame) -> DataFrame:
    """``(url, pmid, pos, text)``: stripped abstract paragraphs of each current article page."""
    rule = partial(X.container_paragraphs, container=X.ARTICLE_ABSTRACT, strip=True)
    return explode_pages(pages, rule, ["html"], ["url", "pmid"], [("text", StringType())], chosen=latest_ids(pages))
