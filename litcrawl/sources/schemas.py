"""Declared schemas of the landed page tables and the store tables."""

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


_FETCH = [("fetch_id", LongType()), ("url", StringType()), ("status", IntegerType()),
          ("html", StringType()), ("error", StringType()), ("fetched_at", TimestampType())]

# Landed fetch logs: one row per fetch attempt (copies of a fetch may land twice).
CODE_PAGES = _s(*_FETCH)
SEARCH_PAGES = _s(*_FETCH)
GLOSSARY_PAGES = _s(_FETCH[0], _FETCH[1], ("page_pos", LongType()), *_FETCH[2:])
ARTICLE_PAGES = _s(_FETCH[0], ("pmid", StringType()), *_FETCH[1:])

# Store tables.
ARTICLE_QUEUE = _s(("pmid", StringType()), ("url", StringType()), ("term", StringType()), ("ranyn", BooleanType()))
STORED_ARTICLES = _s(("title", StringType()), ("website_url", StringType()), ("abstract", StringType()),
                     ("pmid", StringType()), ("joi", StringType()))
STORED_AUTHORS = _s(("authorid", LongType()), ("authorname", StringType()))
STORED_LINKS = _s(("pmid", StringType()), ("authorid", LongType()))
STORED_TERMS = _s(("term", StringType()), ("definition", StringType()))
STORED_CODES = _s(("code", StringType()), ("url", StringType()), ("description", StringType()))
REQUEST_LOG = _s(("fetch_id", LongType()), ("timestamp", StringType()), ("level", StringType()),
                 ("message", StringType()), ("logger_name", StringType()), ("module", StringType()),
                 ("exception", StringType()))

# Parsed article (transient).
ARTICLE = _s(("pmid", StringType()), ("website_url", StringType()), ("title", StringType()),
             ("authors", ArrayType(StringType())), ("joi", StringType()), ("text", StringType()))

TABLES = {
    "code_pages": CODE_PAGES,
    "glossary_pages": GLOSSARY_PAGES,
    "search_pages": SEARCH_PAGES,
    "article_pages": ARTICLE_PAGES,
    "article_queue": ARTICLE_QUEUE,
    "stored_articles": STORED_ARTICLES,
    "stored_authors": STORED_AUTHORS,
    "stored_links": STORED_LINKS,
    "stored_terms": STORED_TERMS,
    "stored_codes": STORED_CODES,
    "request_log": REQUEST_LOG,
}
