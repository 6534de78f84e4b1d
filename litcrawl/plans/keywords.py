"""Keyword jobs over stored abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litcrawl.operators import keywords as K
from litcrawl.operators import text as T
from litcrawl.sources.tables import read_table


def _prepared(spark, root):
    docs = T.documents(read_table(spark, root, "stored_articles"))
    return T.tokenize(T.split_sentences(docs)), K.default_stopwords(spark)


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Scored candidate keyword n-grams of each abstract (all candidates, best first)."""
    return K.extract_keywords(*_prepared(spark, root))


def article_keywords(spark: SparkSession, root: str) -> DataFrame:
    """One row per occurrence of each abstract's keywords, with score and sentence."""
    return K.keyword_occurrences(*_prepared(spark, root))


def rank_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The best 100 keyword occurrences per abstract, ordered by sentence and score."""
    return K.rank_keywords(K.keyword_occurrences(*_prepared(spark, root)))
