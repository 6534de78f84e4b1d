"""Text jobs over stored abstracts: sentences, tokens, word statistics,
near-duplicates and author-name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litcrawl.operators import text as T
from litcrawl.operators.relational import top_n_per_group
from litcrawl.operators.relevance import best_matches, unit_weights
from litcrawl.session import materialize
from litcrawl.sources.tables import read_table


def _docs(spark, root) -> DataFrame:
    return T.documents(read_table(spark, root, "stored_articles"))


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every stored abstract split into numbered sentences with offsets."""
    return T.split_sentences(_docs(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every abstract sentence split into tokens with offsets."""
    return T.tokenize(T.split_sentences(_docs(spark, root)))


def _word_counts(spark, root) -> DataFrame:
    return T.word_counts(T.tokenize(T.split_sentences(_docs(spark, root))))


def keyword_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """For every word of the abstracts: documents using it and total occurrences."""
    return (_word_counts(spark, root).groupBy("word")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("occurrences")))


def corpus_keyword_rank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each abstract's ``k`` most distinctive words by ``tf * ln(N / docs)``."""
    tf = materialize(_word_counts(spark, root))
    n_docs = tf.select("pmid").distinct().count()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    scored = tf.join(df, "word").withColumn("score", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("docs")))
    top = top_n_per_group(scored, ["pmid"], k, [F.col("score").desc(), F.col("word")])
    return top.select("pmid", F.col("rank").cast("int").alias("rank"), "word", "tf", "score")


def suggest_article_codes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` diagnosis codes whose descriptions are most like each abstract, by words weighed for their rarity."""
    counts = materialize(_word_counts(spark, root))
    documents = counts.select("pmid").distinct().count()
    rarity = counts.groupBy("word").agg(F.log(F.lit(float(documents)) / F.count(F.lit(1))).alias("idf"))
    codes = read_table(spark, root, "stored_codes").select(F.col("code").alias("pmid"), F.col("description").alias("abstract"))
    described = T.word_counts(T.tokenize(T.split_sentences(codes.where("pmid IS NOT NULL")))).withColumnRenamed("pmid", "code")
    return best_matches(unit_weights(counts, rarity, "pmid"), unit_weights(described, rarity, "code"), "pmid", "code", k)


def term_keyword_profile(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each search term described by the words most used in the abstracts it found."""
    tf = _word_counts(spark, root)
    queue = read_table(spark, root, "article_queue").select("pmid", "term")
    per = (tf.join(queue, "pmid").groupBy("term", "word")
           .agg(F.count(F.lit(1)).alias("docs"), F.sum("tf").alias("occurrences")))
    top = top_n_per_group(per, ["term"], k, [F.col("docs").desc(), F.col("occurrences").desc(), F.col("word")])
    return top.select("term", F.col("rank").cast("int").alias("rank"), "word", "docs", "occurrences")


def abstract_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each stored abstract sized in code points, sentences, tokens and words.

    One aggregate per document over its token rows (every sentence has at least
    one token, so sentences are ``max(sentence) + 1``); documents arrive
    partitioned by ``pmid``, so the aggregate needs no shuffle.  Blank
    abstracts have no tokens and count zero.
    """
    docs = _docs(spark, root)
    tokens = T.tokenize(T.split_sentences(docs))
    word = F.when(F.col("token").rlike(T.LETTER_RE), F.lower("token"))
    per = tokens.groupBy("pmid").agg(
        (F.max("sentence") + 1).alias("sentences"), F.count(F.lit(1)).alias("tokens"),
        F.count(word).alias("words"), F.size(F.collect_set(word)).alias("distinct_words"))
    out = docs.join(per, "pmid", "left")
    return out.select("pmid", F.length("abstract").cast("int").alias("chars"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
                        for c in ("sentences", "tokens", "words", "distinct_words")])


def approx_top_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words whose occurrences exceed ``share`` of all word tokens, with counts.

    The counts come from an exact map-side-combined aggregate, which is within
    any stated error and scales with the vocabulary, not the text."""
    counts = materialize(_word_counts(spark, root).groupBy("word").agg(F.sum("tf").alias("occurrences")))
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") > F.lit(share * total))


def near_duplicate_abstracts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different articles whose abstracts' 5-word shingle sets are similar."""
    from litcrawl.operators.similarity import near_duplicates

    words = T.words(T.tokenize(T.split_sentences(_docs(spark, root))))
    return near_duplicates(words, threshold=threshold)


def name_key(name: str | None) -> str | None:
    """NFC form, lower-cased, outer whitespace stripped and inner runs made one space."""
    return None if name is None else " ".join(unicodedata.normalize("NFC", name).lower().split())


def name_group_key(col):
    """Column of :func:`name_key` values, computed on Arrow batches."""
    @F.pandas_udf("string")
    def key(names: pd.Series) -> pd.Series:
        return names.map(name_key)

    return key(col)


def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Author names that differ only in case, spacing or accent encoding, grouped for review."""
    from litcrawl.operators.articles import distinct_authors
    from litcrawl.plans.extraction import extract_articles
    from litcrawl.session import ship_package

    ship_package(spark)
    stored = read_table(spark, root, "stored_authors").select("authorname").distinct().withColumn("s", F.lit(1))
    seen = distinct_authors(extract_articles(spark, root)).select("authorname")
    names = seen.unionByName(stored.select("authorname")).distinct().join(stored, "authorname", "left")
    keyed = names.withColumn("group_key", name_group_key(F.col("authorname")))
    groups = keyed.groupBy("group_key").agg(F.array_sort(F.collect_list("authorname")).alias("variants"),
                                            F.count("s").cast("int").alias("stored"))
    return groups.where(F.size("variants") >= 2).select("group_key", "variants", "stored")
