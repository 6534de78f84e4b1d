"""Unsupervised keyword extraction from single documents (YAKE).

Every statistic comes from the document itself (Campos et al., Information
Sciences 509, 2020).  For a lower-cased term ``t`` of a document:

    case(t)   = max(TF capitalized and not sentence-initial, TF acronym) / (1 + ln TF)
    pos(t)    = ln(ln(3 + median sentence index of t's occurrences))
    freq(t)   = TF / (mean TF + stddev TF)         over non-stopword terms
    rel(t)    = 1 + (DL + DR) * TF / max TF        DL, DR = distinct / total neighbours
    spread(t) = sentences containing t / sentences
    S(t)      = rel * pos / (case + freq / rel + spread / rel)

Candidates are 1- to 3-grams of consecutive words inside one sentence that do
not cross punctuation and neither start nor end with a stopword.  For a
candidate ``kw`` with non-stopword terms ``t``:

    S(kw) = prod S(t) / (TF(kw) * (1 + sum S(t)))

An interior stopword with bigram probability ``p`` (the share of the left word's
occurrences before it, times the share of the right word's after it) multiplies the product by ``2 - p`` and takes ``1 - p`` off
the sum.  Lower scores are better.  Every statistic is a window keyed by
``pmid``, so documents are processed in parallel without a shuffle and none is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.operators.relational import top_n_per_group
from litcrawl.operators.text import CONTEXT_CHARS


def default_stopwords(spark) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def annotate(tokens: DataFrame, stopwords: list[str]) -> DataFrame:
    """Token rows with every per-term, per-document and per-bigram statistic attached.

    All statistics are window aggregates keyed by ``pmid`` (then term, bigram
    or sentence).  Tokens come hash-partitioned by ``pmid``, so these windows
    only sort within partitions: no shuffle, and no document is split.
    """
    by_sentence = Window.partitionBy("pmid", "sentence").orderBy("pos")
    by_doc = Window.partitionBy("pmid")
    is_word = ~F.col("token").isin(*list(CONTEXT_CHARS))
    t = tokens.select("pmid", "sentence", "pos", "token", "begin", "end", is_word.alias("is_word"),
                      F.lower("token").alias("term"))
    t = t.withColumn("stop", F.col("term").isin(*stopwords))
    word_term = F.when(F.col("is_word"), F.col("term"))
    t = t.withColumn("left", F.lag(word_term, 1).over(by_sentence)).withColumn(
        "right", F.lead(word_term, 1).over(by_sentence))
    first_char = F.substring("token", 1, 1)
    acronym = (F.length("token") > 1) & (F.col("token") == F.upper("token")) & (F.col("token") != F.lower("token"))
    capitalized = ((F.col("pos") > 0) & (first_char == F.upper(first_char)) & (first_char != F.lower(first_char))
                   & ~acronym)
    # per-term statistics share one window ordered by position, framed over the whole term
    term_order = Window.partitionBy("pmid", "term").orderBy("sentence", "pos")
    by_term = term_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (t.withColumn("_rn", F.row_number().over(term_order))
         .withColumn("tf", F.count(F.lit(1)).over(by_term)))
    # exact median sentence index: the middle occurrence, or the mean of the two middle ones
    lower = F.floor((F.col("tf") + 1) / 2)
    upper = F.floor(F.col("tf") / 2) + 1
    t = (t.withColumn("median_sentence",
                      (F.max(F.when(F.col("_rn") == lower, F.col("sentence"))).over(by_term)
                       + F.max(F.when(F.col("_rn") == upper, F.col("sentence"))).over(by_term)) / 2.0)
         .withColumn("tf_cap", F.count(F.when(capitalized, 1)).over(by_term))
         .withColumn("tf_acr", F.count(F.when(acronym, 1)).over(by_term))
         .withColumn("in_sentences", F.size(F.collect_set("sentence").over(by_term)))
         .withColumn("dl", F.try_divide(F.size(F.collect_set("left").over(by_term)), F.count("left").over(by_term)))
         .withColumn("dr", F.try_divide(F.size(F.collect_set("right").over(by_term)),
                                        F.count("right").over(by_term)))
         .withColumn("bigram_tf", F.count(F.lit(1)).over(Window.partitionBy("pmid", "term", "right")))
         .drop("_rn"))
    content = F.col("is_word") & ~F.col("stop")
    # mean and population deviation of TF over the document's distinct content terms,
    # from occurrence rows: a term of frequency tf contributes tf rows of value tf
    n_terms = F.sum(F.when(content, 1.0 / F.col("tf"))).over(by_doc)
    occurrences = F.sum(F.when(content, 1.0)).over(by_doc)
    tf_sq = F.sum(F.when(content, F.col("tf").cast("double"))).over(by_doc)
    mean = F.try_divide(occurrences, n_terms)
    t = (t.withColumn("mean_tf", mean)
         .withColumn("std_tf", F.sqrt(F.greatest(F.try_divide(tf_sq, n_terms) - F.pow(mean, 2), F.lit(0.0))))
         .withColumn("max_tf", F.max(F.when(F.col("is_word"), F.col("tf"))).over(by_doc))
         .withColumn("n_sentences", F.max("sentence").over(by_doc) + 1))
    tf = F.col("tf").cast("double")
    case = F.greatest("tf_cap", "tf_acr") / (1 + F.log(tf))
    position = F.log(F.log(3 + F.col("median_sentence")))
    freq = F.try_divide(tf, F.coalesce(F.col("mean_tf"), F.lit(0.0)) + F.coalesce(F.col("std_tf"), F.lit(0.0)))
    rel = 1 + (F.coalesce(F.col("dl"), F.lit(0.0)) + F.coalesce(F.col("dr"), F.lit(0.0))) * tf / F.col("max_tf")
    spread = F.col("in_sentences") / F.col("n_sentences")
    weight = F.try_divide(rel * position, case + F.coalesce(freq, F.lit(0.0)) / rel + spread / rel)
    return t.withColumn("weight", F.when(F.col("is_word"), weight))


def candidate_occurrences(annotated: DataFrame, max_n: int = 3) -> DataFrame:
    """Every occurrence of every candidate n-gram with its score:
    ``pmid, sentence, begin, end, keyword, n, tf, score``.

    A candidate is ``n`` consecutive words of one sentence (no punctuation in
    between) that neither starts nor ends with a stopword.  Member weights and
    bigram counts of the following tokens come from ``lead`` over the sentence,
    so no join is needed.
    """
    w = Window.partitionBy("pmid", "sentence").orderBy("pos")

    def at(c, i):
        return F.col(c) if i == 0 else F.lead(c, i).over(w)

    cols = []
    for i in range(max_n):
        cols += [at("term", i).alias(f"t{i}"), at("is_word", i).alias(f"w{i}"), at("stop", i).alias(f"s{i}"),
                 at("end", i).alias(f"e{i}"), at("weight", i).alias(f"x{i}"), at("tf", i).alias(f"f{i}"),
                 at("bigram_tf", i).alias(f"b{i}")]
    rows = annotated.select("pmid", "sentence", "begin", *cols)
    grams = []
    for n in range(1, max_n + 1):
        valid = F.lit(True)
        for i in range(n):
            valid = valid & F.coalesce(F.col(f"w{i}"), F.lit(False))
        valid = valid & ~F.col("s0") & ~F.col(f"s{n - 1}")
        prod = F.lit(1.0)
        total = F.lit(0.0)
        for i in range(n):
            prod = prod * F.when(F.col(f"s{i}"), F.lit(1.0)).otherwise(F.col(f"x{i}"))
            total = total + F.when(F.col(f"s{i}"), F.lit(0.0)).otherwise(F.col(f"x{i}"))
        for i in range(1, n - 1):
            # interior stopword: share of the left word that leads into it, times share of the right word that comes out of it
            p = F.try_divide(F.col(f"b{i - 1}"), F.col(f"f{i - 1}")) * F.try_divide(F.col(f"b{i}"), F.col(f"f{i + 1}"))
            prod = prod * F.when(F.col(f"s{i}"), 2 - p).otherwise(F.lit(1.0))
            total = total - F.when(F.col(f"s{i}"), 1 - p).otherwise(F.lit(0.0))
        grams.append(F.when(valid, F.struct(
            F.lit(n).alias("n"), F.concat_ws(" ", *[F.col(f"t{i}") for i in range(n)]).alias("keyword"),
            F.col(f"e{n - 1}").alias("end"), prod.alias("prod"), total.alias("total"))))
    occ = rows.select("pmid", "sentence", "begin", F.explode(F.array(*grams)).alias("g")).where(
        F.col("g").isNotNull())
    kw = Window.partitionBy("pmid", "keyword")
    occ = occ.select("pmid", "sentence", "begin", F.col("g.end").alias("end"), F.col("g.keyword").alias("keyword"),
                     F.col("g.n").alias("n"), F.col("g.prod").alias("prod"), F.col("g.total").alias("total"))
    occ = occ.withColumn("tf", F.count(F.lit(1)).over(kw))
    return occ.select("pmid", "sentence", "begin", "end", "keyword", "n", "tf",
                      F.try_divide(F.col("prod"), F.col("tf") * (1 + F.col("total"))).alias("score"))


def selected_occurrences(tokens: DataFrame, stopwords: list[str], top_k: int | None = None, max_n: int = 3) -> DataFrame:
    """Keyword occurrences with the keyword's ``rank`` in its document; given ``top_k``, of its best ones only."""
    occ = candidate_occurrences(annotate(tokens, stopwords), max_n)
    ranked = occ.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("pmid").orderBy(F.col("score"), F.col("keyword"))))
    return ranked if top_k is None else ranked.where(F.col("rank") <= top_k)


def extract_keywords(tokens: DataFrame, stopwords: list[str], top_k: int | None = None, max_n: int = 3) -> DataFrame:
    """Scored candidates per document, best first, all or the best ``top_k``: ``pmid, rank, keyword, n, tf, score``."""
    return (selected_occurrences(tokens, stopwords, top_k, max_n)
            .select("pmid", F.col("rank").cast("int").alias("rank"), "keyword", "n", "tf", "score").distinct())


def keyword_occurrences(tokens: DataFrame, stopwords: list[str], top_k: int | None = None, max_n: int = 3) -> DataFrame:
    """One row per occurrence of each selected keyword:
    ``pmid, keywords, begin, end, score, sentence``."""
    return selected_occurrences(tokens, stopwords, top_k, max_n).select(
        "pmid", F.col("keyword").alias("keywords"), "begin", "end", "score", "sentence")


def rank_keywords(occurrences: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` keyword occurrences per document by sentence, then score."""
    return top_n_per_group(occurrences, ["pmid"], n,
                           [F.col("sentence"), F.col("score"), F.col("begin"), F.col("keywords")])
