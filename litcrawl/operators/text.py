"""Sentences, tokens and words of abstracts, with code-point offsets.

Everything runs as built-in expressions: a regular expression extracts the
pieces of a text together with the whitespace before each, and a running sum
of their lengths (a window over the rows of one document) gives the offsets.
Documents come out of an aggregate on ``pmid``, so the windows reuse that
partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litcrawl.functions.text import UNICODE_WHITESPACE
from litcrawl.session import task_parallelism

_WS_CHARS = "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE)
WS = f"[{_WS_CHARS}]"
NON_WS = f"[^{_WS_CHARS}]"
# Characters split off the edges of a whitespace-separated piece as tokens of their own.
CONTEXT_CHARS = "()?!.,"
_CTX = "()?!.,"
_CORE = f"[^{_WS_CHARS}{_CTX}]"
# A sentence: from its first non-space character to '.', '?' or '!' followed by
# whitespace or the end, or else to the last non-space character of the text.
SENTENCE_RE = (f"(?s)({WS}*)([.?!](?={WS}|\\z)|{NON_WS}.*?(?:[.?!](?={WS}|\\z)|(?={WS}*\\z)))")
# A token: one context character, or a run from a non-context character to the
# last non-context character of its piece.
TOKEN_RE = f"({WS}*)([{_CTX}]|{_CORE}(?:{NON_WS}*{_CORE})?)"
LETTER_RE = r"\p{L}"
TASK_BYTES = 1 << 20  # of text in one task: as sorted rows of tokens with their statistics it takes about 300 times as much


def documents(stored_articles: DataFrame) -> DataFrame:
    """One ``(pmid, abstract)`` per pmid with an abstract; of several, the smallest.

    Copies are dropped by a map-side-combined aggregate (an article stored many
    times costs one row per map task), then documents are spread by ``pmid``,
    which every later window reuses without another shuffle.  There are at least
    :func:`~litcrawl.session.task_parallelism` partitions, and more for more text,
    so that a task sorts about ``TASK_BYTES`` of it however large the table is.
    """
    spark = stored_articles.sparkSession
    with_text = stored_articles.where(F.col("abstract").isNotNull())
    total = with_text.agg(F.sum(F.octet_length("abstract"))).first()[0] or 0
    partitions = max(task_parallelism(spark), -(-total // TASK_BYTES))
    if partitions == int(spark.conf.get("spark.sql.shuffle.partitions")):
        partitions += 1  # with the aggregate's own number Spark would drop this exchange and merge partitions by their size
    return with_text.groupBy("pmid").agg(F.min("abstract").alias("abstract")).repartition(partitions, "pmid")


def _pieces(df: DataFrame, text: str, regex: str, keys: list[str], index: str, piece: str, base=None) -> DataFrame:
    """Explode the matches of ``regex`` (leading whitespace, then a piece) with offsets.

    One regex pass: each match is the whitespace before a piece plus the piece,
    which never starts or ends with whitespace, so trimming the match gives the
    piece and a running sum of match lengths gives where each piece begins.
    """
    matches = F.regexp_extract_all(F.col(text), F.lit(regex), 0)
    exploded = df.select(*keys, *([base] if base is not None else []),
                         F.posexplode(matches).alias(index, "m"))
    exploded = exploded.withColumn("_p", F.btrim(F.col("m"), F.lit(UNICODE_WHITESPACE)))
    w = Window.partitionBy(*keys).orderBy(index).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.sum(F.length("m")).over(w)
    begin = run - F.length("_p") + (F.col(base) if base is not None else F.lit(0))
    return exploded.select(*keys, F.col(index).cast("int").alias(index), F.col("_p").alias(piece),
                           begin.cast("int").alias("begin"),
                           (begin + F.length("_p") - 1).cast("int").alias("end"))


def split_sentences(docs: DataFrame) -> DataFrame:
    """``(pmid, sentence, begin, end, text)``: numbered sentences with inclusive
    0-based code-point offsets into the abstract."""
    s = _pieces(docs, "abstract", SENTENCE_RE, ["pmid"], "sentence", "text")
    return s.select("pmid", "sentence", "begin", "end", "text")


def tokenize(sentences: DataFrame) -> DataFrame:
    """``(pmid, sentence, pos, token, begin, end)``: whitespace pieces with the
    characters ``( ) ? ! . ,`` split off their edges, offsets into the abstract."""
    return _pieces(sentences, "text", TOKEN_RE, ["pmid", "sentence"], "pos", "token", base="begin") \
        .select("pmid", "sentence", "pos", "token", "begin", "end")


def words(tokens: DataFrame) -> DataFrame:
    """Tokens holding at least one letter, lower-cased: ``(pmid, sentence, pos, word)``."""
    return (tokens.where(F.col("token").rlike(LETTER_RE))
            .select("pmid", "sentence", "pos", F.lower("token").alias("word")))


def word_counts(tokens: DataFrame) -> DataFrame:
    """``(pmid, word, tf)``: occurrences of each word in each document."""
    return words(tokens).groupBy("pmid", "word").agg(F.count(F.lit(1)).alias("tf"))
