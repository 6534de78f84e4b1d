"""The best codes of each abstract against all pairs in plain Python."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from litcrawl.operators import relevance
from litcrawl.operators import text as T
from litcrawl.plans import text_jobs
from litcrawl.sources.tables import read_table


@pytest.mark.parametrize("first_words", [1, 4])
def test_suggested_codes_equal_all_pairs(spark, data_dir, monkeypatch, first_words):
    monkeypatch.setattr(relevance, "FIRST_WORDS", first_words)
    root = os.path.join(data_dir, "sf0.001")

    def counts(frame):
        found = collections.defaultdict(dict)
        for r in T.word_counts(T.tokenize(T.split_sentences(frame))).collect():
            found[r.pmid][r.word] = r.tf
        return found

    abstracts = counts(T.documents(read_table(spark, root, "stored_articles")))
    codes = counts(read_table(spark, root, "stored_codes").select(F.col("code").alias("pmid"), F.col("description").alias("abstract")))
    docs = collections.Counter(word for words in abstracts.values() for word in words)

    def unit(words):
        weights = {w: tf * math.log(len(abstracts) / docs[w]) for w, tf in words.items() if w in docs}
        length = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()} if length else {}

    codes = {code: unit(words) for code, words in codes.items()}
    want = {}
    for pmid, words in abstracts.items():
        own = unit(words)
        scores = [(-sum(v * own.get(w, 0) for w, v in of.items()), code) for code, of in codes.items()]
        want[pmid] = sorted((-round(-s, 6), code) for s, code in scores if round(-s, 6) > 0)[:5]
    found = collections.defaultdict(list)
    for r in sorted(text_jobs.suggest_article_codes(spark, root).collect(), key=lambda r: r["rank"]):
        found[r.pmid].append((r.score, r.code))
    for pmid, best in want.items():
        assert [s for s, _ in found[pmid]] == pytest.approx([-s for s, _ in best], abs=2e-6)
        assert len({c for _, c in found[pmid]}) == len(best)
    assert sum([c for _, c in found[p]] == [c for _, c in best] for p, best in want.items()) > 0.95 * len(want)


def test_matches_do_not_depend_on_how_the_work_is_dealt(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    whole = text_jobs.suggest_article_codes(spark, root).collect()
    monkeypatch.setattr(relevance, "ITEMS_PER_TASK", 7)
    assert sorted(text_jobs.suggest_article_codes(spark, root).collect()) == sorted(whole) != []


def test_equal_scores_go_to_the_smaller_item_in_one_pass(spark):
    """Thousands of items that all share a word are matched without a row for each pair."""
    texts = spark.range(2000).selectExpr("CAST(id AS STRING) AS text", "'fever' AS word", "1D AS weight")
    items = spark.range(20000).selectExpr("lpad(id, 5, '0') AS item", "'fever' AS word", "1D AS weight")
    found = relevance.best_matches(texts, items, "text", "item", 3)
    assert found.groupBy("rank", "item", "score").count().orderBy("rank").collect() == [
        (1, "00000", 1.0, 2000), (2, "00001", 1.0, 2000), (3, "00002", 1.0, 2000)]
