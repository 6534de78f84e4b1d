"""Sentences, tokens, words and keywords against a character-scanning implementation."""

import os

from pyspark.sql import functions as F

from litcrawl.operators import keywords as K
from litcrawl.operators import text as T
from litcrawl.sources.tables import read_table

SAMPLE = "Heart disease is common. Early care (a 2-step plan)\nslows heart disease! Does the WHO agree?"
CONTEXT = set("()?!.,")


def scan_sentences(text):
    """Sentences by walking characters: end at . ? ! before whitespace or the end."""
    out, i, n = [], 0, len(text)
    while True:
        while i < n and text[i].isspace():
            i += 1
        if i >= n:
            return out
        j = i
        while j < n:
            if text[j] in ".?!" and (j + 1 == n or text[j + 1].isspace()):
                break
            j += 1
        if j == n:
            j = n - 1
            while text[j].isspace():
                j -= 1
        out.append((i, j, text[i:j + 1]))
        i = j + 1


def scan_tokens(text, base):
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i].isspace():
            i += 1
            continue
        j = i
        while j < n and not text[j].isspace():
            j += 1
        lo, hi = i, j
        head, tail = [], []
        while lo < hi and text[lo] in CONTEXT:
            head.append(lo)
            lo += 1
        while hi > lo and text[hi - 1] in CONTEXT:
            tail.insert(0, hi - 1)
            hi -= 1
        for k in head:
            out.append((text[k], base + k, base + k))
        if lo < hi:
            out.append((text[lo:hi], base + lo, base + hi - 1))
        for k in tail:
            out.append((text[k], base + k, base + k))
        i = j
    return out


def _docs(spark, rows):
    return spark.createDataFrame(rows, "pmid string, abstract string")


def test_sample_sentences_and_tokens(spark):
    docs = _docs(spark, [("1", SAMPLE)])
    sentences = T.split_sentences(docs).orderBy("sentence").collect()
    assert [s.text for s in sentences] == ["Heart disease is common.",
                                          "Early care (a 2-step plan)\nslows heart disease!", "Does the WHO agree?"]
    tokens = T.tokenize(T.split_sentences(docs)).where("sentence = 1").orderBy("pos").collect()
    assert [t.token for t in tokens] == ["Early", "care", "(", "a", "2-step", "plan", ")", "slows", "heart",
                                         "disease", "!"]
    for t in tokens:
        assert SAMPLE[t.begin:t.end + 1] == t.token


def test_heart_disease_occurrences(spark):
    docs = _docs(spark, [("1", SAMPLE)])
    sentences = T.split_sentences(docs)
    tokens = T.tokenize(sentences)
    occ = K.candidate_occurrences(K.annotate(tokens, K.default_stopwords(spark))).where("keyword = 'heart disease'")
    assert sorted((r.begin, r.end) for r in occ.collect()) == [(0, 12), (58, 70)]


def test_odd_texts(spark):
    long_text = " ".join(f"Part {i} ends here." for i in range(12))
    rows = [("null", None), ("empty", ""), ("blank", " \n\t "), ("one", "word"), ("stop", "the of and"),
            ("long", long_text), ("marks", "... ?! (x) y.z, e.g., done"), ("nbsp", "a b. c　d")]
    docs = _docs(spark, rows)
    got = {}
    for r in T.split_sentences(T.documents(docs.select(
            F.lit(None).cast("string").alias("title"), F.lit("u").alias("website_url"), "abstract", "pmid",
            F.lit(None).cast("string").alias("joi")))).collect():
        got.setdefault(r.pmid, []).append((r.sentence, r.begin, r.end, r.text))
    for pmid, text in rows:
        want = [(k, b, e, s) for k, (b, e, s) in enumerate(scan_sentences(text))] if text else []
        assert sorted(got.get(pmid, [])) == want, pmid
    assert len(got["long"]) == 12


def test_sentences_and_tokens_match_scanner_on_stored_abstracts(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        docs = T.documents(read_table(spark, root, "stored_articles"))
        texts = {r.pmid: r.abstract for r in docs.collect()}
        sentences = T.split_sentences(docs)
        got_s = sorted((r.pmid, r.sentence, r.begin, r.end, r.text) for r in sentences.collect())
        want_s = sorted((p, k, b, e, s) for p, t in texts.items() for k, (b, e, s) in enumerate(scan_sentences(t)))
        assert got_s == want_s
        got_t = sorted((r.pmid, r.sentence, r.pos, r.token, r.begin, r.end) for r in T.tokenize(sentences).collect())
        want_t = sorted((p, k, i, tok, b, e) for (p, k, sb, _e, s) in want_s
                        for i, (tok, b, e) in enumerate(scan_tokens(s, sb)))
        assert got_t == want_t


def test_keywords_are_scored_per_document(spark):
    docs = _docs(spark, [("1", SAMPLE), ("2", "Skin cancer is common. Skin cancer screening helps.")])
    sentences = T.split_sentences(docs)
    tokens = T.tokenize(sentences)
    best = K.extract_keywords(tokens, K.default_stopwords(spark), top_k=5).collect()
    by_doc = {}
    for r in best:
        by_doc.setdefault(r.pmid, []).append(r)
    assert set(by_doc) == {"1", "2"}
    for rows in by_doc.values():
        scores = [r.score for r in sorted(rows, key=lambda r: r.rank)]
        assert scores == sorted(scores) and all(s > 0 for s in scores)
        assert all(not r.keyword.startswith(("the ", "is ")) for r in rows)
    assert "skin cancer" in {r.keyword for r in by_doc["2"]}


def test_term_statistics_match_python(spark):
    import statistics

    text = "Alpha beta. Gamma alpha delta. Beta alpha! Delta, alpha? Epsilon beta."
    docs = _docs(spark, [("1", text)])
    tokens = T.tokenize(T.split_sentences(docs))
    rows = K.annotate(tokens, K.default_stopwords(spark)).where("is_word").collect()
    by_term = {}
    for r in rows:
        by_term.setdefault(r.term, []).append(r)
    for term, rs in by_term.items():
        sentences = [r.sentence for r in rs]
        assert all(r.tf == len(rs) for r in rs)
        assert all(r.median_sentence == statistics.median(sentences) for r in rs), term
        assert all(r.in_sentences == len(set(sentences)) for r in rs)
    assert by_term["alpha"][0].tf == 4 and by_term["alpha"][0].median_sentence == 1.5


def test_tasks_hold_little_text_however_large_the_table(spark):
    made = spark.range(600).selectExpr("CAST(id AS STRING) AS pmid", "repeat(concat('word', id, ' '), 8000) AS abstract")
    sizes = T.documents(made).groupBy(F.spark_partition_id()).agg(F.sum(F.length("abstract")).alias("chars")).collect()
    assert sum(r.chars for r in sizes) == made.agg(F.sum(F.length("abstract"))).first()[0]
    assert max(r.chars for r in sizes) < sum(r.chars for r in sizes) / 8 and len(sizes) > 24


def test_documents_are_not_merged_into_few_tasks(spark):
    made = spark.range(400).selectExpr("CAST(id AS STRING) AS pmid", "'a few words.' AS abstract")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert T.documents(made).select(F.spark_partition_id()).distinct().count() > 30
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
