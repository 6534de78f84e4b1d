"""Operators checked against brute-force Python on small, made-up rows (odd rows included)."""

import itertools
import os

from pyspark.sql import functions as F

from litcrawl.operators import articles as A
from litcrawl.operators.graph import components
from litcrawl.operators.relational import first_per_key, new_rows
from litcrawl.operators.similarity import near_duplicates
from litcrawl.operators import text as T
from litcrawl.session import materialize


def test_first_per_key_keeps_first_and_all_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), (None, 3, "n1"), (None, 4, "n2"), ("b", 5, "only")],
        "k string, o int, v string")
    got = sorted((tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()), key=repr)
    assert got == sorted([("a", 1, "early"), (None, 3, "n1"), (None, 4, "n2"), ("b", 5, "only")], key=repr)


def test_new_rows_skips_stored_keys_and_keeps_null_keys(spark):
    batch = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "k string, v int")
    stored = spark.createDataFrame([("x",), (None,)], "k string")
    got = sorted((tuple(r) for r in new_rows(batch, stored, ["k"]).collect()), key=repr)
    assert got == sorted([("y", 2), (None, 3)], key=repr)


def test_new_author_ids_avoid_stored_and_each_other(spark):
    names = spark.createDataFrame([("Ana Ré",), ("Bo Li",), ("Bo Li ",), ("Cy",)], "authorname string")
    ana = spark.range(1).select(A.name_id(F.lit("Ana Ré")).alias("id")).first().id
    # a stored author already holds the id that 'Ana Ré' would draw
    stored = spark.createDataFrame([(ana, "Someone"), (7, "Cy")], "authorid long, authorname string")
    got = {r.authorname: (r.authorid, r.is_new) for r in A.assign_author_ids(names, stored).collect()}
    assert got["Cy"] == (7, False) and got["Someone"] == (ana, False)
    assert got["Ana Ré"][1] and got["Ana Ré"][0] != ana
    ids = [v[0] for v in got.values()]
    assert len(ids) == len(set(ids))
    again = {r.authorname: r.authorid for r in A.assign_author_ids(names.repartition(3), stored).collect()}
    assert again == {k: v[0] for k, v in got.items()}


def test_components_match_union_find(spark):
    links = [("p1", 1), ("p1", 2), ("p2", 2), ("p2", 3), ("p3", 5), ("p3", 6), ("p3", 6), ("p4", 9), ("p5", 3),
             ("p5", 10)]
    authors = [(i, f"n{i}") for i in (1, 2, 3, 4, 5, 6, 7, 10)]
    nodes = spark.createDataFrame(authors, "authorid long, authorname string").select("authorid").unionByName(
        spark.createDataFrame(links, "pmid string, authorid long").select("authorid"))
    edges = spark.createDataFrame(links, "pmid string, authorid long")
    got = {r.authorid: (r.component, r.size) for r in components(nodes, edges, materialize).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    all_nodes = {a for a, _ in authors} | {a for _, a in links}
    for a in all_nodes:
        find(a)
    for _p, group in itertools.groupby(sorted(links), key=lambda t: t[0]):
        members = [a for _, a in group]
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in all_nodes:
        comps.setdefault(find(a), []).append(a)
    want = {a: (min(c), len(c)) for c in comps.values() for a in c}
    assert got == want
    # a long chain
    chain = spark.createDataFrame([(f"p{i}", i) for i in range(12)] + [(f"p{i}", i + 1) for i in range(12)],
                                  "pmid string, authorid long")
    chain_nodes = chain.select("authorid")
    joined = {r.authorid: (r.component, r.size) for r in components(chain_nodes, chain, materialize).collect()}
    assert joined == {i: (0, 13) for i in range(13)}


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_all_pairs(spark):
    base = "the quick brown fox jumps over the lazy dog while the cat sleeps in the warm sun today".split()
    docs = {
        "a": " ".join(base),
        "b": " ".join(base[:-1] + ["tomorrow"]),
        "c": " ".join(base[:8] + ["and", "then", "runs", "far", "away", "from", "here", "now"]),
        "d": "completely different words make a distinct abstract with nothing shared at all here",
        "e": "too short",
        "f": " ".join(base),
    }
    frame = spark.createDataFrame(list(docs.items()), "pmid string, abstract string")
    words = T.words(T.tokenize(T.split_sentences(frame)))
    got = {(r.pmid_a, r.pmid_b): r.similarity for r in near_duplicates(words, 0.8).collect()}

    def shingles(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {}
    for x, y in itertools.combinations(sorted(docs), 2):
        sx, sy = shingles(docs[x]), shingles(docs[y])
        if sx and sy and _jaccard(sx, sy) >= 0.8:
            want[(x, y)] = _jaccard(sx, sy)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_approximate_jobs_within_bounds(spark, data_dir):
    from litcrawl.plans import extraction, reports

    root = os.path.join(data_dir, "sf0.01")
    exact = extraction.distinct_authors(spark, root).count()
    est = extraction.approx_distinct_authors(spark, root).first().authors
    assert abs(est - exact) <= 0.02 * exact
    q = {(r.kind, r.q): r.chars for r in reports.approx_page_size_quantiles(spark, root).collect()}
    sizes = sorted(r.n for r in spark.read.parquet(os.path.join(root, "article_pages.parquet"))
                   .where("status = 200 and html is not null").select("fetch_id", F.length("html").alias("n"))
                   .distinct().collect())
    for quant in (0.5, 0.9, 0.99):
        v = q[("article", quant)]
        rank_lo = sum(1 for s in sizes if s < v)
        rank_hi = sum(1 for s in sizes if s <= v)
        target = quant * len(sizes)
        assert rank_lo - 0.01 * len(sizes) <= target <= rank_hi + 0.01 * len(sizes)
