"""Derived jobs recomputed in plain Python from the rows of the jobs they build on."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from litcrawl.plans import extraction as X
from litcrawl.plans import text_jobs as TJ
from litcrawl.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _stored_pmids(spark, root):
    return {r.pmid for r in read_table(spark, root, "stored_articles").select("pmid").collect()}


def _queue(spark, root):
    return read_table(spark, root, "article_queue").collect()


def test_search_funnel(spark, root):
    hits = X.extract_search_hits(spark, root).collect()
    queued = {r.pmid for r in _queue(spark, root)}
    stored = _stored_pmids(spark, root)
    from litcrawl.operators.pages import current_pages

    pages = current_pages(read_table(spark, root, "search_pages")).select("url").collect()
    want = {}
    for (u,) in pages:
        term = u.split("?term=")[1].split("&page=")[0].replace("%20", " ")
        want.setdefault(term, {"pages": set(), "hits": 0, "pmids": set()})["pages"].add(u)
    for h in hits:
        want[h.term]["hits"] += 1
        want[h.term]["pmids"].add(h.pmid)
    want = {t: (len(v["pages"]), v["hits"], len(v["pmids"]), len(v["pmids"] & queued), len(v["pmids"] & stored))
            for t, v in want.items()}
    got = {r.term: (r.pages, r.hits, r.pmids, r.queued, r.stored) for r in X.search_funnel(spark, root).collect()}
    assert got == want


def test_glossary_derivations(spark, root):
    rows = sorted(X.extract_glossary(spark, root).collect(), key=lambda r: (r.page_pos, r.url, r.pos))
    by_term = defaultdict(list)
    for r in rows:
        by_term[r.term].append(r)
    want = {t: (len({r.definition for r in rs}), len(rs), len({r.url for r in rs}), rs[0].definition)
            for t, rs in by_term.items() if len({r.definition for r in rs}) >= 2}
    got = {r.term: (r.definitions, r.rows, r.pages, r.first_definition)
           for r in X.glossary_conflicts(spark, root).collect()}
    assert got == want
    seeds = [(r.rank, r.term, r.definition) for r in X.seed_terms(spark, root).orderBy("rank").collect()]
    assert seeds == [(i + 1, r.term, r.definition) for i, r in enumerate(rows[:3])]
    published = {t: rs[0].definition for t, rs in by_term.items()}
    stored = {r.term: r.definition for r in read_table(spark, root, "stored_terms").collect()}
    want_changes = {}
    for t in set(published) | set(stored):
        if t not in stored:
            want_changes[t] = (None, published[t], "new")
        elif t not in published:
            want_changes[t] = (stored[t], None, "vanished")
        elif stored[t] != published[t]:
            want_changes[t] = (stored[t], published[t], "changed")
    got_changes = {r.term: (r.stored_definition, r.page_definition, r.change)
                   for r in X.term_changes(spark, root).collect()}
    assert got_changes == want_changes


def test_author_derivations(spark, root):
    articles = X.extract_articles(spark, root).collect()
    names = defaultdict(set)
    per_article = {}
    for a in articles:
        for i, n in enumerate(a.authors):
            names[n].add(a.pmid)
            per_article.setdefault((a.pmid, n), [i, 0])[1] += 1
    assert {r.authorname: r.articles for r in X.distinct_authors(spark, root).collect()} == \
        {n: len(p) for n, p in names.items()}
    assert {(r.pmid, r.authorname): [r.first_pos, r.occurrences] for r in X.article_authors(spark, root).collect()} \
        == per_article
    ids = {r.authorname: r.authorid for r in read_table(spark, root, "stored_authors").collect()}
    want_links = {(p, ids[n]) for (p, n) in per_article if n in ids}
    assert {(r.pmid, r.authorid) for r in X.link_publications(spark, root).collect()} == want_links
    groups = defaultdict(set)
    for n in set(names) | set(ids):
        groups[" ".join(unicodedata.normalize("NFC", n).lower().split())].add(n)
    want_groups = {k: (sorted(v), sum(1 for n in v if n in ids)) for k, v in groups.items() if len(v) >= 2}
    got_groups = {r.group_key: (list(r.variants), r.stored) for r in TJ.name_variant_groups(spark, root).collect()}
    assert got_groups == want_groups
    records = {r.pmid for r in X.article_records(spark, root).collect()}
    assert records == {a.pmid for a in articles if a.title is not None}


def test_unqueued_hits(spark, root):
    hits = X.all_search_hits(spark, root).collect()
    queued = {r.pmid for r in _queue(spark, root)}
    want = {}
    for h in hits:
        if h.pmid not in queued:
            n, first = want.get(h.pmid, (0, h.fetched_at))
            want[h.pmid] = (n + 1, min(first, h.fetched_at))
    assert {r.pmid: (r.hits, r.first_seen) for r in X.unqueued_hits(spark, root).collect()} == want


def test_word_statistics(spark, root):
    tokens = TJ.tokenize(spark, root).collect()
    words = defaultdict(Counter)
    counts = Counter()
    for t in tokens:
        counts[t.pmid] += 1
        if any(ch.isalpha() for ch in t.token):
            words[t.pmid][t.token.lower()] += 1
    df = Counter()
    occ = Counter()
    for c in words.values():
        for w, n in c.items():
            df[w] += 1
            occ[w] += n
    got = {r.word: (r.docs, r.occurrences) for r in TJ.keyword_document_frequency(spark, root).collect()}
    assert got == {w: (df[w], occ[w]) for w in df}
    n_docs = len(words)
    got_rank = defaultdict(list)
    for r in TJ.corpus_keyword_rank(spark, root).collect():
        got_rank[r.pmid].append((r.rank, r.word, r.tf))
    for pmid, c in words.items():
        scored = sorted(((-(n * math.log(n_docs / df[w])), w, n) for w, n in c.items()))[:10]
        want = [(i + 1, w, n) for i, (_s, w, n) in enumerate(scored)]
        assert sorted(got_rank[pmid]) == want, pmid
    stats = {r.pmid: (r.tokens, r.words, r.distinct_words) for r in TJ.abstract_stats(spark, root).collect()}
    for pmid, c in words.items():
        assert stats[pmid] == (counts[pmid], sum(c.values()), len(c))


def test_terms_and_article_id_loads(spark, root):
    from litcrawl.operators.pages import current_pages
    from litcrawl.plans.loads import load_article_ids_job, load_health_terms_job

    rows = sorted(X.extract_glossary(spark, root).collect(), key=lambda r: (r.page_pos, r.url, r.pos))
    stored = {r.term for r in read_table(spark, root, "stored_terms").collect()}
    first = {}
    for r in rows:
        first.setdefault(r.term, r.definition)
    want_terms = sorted((t, d) for t, d in first.items() if t not in stored)
    assert sorted(tuple(r) for r in load_health_terms_job(spark, root).collect()) == want_terms

    pages = {r.url: r for r in current_pages(read_table(spark, root, "search_pages")).collect()}
    hits_by_url = defaultdict(list)
    for h in X.extract_search_hits(spark, root).collect():
        hits_by_url[h.search_url].append(h)
    queued = {r.pmid for r in _queue(spark, root)}
    want_ids = {}
    for r in rows:
        url = "https://lit.example/?term=" + r.term.replace(" ", "%20") + "&page=1"
        if url not in pages:
            continue
        for h in sorted(hits_by_url.get(url, []), key=lambda h: h.pos):
            if h.pmid not in queued:
                want_ids.setdefault(h.pmid, (h.pmid, h.url, h.term, False))
    got_ids = sorted(tuple(r) for r in load_article_ids_job(spark, root).collect())
    assert got_ids == sorted(want_ids.values())


def test_merged_queue_against_python(spark, root):
    from litcrawl.plans.loads import merge_search_hits_job

    queue = _queue(spark, root)
    queued = {r.pmid for r in queue}
    best = {}
    for h in X.all_search_hits(spark, root).collect():
        key = (h.fetched_at, h.fetch_id, h.pos)
        if h.pmid not in queued and (h.pmid not in best or key < best[h.pmid][0]):
            best[h.pmid] = (key, (h.pmid, h.url, h.term, False))
    want = sorted([tuple(r) for r in queue] + [v for _k, v in best.values()], key=repr)
    got = sorted((tuple(r) for r in merge_search_hits_job(spark, root).collect()), key=repr)
    assert got == want


def test_term_profiles_top_words_and_near_duplicates(spark, root):
    import itertools

    tokens = TJ.tokenize(spark, root).collect()
    words = defaultdict(list)
    for t in sorted(tokens, key=lambda t: (t.pmid, t.sentence, t.pos)):
        if any(ch.isalpha() for ch in t.token):
            words[t.pmid].append(t.token.lower())
    term_of = {r.pmid: r.term for r in _queue(spark, root)}
    per_term = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for pmid, ws in words.items():
        if pmid in term_of:
            for w, n in Counter(ws).items():
                per_term[term_of[pmid]][w][0] += 1
                per_term[term_of[pmid]][w][1] += n
    want = {}
    for term, stats in per_term.items():
        ranked = sorted(stats.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:5]
        want[term] = [(i + 1, w, d, o) for i, (w, (d, o)) in enumerate(ranked)]
    got = defaultdict(list)
    for r in TJ.term_keyword_profile(spark, root).collect():
        got[r.term].append((r.rank, r.word, r.docs, r.occurrences))
    assert {t: sorted(v) for t, v in got.items()} == want

    totals = Counter(w for ws in words.values() for w in ws)
    total = sum(totals.values())
    assert {r.word: r.occurrences for r in TJ.approx_top_words(spark, root).collect()} == \
        {w: n for w, n in totals.items() if n > 0.001 * total}

    shingles = {p: {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} for p, ws in words.items() if len(ws) >= 5}
    exact = {}
    for a, b in itertools.combinations(sorted(shingles), 2):
        j = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        exact[(a, b)] = j
    got_pairs = {(r.pmid_a, r.pmid_b): r.similarity for r in TJ.near_duplicate_abstracts(spark, root).collect()}
    assert {k for k, j in exact.items() if j >= 0.9} <= set(got_pairs)
    assert all(exact[k] >= 0.7 and abs(exact[k] - v) <= 0.1 for k, v in got_pairs.items())
