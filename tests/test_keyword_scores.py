"""Keyword scores against a scorer in plain Python that works from the published formulas."""

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from litcrawl.operators import keywords as K
from litcrawl.operators import text as T
from litcrawl.sources.tables import read_table
from tests.test_text import CONTEXT, scan_sentences, scan_tokens


def term_weights(sentences, stopwords):
    """``S(t)`` of every word of a document, given as lists of tokens."""
    seen, left, right, capitals, acronyms = (defaultdict(list) for _ in range(5))
    for number, tokens in enumerate(sentences):
        for place, token in enumerate(tokens):
            if token in CONTEXT:
                continue
            term = token.lower()
            seen[term].append(number)
            if place and tokens[place - 1] not in CONTEXT:
                left[term].append(tokens[place - 1].lower())
            if place + 1 < len(tokens) and tokens[place + 1] not in CONTEXT:
                right[term].append(tokens[place + 1].lower())
            if len(token) > 1 and token == token.upper() != token.lower():
                acronyms[term].append(token)
            elif place and token[0] == token[0].upper() != token[0].lower():
                capitals[term].append(token)
    content = [len(at) for term, at in seen.items() if term not in stopwords]
    usual = statistics.fmean(content) + statistics.pstdev(content) if content else 0
    most = max(map(len, seen.values()), default=0)
    weights = {}
    for term, at in seen.items():
        tf = len(at)
        case = max(len(capitals[term]), len(acronyms[term])) / (1 + math.log(tf))
        variety = sum(len(set(side[term])) / len(side[term]) for side in (left, right) if side[term])
        related = 1 + variety * tf / most
        frequency = tf / usual if usual else 0
        spread = len(set(at)) / len(sentences)
        position = math.log(math.log(3 + statistics.median(at)))
        weights[term] = related * position / (case + frequency / related + spread / related)
    return weights, {term: len(at) for term, at in seen.items()}


def keywords_by_hand(text, stopwords):
    """``{(begin, end, keyword): score}`` of a text."""
    placed = [scan_tokens(sentence, begin) for begin, _, sentence in scan_sentences(text)]
    weights, tf = term_weights([[token for token, _, _ in tokens] for tokens in placed], stopwords)
    follows, found = Counter(), {}
    for tokens in placed:
        follows.update((a[0].lower(), b[0].lower()) for a, b in zip(tokens, tokens[1:]))
    for tokens in placed:
        for start in range(len(tokens)):
            for gram in (tokens[start:start + n] for n in (1, 2, 3) if start + n <= len(tokens)):
                terms = [token.lower() for token, _, _ in gram]
                if CONTEXT & set(terms) or terms[0] in stopwords or terms[-1] in stopwords:
                    continue
                product, total = 1.0, 0.0
                for i, term in enumerate(terms):
                    if term in stopwords:
                        before, after = terms[i - 1], terms[i + 1]
                        p = follows[before, term] / tf[before] * follows[term, after] / tf[after]
                        product, total = product * (2 - p), total - (1 - p)
                    else:
                        product, total = product * weights[term], total + weights[term]
                found[gram[0][1], gram[-1][2], " ".join(terms)] = (product, total)
    times = Counter(keyword for _, _, keyword in found)
    return {key: product / (times[key[2]] * (1 + total)) for key, (product, total) in found.items() if total != -1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_of_stored_abstracts(spark, data_dir, folder):
    stopwords = K.default_stopwords(spark)
    docs = T.documents(read_table(spark, os.path.join(data_dir, folder), "stored_articles"))
    rows = K.keyword_occurrences(T.tokenize(T.split_sentences(docs)), stopwords).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.pmid][r.begin, r.end, r.keywords] = r.score
    texts = {r.pmid: r.abstract for r in docs.collect()}
    assert any(found.values())
    for pmid, text in texts.items():
        assert found[pmid] == pytest.approx(keywords_by_hand(text, set(stopwords)), rel=1e-9), pmid


def test_the_first_keywords_of_each_abstract(spark, data_dir):
    docs = T.documents(read_table(spark, os.path.join(data_dir, "sf0.001"), "stored_articles"))
    occurrences = K.keyword_occurrences(T.tokenize(T.split_sentences(docs)), K.default_stopwords(spark)).checkpoint()
    by_doc = defaultdict(list)
    for r in occurrences.collect():
        by_doc[r.pmid].append((r.sentence, r.score, r.begin, r.keywords))
    wanted = {(pmid, rank, *row) for pmid, rows in by_doc.items() for rank, row in enumerate(sorted(rows)[:7], 1)}
    ranked = K.rank_keywords(occurrences, 7).collect()
    assert {(r.pmid, r.rank, r.sentence, r.score, r.begin, r.keywords) for r in ranked} == wanted
    assert len(ranked) == len(wanted)
