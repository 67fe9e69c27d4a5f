"""Ranked search against scoring every document."""

import math
import random
import re

import cinegrid.llm.lexical_search as lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, best=20):
    """(item, rank, document, score) by scoring every document for every item."""
    own = [(i, terms(t)) for i, t in docs]
    own = [(i, w) for i, w in own if w]
    n_docs, total, out = len(own), sum(len(w) for _, w in own), []
    for item, text in items:
        scores = []
        for i, words in own:
            m, score = 75 + 25 * len(words) * n_docs // total, 0
            for t in terms(text):
                df, tf = sum(t in w for _, w in own), words.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(s for s in scores if s[0])[:best], 1)]
    return sorted(out)


def found(spark, docs, items):
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score long, rank int").repartition(3)
    got = lexical.search(table, spark.createDataFrame(items, "item_id long, text string"))
    return sorted(tuple(r) for r in got.collect())


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    random.seed(8)
    words = [f"w{n}" for n in range(60)] + ["Straße", "ÉTÉ", "été", "x_y", "a-b", "日本"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(i, " ".join(random.choices(words, weights, k=random.choice((1, 5, 40, 400))))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(30)] + [(300, None), (301, ""), (302, " .,\n"), (303, "W0 " * 3000)]
    items = [(i, " ".join(random.choices(words, k=8))) for i in range(6)] + [(6, None), (7, "unheard of"), (8, docs[7][1]), (8, docs[7][1])]
    want = plain(docs, items[:-1])
    assert found(spark, docs, items) == want
    monkeypatch.setattr(lexical, "SEARCH_TERMS", 20)  # searches in several groups
    monkeypatch.setattr(lexical, "FIRST_READ", 1)
    assert found(spark, docs, items) == want


def test_empty_tables_have_no_ranking(spark):
    assert found(spark, [], [(1, "word")]) == [] and found(spark, [(1, "word")], []) == []


def test_a_term_that_every_document_has_does_not_rank(spark):
    docs = [(i, "word" if i else "word other") for i in range(1200)]
    assert found(spark, docs, [(1, "word other")]) == plain(docs, [(1, "word other")])
