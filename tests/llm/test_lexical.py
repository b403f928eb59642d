"""Lexical search against a plain ranking of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tradelens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def plain_ranking(documents, items, k):
    def terms(text):
        return [t.translate(LOWER) for t in TERM.findall(text or "")]

    counted = [(i, Counter(terms(text))) for i, text in documents]
    n_documents = sum(bool(c) for _, c in counted)
    n_terms = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 100 - 90 + (90 * c.total() * n_documents) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score and i is not None:
                found.append((-score, i))
        out += [(item, at + 1, i, -score) for at, (score, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def check(spark, documents, items, k=10):
    table = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, terms string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.top_documents(table, wanted, k).collect()
    assert sorted(map(tuple, got)) == plain_ranking(documents, items, k)


def test_ranking_matches_a_plain_one(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.4)) % 400}" for _ in range(4000)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(900)]
    # A large group of equal texts, and texts that differ from them in a word.
    documents += [(i, documents[0][1]) for i in range(900, 1200)]
    documents += [(i, f"{documents[0][1]} W{i % 50}") for i in range(1200, 1500)]
    rng.shuffle(documents)
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(30)] + [(30, documents[0][1])]
    check(spark, documents, items)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 300)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 100)
    check(spark, documents, items, 3)


def test_odd_documents_and_items(spark, odd):
    documents = [(r.doc_id, r.text) for r in odd.collect()]
    check(spark, documents, [(1, "ONE x85 same"), (2, None), (3, ""), (4, "Ünïcode w7 key"), (5, "absent"), (6, "d _e")])
    check(spark, [], [(1, "one")])
    check(spark, documents, [])
