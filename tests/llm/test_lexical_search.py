"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np

from orderlens.llm import lexical_search
from orderlens.llm.lexical_search import best_of_tile, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCS, ITEMS = "doc_id long, text string, n int, score string", "item_id string, text string, _row int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), doc))
        found += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(found)


def search(spark, docs, items, k):
    found = search_documents(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS),
                             spark.createDataFrame([(*i, 1) for i in items], ITEMS), k)
    return sorted(tuple(r) for r in found.collect())


def test_ranks_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    words = ["Der", "der", "É", "é", "x1", "a_b", "日本", "tail", *[f"w{i}" for i in range(30)]]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(150)] + [(200, None), (201, ""), (202, "?!"), (203, "x1 " * 3000)]
    docs += [(300 + i, "tail w1 w2") for i in range(40)]  # ties
    items = [(f"i{i}", text(6)) for i in range(70)] + [("tie", "tail"), ("none", None), ("unmet", "qqq"), ("blank", "")]
    want = brute_force(docs, items, 10)
    assert search(spark, docs, items, 10) == want
    for name in ("DOCS", "ITEMS", "TERMS", "BLOCK"):  # many small tiles and blocks give the same
        monkeypatch.setattr(lexical_search, name, 16)
    assert search(spark, docs, items, 10) == want


def test_empty_tables(spark):
    assert search(spark, [], [("a", "word")], 3) == []
    assert search(spark, [(1, "word")], [], 3) == []
    assert search(spark, [(1, None)], [("a", None)], 3) == []


def test_ties_at_a_tile_edge():
    scores = np.array([[5], [7], [5], [5], [0]])
    rows, _ = best_of_tile(scores, np.array([9, 8, 2, 3, 1]), 2)
    assert rows.tolist() == [1, 2]
