"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np

from wifiscope.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(queries, documents, k):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents if doc_id is not None]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    n, total = len(counts), sum(sum(own.values()) for _, own in counts)
    holding = Counter(term for _, own in counts for term in own)
    asked = {}
    for item_id, text in queries:
        asked.setdefault(item_id, set()).update(_terms(text))
    found = set()
    for item_id, terms in asked.items():
        scores = []
        for doc_id, own in counts:
            norm = 100 - 50 + 50 * sum(own.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 20 * norm)) for t in terms if t in own), doc_id))
        scores = sorted(s for s in scores if s[0] < 0)[:k]
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(scores, 1) if item_id is not None}
    return found


def _searched(spark, queries, documents, **how):
    asked = spark.createDataFrame(queries, "item_id long, text string")
    rows = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, score string").repartition(3)
    found = ranked_search.best_documents(asked, rows, **how).collect()
    return {tuple(r) for r in found}, len(found)


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_SHARE", 50)
    monkeypatch.setattr(ranked_search, "SHARE_GROWTH", 4)
    monkeypatch.setattr(ranked_search, "DOCUMENT_LEAF", 4)
    monkeypatch.setattr(ranked_search, "QUERY_LEAF", 2)
    rng = random.Random(3)
    words = [[f"{letter}{i}" for i in range(60)] for letter in "xyzÄ"]
    text = lambda most: " ".join(rng.choices(rng.choice(words), range(60, 0, -1), k=rng.randint(1, most)))
    documents = [(i, text(80)) for i in range(400)]
    documents += [(400 + i, documents[7][1]) for i in range(30)] + [(7, documents[7][1]), (500, None), (501, ""), (502, "?! "), (None, "x1"), (503, "x1 " * 5000)]
    queries = [(i, text(12)) for i in range(40)] + [(40, None), (41, "nowhere"), (None, "x1"), (5, "Y1,y2"), (42, documents[7][1])]
    expected = _brute(queries, documents, 10)
    for block in (ranked_search.BLOCK_TERMS, 100):
        found, rows = _searched(spark, queries, documents, k=10, block=block)
        assert found == expected and rows == len(expected)


def test_whole_batches_are_ruled_out():
    """Few leaves with documents of another language are ever scored: those that hold both languages."""
    rng = np.random.default_rng(2)
    sides = np.repeat([0, 1], 512)
    terms = np.stack([rng.choice(50, 30, replace=False) + 50 * side for side in sides])
    rows, values = np.repeat(np.arange(1024), 30), rng.integers(1, 1000, 1024 * 30)
    documents = ranked_search.DocumentTree(np.arange(1024), rows, terms.ravel(), values, 100)
    queries = ranked_search.QueryTree(np.arange(4), np.repeat(np.arange(4), 5), np.arange(20) % 50, np.ones(100))
    assert ranked_search.Best(queries, 5, np.zeros(4)).search(documents) <= 512 // ranked_search.DOCUMENT_LEAF + 2


def test_empty_tables(spark):
    assert _searched(spark, [(1, "a")], []) == (set(), 0)
    assert _searched(spark, [], [(1, "a")]) == (set(), 0)
    assert _searched(spark, [(1, "a")], [(1, "--")]) == (set(), 0)
