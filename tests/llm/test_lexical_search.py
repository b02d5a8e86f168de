"""Ranked search against a full scan; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from carelake.llm import lexical_search as search


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      "".join(c.lower() if c.isascii() else c for c in text or ""))


def full_scan(docs, items):
    held = [(i, Counter(split(text))) for i, text in docs]
    holders = Counter(term for _, counts in held for term in counts)
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    rows = set()
    for item, text in items:
        scores = []
        for i, counts in held:
            measure = 75 + 25 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * measure)) for t in split(text) if t in counts)
            scores.append((-score, i))
        rows |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:search.HITS]) if score}
    return rows


def corpus():
    draw = random.Random(11)
    common, rare = [f"w{k}" for k in range(12)], [f"term{k}é" for k in range(400)]
    docs = [(i, " ".join(draw.choices(common, k=draw.randrange(40)) + draw.choices(rare, k=draw.randrange(30))))
            for i in range(1500)]
    docs += [(5000 + i, docs[7][1]) for i in range(60)]
    docs += [(9000, None), (9001, ""), (9002, "?!"), (9003, "w1 " * 50_000), (-4, docs[7][1].upper())]
    items = [(k, " ".join(draw.choices(common, k=8) + draw.choices(rare, k=6))) for k in range(25)]
    return docs, items + [(90, docs[7][1]), (91, None), (92, ""), (93, "unknown words"), (94, "w1"), (95, "w1 W1 w1 term5é")]


def test_hits_equal_a_full_scan(spark, monkeypatch):
    docs, items = corpus()
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    expected = full_scan(docs, items)
    assert {tuple(r) for r in search.best_matches(table, queries).collect()} == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    assert {tuple(r) for r in search.best_matches(table, queries).collect()} == expected


def test_bounds_leave_out_most_documents():
    draw = np.random.default_rng(1)
    counts = (draw.random((4000, 40)) < np.linspace(0.8, 0.01, 40)).astype(np.int64)
    tree = search.DocumentTree(counts, np.full(4000, 100))
    weights = np.linspace(100, 8000, 40).astype(np.int64)
    weights = weights[:6]
    scores = search.share(counts[:, :6], np.full((4000, 1), 100)) @ weights
    query = search.Query(0, np.arange(6), np.ones(6, np.int64))
    hits: list = []
    least = tree.search(query, weights, hits, 1)
    assert sorted((s for s, _ in hits), reverse=True)[:search.HITS] == sorted(scores.tolist(), reverse=True)[:search.HITS]
    assert all(scores[row] == score for score, row in hits)

    class Counted(list):
        scored = 0

        def __getitem__(self, at):
            self.scored += 1
            return super().__getitem__(at)

    tree.spans = Counted(tree.spans)
    tree.search(query, weights, [], least)
    assert 0 < tree.spans.scored < len(tree.spans) / 4


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert [r.doc_id for r in search.best_matches(docs, items).orderBy("rank").collect()] == [3, 3, None]
    assert search.best_matches(docs.limit(0), items).count() == 0
    assert search.best_matches(docs, items.limit(0)).count() == 0
